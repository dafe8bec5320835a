"""Percentiles of metrics over any range, from summaries stored per minute.

A summary holds points (a value and how many samples it stands for) in order of
value. Up to ``PIECES`` samples are kept as they are. More are cut by rank into that
many pieces, and each stands at its largest value, so no threshold is off by more
than ``1 / PIECES`` of the summary's samples. This error does not grow when summaries
are joined, as each part errs by a share of its own samples; only cutting a joined
summary again adds another such share. Reports cut once more, per service and day,
which keeps them within a quarter of a percent of all samples in range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.functions.time import floor_to, minute_start, resolve_range
from hostpulse.schemas import METRICS

PIECES = 800
SAMPLES_PER_TASK = 200_000
DAY_SECONDS = 86400


def _cut(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points (``value, weight``) of each key, with pieces of equal rank joined.

    All windows share one order, so the points are sorted once and no table of
    distinct values is kept in memory."""
    ordered = Window.partitionBy(*keys).orderBy("value")
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    equal = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = points.select(
        *keys,
        "value",
        F.sum("weight").over(ordered).alias("reached"),
        F.sum("weight").over(equal).alias("equal"),
        F.sum("weight").over(everything).alias("total"),
    )
    pieces = ranked.withColumn("piece", F.floor((F.col("reached") - F.col("equal")) * PIECES / F.col("total")))
    last = pieces.withColumn("next_piece", F.lead("piece").over(ordered)).where("next_piece is null or next_piece > piece")
    return last.select(*keys, "value", (F.col("reached") - F.lag("reached", 1, 0).over(ordered)).alias("weight"))


def minute_summaries(samples: DataFrame) -> DataFrame:
    """One summary per service, minute and metric: ``service_id, bucket_ts, metric,
    sample_count, points``.

    The number of tasks follows the number of samples, so that the memory of each
    doesn't grow with the log."""
    keys = ["service_id", "bucket_ts", "metric"]
    tasks = samples.count() // SAMPLES_PER_TASK + 1
    minutes = samples.select("service_id", minute_start("ts").alias("bucket_ts"), *METRICS).repartition(tasks, *keys[:2])
    values = minutes.select(*keys[:2], F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))
    points = _cut(values.where("value is not null").withColumn("weight", F.lit(1).cast("bigint")), keys)
    return points.groupBy(*keys).agg(
        F.sum("weight").alias("sample_count"), F.array_sort(F.collect_list(F.struct("value", "weight"))).alias("points")
    )


def range_percentiles(
    summaries: DataFrame, start: int | str, end: int | str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Percentiles of every service and metric over the minutes that start in the
    closed range: ``service_id, metric, sample_count`` and a column such as ``p95``
    each. At most half a percent of the samples (or one) lie between a reported value
    and the true one. Malformed or reversed bounds raise ``ValueError``."""
    lo, hi = resolve_range(start, end)
    points = summaries.where(F.col("bucket_ts").between(lo, hi)).select(
        "service_id", "metric", floor_to("bucket_ts", DAY_SECONDS).alias("day"), F.inline("points")
    )
    days = _cut(points, ["service_id", "metric", "day"])
    found = F.percentile("value", F.array(*[F.lit(p / 100) for p in percentiles]), F.col("weight"))
    report = days.groupBy("service_id", "metric").agg(F.sum("weight").alias("sample_count"), found.alias("found"))
    return report.select("service_id", "metric", "sample_count", *[F.col("found")[i].alias(f"p{p}") for i, p in enumerate(percentiles)])
