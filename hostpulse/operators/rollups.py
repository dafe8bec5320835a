"""Rollups of samples into views, and merges of views.

A view row holds per-bucket sums, peaks and a count, so views of one grain
merge associatively: sums and counts add, peaks take the maximum. Every rollup
is a single ``groupBy().agg()``; Spark aggregates partially before the shuffle,
so only one partial row per key and task crosses the network, however hot a
service is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.time import floor_to, minute_start
from hostpulse.schemas import METRICS, VIEW_COLUMNS, VIEW_KEYS, peak_col, sum_col


def _floored(c: Column) -> Column:
    # Peaks of the batch and serving layers start from zero; greatest() skips
    # NULL, so a bucket without values reports 0.
    return F.greatest(c, F.lit(0.0))


def _rollup(
    samples: DataFrame,
    bucket: Column,
    *,
    floor_peaks: bool,
    count: Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    aggs = []
    for m in METRICS:
        peak = F.max(m)
        aggs += [
            F.sum(m).cast("double").alias(sum_col(m)),
            (_floored(peak) if floor_peaks else peak).cast("double").alias(peak_col(m)),
        ]
    aggs.append(count.cast("bigint").alias("sample_count"))
    return (
        samples.select("service_id", bucket.alias("bucket_ts"), *extra_keys, *METRICS)
        .groupBy("service_id", "bucket_ts", *extra_keys)
        .agg(*aggs)
        .select(*VIEW_COLUMNS, *extra_keys)
    )


def minute_rollup(samples: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Batch view: per service and minute start, the five sums, the five peaks
    floored at 0 and the number of samples (a repeated sample counts again).
    The -1 CPU marker is summed like any value; a minute of only -1 has peak 0."""
    return _rollup(
        samples,
        minute_start("ts"),
        floor_peaks=True,
        count=F.count(F.lit(1)),
        extra_keys=extra_keys,
    )


def second_rollup(samples: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Speed delta: per service and raw second, the five sums, the five
    unfloored maxima and the number of samples that carry a service id (a
    NULL-service group counts 0). ``extra_keys`` such as ``ingest_batch`` keep
    deltas apart so each can be replaced on its own."""
    return _rollup(
        samples,
        F.col("ts"),
        floor_peaks=False,
        count=F.count("service_id"),
        extra_keys=extra_keys,
    )


def samples_as_view_rows(samples: DataFrame) -> DataFrame:
    """Each sample as a one-sample per-second view row: its values as sums and
    peaks, and a count of 1 when it carries a service id (0 otherwise, as the
    speed layer counts)."""
    cols = [F.col("service_id"), F.col("ts").alias("bucket_ts")]
    for m in METRICS:
        cols += [F.col(m).cast("double").alias(sum_col(m)), F.col(m).cast("double").alias(peak_col(m))]
    cols.append(F.when(F.col("service_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("sample_count"))
    return samples.select(*cols)


def merge_samples_into_speed_view(samples: DataFrame, old: DataFrame) -> DataFrame:
    """The per-second rollup of ``samples`` merged into the speed view ``old``,
    in one aggregation: sums, maxima and counts are associative, so the
    samples enter as one-row views and a single shuffle folds both sides. The
    result equals ``merge_views(second_rollup(samples), old)``."""
    return regroup(samples_as_view_rows(samples).unionByName(old.select(*VIEW_COLUMNS))).select(*VIEW_COLUMNS)


def bucket_minute(samples: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Every sample, unchanged, tagged with the start of its minute."""
    return samples.withColumn("bucket_ts", minute_start(ts_col))


def union_views(*views: DataFrame) -> DataFrame:
    """UNION ALL of views of one grain, bound by column name; duplicates stay."""
    if not views:
        raise ValueError("union_views needs at least one view")
    out = views[0].select(*VIEW_COLUMNS)
    for v in views[1:]:
        out = out.unionByName(v.select(*VIEW_COLUMNS))
    return out


def merge_views(
    *views: DataFrame,
    keys: Sequence[str] = VIEW_KEYS,
    floor_peaks: bool = False,
) -> DataFrame:
    """Merge views of one grain per key: sums add (NULLs skipped, NULL when all
    are NULL), counts add, peaks take the maximum of non-NULL values. Keys on one
    side only are kept; a NULL service id forms its own group."""
    stacked = union_views(*views) if len(views) > 1 else views[0]
    return regroup(stacked, keys=keys, floor_peaks=floor_peaks)


def regroup(view: DataFrame, keys: Sequence[str] = VIEW_KEYS, floor_peaks: bool = False) -> DataFrame:
    """Fold view rows that share ``keys`` into one (see :func:`merge_views`)."""
    aggs = []
    for m in METRICS:
        peak = F.max(peak_col(m))
        aggs += [
            F.sum(sum_col(m)).alias(sum_col(m)),
            (_floored(peak) if floor_peaks else peak).alias(peak_col(m)),
        ]
    aggs.append(F.sum("sample_count").cast("bigint").alias("sample_count"))
    return view.groupBy(*keys).agg(*aggs)


def to_grain(view: DataFrame, step: int, bucket_col: str = "bucket_ts") -> DataFrame:
    """Move a view to a coarser grain (``step`` seconds) and regroup."""
    moved = view.withColumn(bucket_col, floor_to(bucket_col, step))
    return regroup(moved, keys=("service_id", bucket_col)).select(*VIEW_COLUMNS)


def to_minute_grain(view: DataFrame) -> DataFrame:
    """Move a per-second view to minute starts so it merges with the batch view.
    Peaks stay unfloored."""
    return to_grain(view, 60)


def floor_peaks(view: DataFrame) -> DataFrame:
    """Floor every peak at 0 (0 where it was NULL), as served views do."""
    return view.select(
        *[
            _floored(F.col(c)).alias(c) if c.startswith("peak_") else F.col(c)
            for c in view.columns
        ]
    )


def serving_view(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """History and recent data as one minute-grain view: the speed view is moved
    to minute starts before merging, so a range filter afterwards never loses
    the seconds of its last minute. Peaks are floored at 0 at the end."""
    speed_minutes = speed.withColumn("bucket_ts", minute_start("bucket_ts"))
    merged = merge_views(batch, speed_minutes, floor_peaks=True)
    return merged.select(*VIEW_COLUMNS)


def late_arrivals(samples: DataFrame, first_batch_ts: int, batch_seconds: int) -> DataFrame:
    """Per service and arrival batch: all samples, those that arrived more than one
    batch after the batch of their own time, and the largest delay in batches
    (negative when every sample's time lies ahead of its arrival)."""
    own = F.floor((F.col("ts") - F.lit(first_batch_ts)) / F.lit(batch_seconds))
    delayed = samples.select("service_id", "ingest_batch", (F.col("ingest_batch") - own).alias("delay"))
    return delayed.groupBy("service_id", "ingest_batch").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.count_if(F.col("delay") > 1).alias("late_count"),
        F.max("delay").alias("max_delay"),
    )
