"""Range reports: filter a view by bucket start and service, fold each
service's buckets and derive weighted averages.

An average is always the total of the sums over the total count, never a mean
of stored means. Peaks of reports are floored at 0, as the served views are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.functions.time import floor_to, parse_dmy_hm, resolve_range
from hostpulse.schemas import (
    DEFAULT_REPORT_SERVICES,
    METRICS,
    avg_col,
    peak_col,
    sum_col,
)


def filter_time_range(
    view: DataFrame, start: int | str, end: int | str, bucket_col: str = "bucket_ts"
) -> DataFrame:
    """Keep buckets whose start lies in the closed range [start, end].

    Bounds are epoch seconds or UTC ``d/m/Y H:M`` text and are validated on the
    driver: a malformed bound, an impossible date or ``end < start`` raises
    ``ValueError``. The literal range reaches the Parquet scan as a pushed
    filter."""
    lo, hi = resolve_range(start, end)
    return view.where(F.col(bucket_col).between(lo, hi))


def filter_services(
    view: DataFrame, services: Iterable[int] | None = DEFAULT_REPORT_SERVICES
) -> DataFrame:
    """Keep rows of the listed services (1-4 by default, as served reports
    show); ``None`` keeps every service, 0 included."""
    if services is None:
        return view
    return view.where(F.col("service_id").isin([int(s) for s in services]))


def service_totals(view: DataFrame, keys: Sequence[str] = ("service_id",)) -> DataFrame:
    """Fold all buckets of each key into one row: sums of sums, peaks floored at
    0, sum of counts. Keys without rows are absent."""
    aggs = []
    for m in METRICS:
        aggs += [
            F.sum(sum_col(m)).alias(sum_col(m)),
            F.greatest(F.max(peak_col(m)), F.lit(0.0)).alias(peak_col(m)),
        ]
    aggs.append(F.sum("sample_count").cast("bigint").alias("sample_count"))
    return view.groupBy(*keys).agg(*aggs)


def derive_averages(totals: DataFrame, keys: Sequence[str] = ("service_id",)) -> DataFrame:
    """Divide each sum by the sample count (NULL for a NULL sum or a zero count,
    never an error) and pass the peaks through."""
    cols = []
    for m in METRICS:
        cols += [
            F.try_divide(F.col(sum_col(m)), F.col("sample_count")).cast("double").alias(avg_col(m)),
            F.col(peak_col(m)),
        ]
    return totals.select(*keys, *cols, F.col("sample_count"))


def report(view: DataFrame, keys: Sequence[str] = ("service_id",)) -> DataFrame:
    """Averages and floored peaks per key over every row of ``view``."""
    return derive_averages(service_totals(view, keys), keys)


def service_report(
    view: DataFrame,
    start: int | str,
    end: int | str,
    services: Iterable[int] | None = DEFAULT_REPORT_SERVICES,
) -> DataFrame:
    """Average and peak of each metric per service over the closed range of
    bucket starts [start, end], in service order. An empty range gives no rows."""
    scoped = filter_services(filter_time_range(view, start, end), services)
    return report(scoped).orderBy("service_id")


def all_services_report(view: DataFrame) -> DataFrame:
    """Every service's averages and peaks over the whole view, in service order."""
    return report(view).orderBy("service_id")


def hourly_report(view: DataFrame) -> DataFrame:
    """Every service's averages and peaks for each UTC hour (``hour_ts``)."""
    hourly = view.withColumn("hour_ts", floor_to("bucket_ts", 3600))
    return report(hourly, keys=("service_id", "hour_ts"))


def hourly_coverage(view: DataFrame) -> DataFrame:
    """How completely each service reported in each UTC hour: ``minutes``, the
    number of distinct minutes that hold samples (60 when no minute is
    missing), and ``samples``, the number of samples in the hour. Hours
    without any sample are absent; a repeated view row counts its samples
    again but its minute once."""
    hourly = view.withColumn("hour_ts", floor_to("bucket_ts", 3600))
    # Fold each minute first, so that the count of minutes needs no
    # distinct-aggregate over the whole hour.
    minutes = hourly.groupBy("service_id", "hour_ts", "bucket_ts").agg(F.sum("sample_count").alias("n"))
    return minutes.groupBy("service_id", "hour_ts").agg(
        F.count(F.lit(1)).cast("int").alias("minutes"), F.sum("n").cast("bigint").alias("samples")
    )


def parse_range_requests(
    requests: DataFrame,
    start_col: str = "start_text",
    end_col: str = "end_text",
    id_col: str = "request_id",
) -> DataFrame:
    """Validate stored range requests: ``start_ts``/``end_ts`` in epoch seconds
    (NULL when a bound does not parse) and ``error`` = 'format' when a bound
    fails, 'order' when the range is reversed, else NULL."""
    parsed = requests.select(
        F.col(id_col).alias("request_id"),
        parse_dmy_hm(start_col).alias("start_ts"),
        parse_dmy_hm(end_col).alias("end_ts"),
    )
    error = (
        F.when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), F.lit("format"))
        .when(F.col("end_ts") < F.col("start_ts"), F.lit("order"))
    )
    return parsed.withColumn("error", error)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The stored requests that cannot be answered, with ``error`` 'format'
    (a bound is not a real d/m/Y H:M instant) or 'order' (end before start)."""
    checked = parse_range_requests(requests)
    return requests.join(checked.where(F.col("error").isNotNull()).select("request_id", "error"), "request_id")


# Block sizes used to cover a request range with few aligned pieces: whole
# days in the middle, whole hours around them and single minutes at the edges.
DAY, HOUR, MINUTE = 86400, 3600, 60


def _ceil_to(c, step: int):
    return floor_to(c + F.lit(step - 1), step)


def _blocks(lo, hi, step: int):
    """Struct array (grain, block) of the ``step``-aligned blocks in [lo, hi)."""
    starts = F.when(lo < hi, F.sequence(lo, hi - F.lit(step), F.lit(step).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.transform(starts, lambda b: F.struct(F.lit(step).alias("grain"), b.alias("block")))


def _with_range_pieces(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Add ``piece``: the aligned blocks covering the minute starts in [lo, hi).

    Whole days form the middle; each side left of or right of them holds whole
    hours and then single minutes, so a range of any length needs at most
    2 * 23 hour and 2 * 59 minute pieces besides its days. The boundaries are
    named columns, which keeps the generated code small."""
    c = F.col
    # One projection per dependency level keeps analysis cheap.
    df = ranges.withColumns({"_dl": _ceil_to(c(lo), DAY), "_dh": floor_to(c(hi), DAY)})
    has_days = c("_dl") < c("_dh")
    # Left side [lo, _a1), right side [_b0, hi); without whole days the left
    # side is the whole range and the right side is empty.
    df = df.withColumns({"_a1": F.when(has_days, c("_dl")).otherwise(c(hi)), "_b0": F.when(has_days, c("_dh")).otherwise(c(hi))})
    side_bounds = {"l": (c(lo), c("_a1")), "r": (c("_b0"), c(hi))}
    df = df.withColumns(
        {name: expr for t, (a, b) in side_bounds.items() for name, expr in ((f"_ha{t}", _ceil_to(a, HOUR)), (f"_hb{t}", floor_to(b, HOUR)))}
    )
    edges = {}
    for t, (a, b) in side_bounds.items():
        has_hours = c(f"_ha{t}") < c(f"_hb{t}")
        edges[f"_x{t}"] = F.when(has_hours, c(f"_ha{t}")).otherwise(b)
        edges[f"_y{t}"] = F.when(has_hours, c(f"_hb{t}")).otherwise(b)
    df = df.withColumns(edges)
    sides = []
    for t, (a, b) in side_bounds.items():
        sides += [
            _blocks(c(f"_ha{t}"), c(f"_hb{t}"), HOUR),
            _blocks(a, c(f"_x{t}"), MINUTE),
            _blocks(c(f"_y{t}"), b, MINUTE),
        ]
    pieces = F.concat(_blocks(c("_dl"), c("_dh"), DAY), *sides)
    helpers = [n for n in df.columns if n.startswith("_") and n not in ranges.columns]
    return df.withColumn("piece", F.explode(pieces)).drop(*helpers)


def request_reports(
    requests: DataFrame,
    view: DataFrame,
    services: Iterable[int] | None = DEFAULT_REPORT_SERVICES,
) -> DataFrame:
    """Answer many range requests at once from a minute-grain view.

    Requests that fail validation give no rows here; :func:`rejected_requests`
    lists them with the reason. Each valid request covers the minute
    starts in [start, end]. Instead of a range join, each range is cut into
    aligned day, hour and minute blocks and equi-joined with the view rolled up
    to those three grains; sums, counts and maxima are decomposable, so the
    blocks fold back into exact per-request totals. The work grows with the
    view and with the number of requests, not with the product of the two."""
    valid = parse_range_requests(requests).where(F.col("error").isNull())
    # One small aggregate over the requests bounds the view to the span they
    # cover, as a literal range that reaches the view's Parquet scan.
    earliest, latest = valid.agg(F.min("start_ts"), F.max("end_ts")).first()
    if earliest is None:
        view = view.where(F.lit(False))
    else:
        view = view.where(F.col("bucket_ts").between(int(earliest), int(latest)))
    bounds = valid.select(
        "request_id",
        _ceil_to(F.col("start_ts"), MINUTE).alias("_lo"),
        (floor_to(F.col("end_ts"), MINUTE) + F.lit(MINUTE)).alias("_hi"),
    )
    pieces = _with_range_pieces(bounds, "_lo", "_hi").select(
        "request_id", F.col("piece.grain").alias("grain"), F.col("piece.block").alias("block")
    )

    # Roll the view up to minute blocks once, then each coarser grain from the
    # next finer one, so the view itself is aggregated a single time.
    scoped = filter_services(view, services).withColumn("block", floor_to("bucket_ts", MINUTE))
    finer = service_totals_raw(scoped, ("service_id", "block"))
    levels = [finer.withColumn("grain", F.lit(MINUTE))]
    for step in (HOUR, DAY):
        finer = service_totals_raw(finer.withColumn("block", floor_to("block", step)), ("service_id", "block"))
        levels.append(finer.withColumn("grain", F.lit(step)))
    grains = levels[0]
    for lv in levels[1:]:
        grains = grains.unionByName(lv)

    joined = pieces.join(grains, ["grain", "block"])
    totals = service_totals(joined, keys=("request_id", "service_id"))
    return derive_averages(totals, keys=("request_id", "service_id"))


def service_totals_raw(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`service_totals` but keeps peaks unfloored (for partial folds)."""
    aggs = []
    for m in METRICS:
        aggs += [F.sum(sum_col(m)).alias(sum_col(m)), F.max(peak_col(m)).alias(peak_col(m))]
    aggs.append(F.sum("sample_count").cast("bigint").alias("sample_count"))
    return view.groupBy(*keys).agg(*aggs)


def disk_full_forecast(view: DataFrame) -> DataFrame:
    """When each service's disk will be full, from the least-squares line of its mean
    free disk over time. Buckets without a disk reading are left out, as are
    services with fewer than two buckets.

    ``days_left`` counts from the last bucket: 0 when the line is at or below 0
    there, NULL when the free space does not shrink."""
    points = view.where((F.col("sample_count") > 0) & (F.col(sum_col("disk_total")) > 0)).select(
        "service_id", "bucket_ts", (F.col(sum_col("disk_free")) / F.col("sample_count")).alias("free")
    )
    day = F.col("bucket_ts") / F.lit(86400.0)
    lines = points.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.max("bucket_ts").alias("last_ts"),
        F.regr_slope("free", day).alias("gib_per_day"),
        F.avg("free").alias("mean_free"),
        F.avg(day).alias("mean_day"),
    )
    at_last = F.col("mean_free") + F.col("gib_per_day") * (F.col("last_ts") / F.lit(86400.0) - F.col("mean_day"))
    left = F.when(F.col("free_gib") <= 0, F.lit(0.0)).when(F.col("gib_per_day") < 0, -F.col("free_gib") / F.col("gib_per_day"))
    return (
        lines.where("minutes >= 2")
        .select("service_id", "minutes", "last_ts", "gib_per_day", at_last.alias("free_gib"))
        .withColumn("days_left", left)
    )
