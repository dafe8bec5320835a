"""When services were down, and what the fleet had left at each hour.

All of it follows from the minute view. Agents report about once a second, so a
minute without a row is a minute of outage. A service is watched from its own
first minute to the last minute of the whole view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.functions.time import floor_to, minute_start
from hostpulse.operators.running import running_totals
from hostpulse.schemas import sum_col

MINUTE, HOUR, DAY = 60, 3600, 86400
# Levels are summed as decimals, so a running sum that returns to 0 is 0.
_LEVEL = "decimal(28,12)"
_LEVELS = ("ram_total", "ram_free", "disk_total", "disk_free")


def service_outages(view: DataFrame) -> DataFrame:
    """Every longest run of minutes without a row, per service: ``service_id``,
    ``start_ts``, ``end_ts`` (the minute in which the service reports again, NULL
    when it doesn't) and ``minutes``.

    The minutes of a service's day meet in one row of at most 1,440, and gaps
    between days come from a window over these rows."""
    minute = minute_start("bucket_ts")
    days = (
        view.groupBy("service_id", floor_to("bucket_ts", DAY).alias("day"))
        .agg(F.sort_array(F.collect_set(minute)).alias("seen"))
        .withColumn("next_day", F.lead(F.col("seen")[0]).over(Window.partitionBy("service_id").orderBy("day")))
    )
    following = F.concat(F.slice("seen", F.lit(2), F.size("seen")), F.array("next_day"))
    pairs = F.arrays_zip(F.col("seen").alias("seen"), following.alias("following"))
    gap = F.filter(pairs, lambda p: p["following"].isNull() | (p["following"] > p["seen"] + MINUTE))
    gaps = days.select("service_id", F.explode(gap).alias("gap"))
    after_last = view.agg(F.max(minute) + MINUTE).scalar()
    start = F.col("gap.seen") + MINUTE
    return (
        gaps.select("service_id", start.alias("start_ts"), F.col("gap.following").alias("end_ts"))
        .withColumn("minutes", F.floor((F.coalesce("end_ts", after_last) - F.col("start_ts")) / MINUTE))
        .where("minutes > 0")
    )


def services_down_timeline(view: DataFrame) -> DataFrame:
    """How many services were down at the same time: one row per longest stretch
    with the same number (``start_ts``, ``end_ts``, ``services_down``), without a
    break from the view's first minute to its last.

    Only the minutes in which outages start or end are sorted, day by day."""
    outages = service_outages(view)
    one = F.lit(1).cast("bigint")
    edges = outages.select(
        F.explode(F.array(F.struct(F.col("start_ts").alias("ts"), one.alias("down")), F.struct(F.col("end_ts").alias("ts"), (-one).alias("down")))).alias("edge")
    ).select("edge.*")
    minute = minute_start("bucket_ts")
    # Nothing is down in the first minute, as no service was seen before it.
    first = view.agg(F.min(minute).alias("ts")).select("ts", F.lit(0).cast("bigint").alias("down"), F.lit(True).alias("first"))
    changes = (
        edges.withColumn("first", F.lit(False))
        .unionByName(first)
        .where("ts is not null")
        .groupBy("ts")
        .agg(F.sum("down").alias("down"), F.max("first").alias("first"))
        .where("down <> 0 or first")
    )
    after_last = view.agg(F.max(minute) + MINUTE).scalar()
    return running_totals(changes.select("ts", "down"), "ts", ["down"], DAY).select(
        F.col("ts").alias("start_ts"), F.coalesce("next_ts", after_last).alias("end_ts"), F.col("down").alias("services_down")
    )


def _latest(columns: tuple[str, str], total: str) -> Column:
    known = (F.col("sample_count") > 0) & (F.col(total) > 0)
    level = F.struct(*[(F.col(sum_col(c)) / F.col("sample_count")).cast(_LEVEL).alias(c) for c in columns])
    return F.max_by(F.when(known, level), F.when(known, F.col("bucket_ts")))


def fleet_capacity(view: DataFrame) -> DataFrame:
    """RAM and disk of all services together at the end of every hour, in GiB.

    A service counts with its last known level, however old; a total of 0 means
    that no reading arrived. ``silent_services`` are those seen before, but not in
    the hour itself. Hours without rows are listed too.

    Each service adds the differences between its levels, so the work follows the
    rows of the view and not services times hours."""
    hours = view.groupBy("service_id", floor_to("bucket_ts", HOUR).alias("hour_ts")).agg(
        _latest(("ram_total", "ram_free"), sum_col("ram_total")).alias("ram"),
        _latest(("disk_total", "disk_free"), sum_col("disk_total")).alias("disk"),
    )
    earlier = Window.partitionBy("service_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast(_LEVEL)

    def rise(part: str, level: str) -> Column:
        previous = F.coalesce(F.last(part, ignorenulls=True).over(earlier)[level], nothing)
        return F.when(F.col(part).isNotNull(), F.col(part)[level] - previous).otherwise(nothing).alias(level)

    rises = hours.select(
        "hour_ts",
        F.when(F.count(F.lit(1)).over(earlier) == 0, 1).otherwise(0).alias("services"),
        *[rise(c.split("_")[0], c) for c in _LEVELS],
    )
    steps = rises.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("reporting"), *[F.sum(c).alias(c) for c in ("services", *_LEVELS)]
    )
    levels = running_totals(steps, "hour_ts", ["services", *_LEVELS], 1000 * HOUR)
    # An hour's levels hold until the next hour with rows.
    until = F.coalesce(F.col("next_ts") - HOUR, F.col("hour_ts"))
    held = levels.withColumn("hour", F.explode(F.sequence("hour_ts", until, F.lit(HOUR).cast("bigint"))))
    reporting = F.when(F.col("hour") == F.col("hour_ts"), F.col("reporting")).otherwise(0)
    return held.select(
        F.col("hour").alias("hour_ts"),
        "services",
        (F.col("services") - reporting).alias("silent_services"),
        *[F.col(c).cast("double").alias(c) for c in _LEVELS],
    )
