"""Samples from raw host readings, as an agent derives them.

An agent reads cumulative CPU tick counters and byte capacities. The CPU share
of an interval is the change in system ticks over the change in total ticks
between two consecutive readings, stamped with the earlier reading's time; RAM
and disk come from the later reading, in GiB.

Consecutive pairs need an order per service. A window over a whole service
would put that service's entire history into one task, so the pairing runs in
two levels instead: readings are first collapsed into distinct readings with a
repeat count (a group of identical copies becomes one row), then paired with
``lead`` inside (service, hour) partitions, and the last reading of each hour
is paired with the first reading of the next hour that has readings through a
one-row-per-hour table, which is itself bridged in blocks of hours, so no task
holds more than one hour of readings or one block of hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.schemas import GIB

_BYTE_COLUMNS = (
    ("ram_total", "ram_total_bytes"),
    ("ram_free", "ram_free_bytes"),
    ("disk_total", "disk_total_bytes"),
    ("disk_free", "disk_free_bytes"),
)
_READING = ("ts", "system_ticks", "total_ticks") + tuple(b for _, b in _BYTE_COLUMNS)
# Pairing partitions: readings of one service within one hour; hours are
# bridged in blocks of 1,000 (about six weeks).
PAIR_SPAN_SECONDS = 3600
SPANS_PER_BLOCK = 1000
# Samples look their reading up among those of ten minutes.
LOOKUP_SECONDS = 600


def _gib(c: Column) -> Column:
    return (c / F.lit(float(GIB))).cast("double")


def capacity_gib(counters: DataFrame) -> DataFrame:
    """RAM and disk byte readings converted to GiB (bytes / 2^30); NULL stays
    NULL. One row per reading, repeats kept."""
    return counters.select(
        "service_id", "ts", *[_gib(F.col(b)).alias(name) for name, b in _BYTE_COLUMNS]
    )


def _order_key(prefix: str = "") -> Column:
    """Sort key of a reading: ts, then ticks with NULLs last, then capacities
    (NULLs last) so that ties are broken the same way on every run."""
    parts = [F.col(prefix + "ts").alias("ts")]
    for c in _READING[1:]:
        parts += [F.col(prefix + c).isNull().alias(c + "_null"), F.col(prefix + c).alias(c)]
    return F.struct(*parts)


def _next_first(firsts: DataFrame, spans_per_block: int) -> DataFrame:
    """For each (service, span) holding readings, the first reading of the next
    span of that service that holds readings (NULL for the last one).

    Spans are grouped into blocks of ``spans_per_block``: the next span inside
    a block comes from a window over that block, and the last span of a block
    takes the first reading of the next non-empty block from a window over
    one row per block. No task holds more than one block of spans or one row
    per block of a service's history."""
    blocked = firsts.withColumn("block", F.floor(F.col("span") / F.lit(spans_per_block)))
    in_block = Window.partitionBy("service_id", "block").orderBy("span")
    within = blocked.withColumns(
        {"bridge": F.lead("first").over(in_block), "block_start": F.lag(F.lit(1)).over(in_block).isNull()}
    )
    next_block = Window.partitionBy("service_id").orderBy("block")
    block_bridges = within.where("block_start").select(
        "service_id", "block", F.lead("first").over(next_block).alias("next_block")
    )
    # Every span joins its block's one bridge row; the spans are already
    # partitioned by (service, block), so only the small side moves.
    joined = within.join(block_bridges, ["service_id", "block"], "left")
    return joined.select("service_id", "span", F.coalesce("bridge", "next_block").alias("bridge"))


def _intervals(
    counters: DataFrame, span_seconds: int = PAIR_SPAN_SECONDS, spans_per_block: int = SPANS_PER_BLOCK
) -> DataFrame:
    """One row per interval between consecutive readings of a service:
    ``service_id, ts`` of the earlier reading, its ticks, the later reading's
    ticks and bytes, and ``copies``: how many times that interval occurs.

    The plan is a single pass: collapse copies, pair within (service, span)
    windows, take each span's first reading from the same window, and join
    every reading with the one-row-per-span bridge table, which is
    partitioned like the readings."""
    distinct = (
        counters.select("service_id", *_READING)
        .groupBy("service_id", *_READING)
        .agg(F.count(F.lit(1)).alias("k"))
        .withColumn("span", F.floor(F.col("ts") / F.lit(span_seconds)))
        .withColumn("okey", _order_key())
    )
    reading = F.struct(*[F.col(c) for c in _READING])
    w = Window.partitionBy("service_id", "span").orderBy("okey")
    paired = distinct.withColumns(
        {"nxt": F.lead(reading).over(w), "span_start": F.lag(F.lit(1)).over(w).isNull()}
    )
    firsts = paired.where("span_start").select("service_id", "span", reading.alias("first"))
    bridges = _next_first(firsts, spans_per_block)
    linked = paired.join(bridges, ["service_id", "span"], "left").withColumn(
        "nxt", F.coalesce(F.col("nxt"), F.col("bridge"))
    )

    # Copies of one reading are consecutive: k copies give k-1 intervals from a
    # reading to its own copy, then one interval to the next distinct reading.
    def interval(later: str | None, copies: Column) -> Column:
        src = (lambda c: F.col(c)) if later is None else (lambda c: F.col(f"{later}.{c}"))
        return F.struct(
            F.col("system_ticks").alias("sys0"),
            F.col("total_ticks").alias("tot0"),
            src("system_ticks").alias("sys1"),
            src("total_ticks").alias("tot1"),
            *[src(b).alias(b) for _, b in _BYTE_COLUMNS],
            copies.cast("bigint").alias("copies"),
        )

    to_self = F.when(F.col("k") > 1, interval(None, F.col("k") - 1))
    to_next = F.when(F.col("nxt").isNotNull(), interval("nxt", F.lit(1)))
    both = F.filter(F.array(to_self, to_next), lambda x: x.isNotNull())
    return linked.select("service_id", "ts", F.explode(both).alias("iv")).select("service_id", "ts", "iv.*")


def _cpu(intervals: DataFrame) -> DataFrame:
    ticks = ("sys0", "tot0", "sys1", "tot1")
    any_null = F.lit(False)
    for t in ticks:
        any_null = any_null | F.col(t).isNull()
    d_sys = F.col("sys1") - F.col("sys0")
    d_tot = F.col("tot1") - F.col("tot0")
    cpu = F.when(any_null, F.lit(-1.0)).when(d_tot != 0, d_sys.cast("double") / d_tot.cast("double"))
    return intervals.withColumn("cpu", cpu).where(F.col("cpu").isNotNull())


def _expand(df: DataFrame) -> DataFrame:
    # An interval that occurs ``copies`` times gives that many rows; copies are
    # bounded per reading and expand inside the task that holds them.
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_rep")


def cpu_share(counters: DataFrame) -> DataFrame:
    """System-mode CPU share per interval between consecutive readings of each
    service (readings ordered by ts, ties by system then total ticks, NULLs
    last). -1 when any of the pair's ticks is NULL; no row when total ticks did
    not change; the last reading of a service gives no row."""
    out = _cpu(_intervals(counters)).select("service_id", "ts", "cpu", "copies")
    return _expand(out).select("service_id", "ts", "cpu")


def counters_to_samples(counters: DataFrame) -> DataFrame:
    """Telemetry samples from raw readings: the CPU share of each interval with
    the earlier reading's service and time, plus RAM and disk of the later
    reading in GiB."""
    out = _cpu(_intervals(counters)).select(
        "service_id",
        "ts",
        "cpu",
        *[_gib(F.col(b)).alias(name) for name, b in _BYTE_COLUMNS],
        "copies",
    )
    return _expand(out).drop("copies")


def host_reboots(
    counters: DataFrame, span_seconds: int = PAIR_SPAN_SECONDS, spans_per_block: int = SPANS_PER_BLOCK
) -> DataFrame:
    """One row per restart of a host: the first reading after its total ticks fell
    back (``ts``, ``total_ticks``) and the reading before (``previous_ts``,
    ``previous_total_ticks``). Readings are in order of ts, then total ticks;
    those without a total are left out."""
    readings = counters.where("total_ticks is not null").select("service_id", "ts", "total_ticks").distinct()
    readings = readings.withColumn("span", F.floor(F.col("ts") / F.lit(span_seconds)))
    reading = F.struct("ts", "total_ticks")
    within = Window.partitionBy("service_id", "span").orderBy("ts", "total_ticks")
    paired = readings.withColumns({"nxt": F.lead(reading).over(within), "place": F.row_number().over(within)})
    firsts = paired.where("place = 1").select("service_id", "span", reading.alias("first"))
    linked = paired.join(_next_first(firsts, spans_per_block), ["service_id", "span"], "left")
    linked = linked.withColumn("nxt", F.coalesce("nxt", "bridge")).where("nxt.total_ticks < total_ticks")
    return linked.select(
        "service_id",
        F.col("nxt.ts").alias("ts"),
        F.col("nxt.total_ticks").alias("total_ticks"),
        F.col("ts").alias("previous_ts"),
        F.col("total_ticks").alias("previous_total_ticks"),
    )


def with_reading_in_force(samples: DataFrame, counters: DataFrame, span_seconds: int = LOOKUP_SECONDS) -> DataFrame:
    """Each sample, unchanged, with the newest reading of its service's host that is
    not younger: ``reading_ts`` and its capacities in GiB as ``host_*``. All are
    NULL where there is none. Readings of one second count as one, with the largest
    value of each field.

    Samples and readings meet by equality of service and time span, so Spark can
    split the spans of a busy service further. A span's readings are one row, which
    also holds the last reading before it; only these rows are put in order."""
    spans_of = F.floor(F.col("ts") / F.lit(span_seconds)).alias("_span")
    reading = F.struct(F.col("ts").alias("reading_ts"), *[_gib(F.col(b)).alias(f"host_{name}") for name, b in _BYTE_COLUMNS])
    own = (
        counters.groupBy("service_id", "ts")
        .agg(*[F.max(b).alias(b) for _, b in _BYTE_COLUMNS])
        .groupBy("service_id", spans_of)
        .agg(F.array_sort(F.collect_list(reading)).alias("readings"))
    )
    spans = own.join(samples.select("service_id", spans_of).distinct(), ["service_id", "_span"], "full")
    earlier = Window.partitionBy("service_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    last_before = F.last(F.try_element_at("readings", F.lit(-1)), ignorenulls=True).over(earlier)
    in_force = spans.select("service_id", "_span", last_before.alias("_before"), F.col("readings").alias("_readings"))
    joined = samples.withColumn("_span", spans_of).join(in_force, ["service_id", "_span"], "left")
    started = F.filter("_readings", lambda r: r["reading_ts"] <= F.col("ts"))
    found = F.coalesce(F.try_element_at(started, F.lit(-1)), F.col("_before"))
    return joined.withColumn("_found", found).select(*samples.columns, "_found.*")
