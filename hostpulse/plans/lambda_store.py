"""The batch and speed layers of one telemetry store, split by arrival batch.

Layout under a store root::

    batch/version=<H>/day=<d>/      minute view of every sample with ingest_batch <= H
    speed/run=<id>/                 per-second deltas, keyed also by ingest_batch
    speed_compacted/version=<R>/    per-second view of all speed runs up to R
    recent/_retired/upto=<H>        marks recent-log batches <= H as covered

The layers are split by **arrival** batch, never by event time: a version
tagged H holds exactly the samples that arrived in batches up to H, so the
speed deltas of later batches complete it and every sample counts once, late
ones included. All writes go through versioned publishing: a rerun of a step
finds its complete output and does nothing, and readers only ever see
complete versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.time import floor_to
from hostpulse.operators import rollups
from hostpulse.schemas import VIEW_COLUMNS
from hostpulse.sinks import publish, storage

BATCH = "batch"
SPEED = "speed"
SPEED_COMPACTED = "speed_compacted"
RUN_PREFIX = "run="
DAY_SECONDS = 86400


def _root(store: str, part: str) -> str:
    return f"{store.rstrip('/')}/{part}"


def batch_tag(upto: int) -> str:
    """Version tag of the batch view covering arrival batches up to ``upto``;
    zero-padded so that tags sort in batch order."""
    if upto < 0:
        raise ValueError("arrival batches are numbered from 0")
    return f"{int(upto):020d}"


def run_tag(run_id: int) -> str:
    if run_id < 0:
        raise ValueError("run ids are numbered from 0")
    return f"{int(run_id):020d}"


def with_day(view: DataFrame) -> DataFrame:
    """Add the UTC day number used to partition stored views."""
    return view.withColumn("day", F.floor(F.col("bucket_ts") / F.lit(DAY_SECONDS)).cast("bigint"))


def read_view_version(spark: SparkSession, path: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A day-partitioned stored view; with bounds, only the days that can hold
    buckets in [lo, hi] are listed and read (partition pruning)."""
    df = spark.read.parquet(path)
    if lo is not None and hi is not None:
        df = df.where(F.col("day").between(lo // DAY_SECONDS, hi // DAY_SECONDS))
    return df.select(*VIEW_COLUMNS)


# -- batch layer -----------------------------------------------------------------


def highest_batch(master: DataFrame) -> int:
    """The highest arrival batch present (one aggregated value to the driver)."""
    value = master.agg(F.max("ingest_batch")).first()[0]
    if value is None:
        raise ValueError("the sample log holds no rows")
    return int(value)


def refresh_batch_view(
    master: DataFrame, store: str, upto: int | None = None, incremental: bool = False
) -> tuple[int, str]:
    """Recompute the minute view of every logged sample with ``ingest_batch <=
    upto`` (default: the highest batch present), whatever its event time, and
    publish it as version ``upto``. Nothing happens when that version is
    already complete; the previous version stays readable until the new one is
    in place. Afterwards the recent-log batches up to ``upto`` are marked as
    covered. Returns ``(upto, version path)``.

    With ``incremental`` the newest complete version H' below ``upto`` is
    merged with the rollup of the batches in (H', upto] only; since views merge
    exactly, the result is the same as a full recompute, while a master log
    partitioned by ``ingest_batch`` is read only for the new batches."""
    spark = master.sparkSession
    h = highest_batch(master) if upto is None else int(upto)
    root = _root(store, BATCH)
    target = publish.version_path(root, batch_tag(h))
    if not storage.is_complete(spark, target):
        older = [v for v in batch_versions(spark, store) if v < h] if incremental else []
        if older:
            base = read_view_version(spark, publish.version_path(root, batch_tag(older[-1])))
            fresh = master.where((F.col("ingest_batch") > older[-1]) & (F.col("ingest_batch") <= h))
            view = rollups.merge_views(base, rollups.minute_rollup(fresh)).select(*VIEW_COLUMNS)
        else:
            view = rollups.minute_rollup(master.where(F.col("ingest_batch") <= h))
        view = with_day(view).repartitionByRange("day", "service_id", "bucket_ts")
        target = publish.publish(view, root, batch_tag(h), partition_by=("day",), reads_own_versions=bool(older))
    retire_recent(spark, store, h)
    return h, target


def retire_recent(spark: SparkSession, store: str, upto: int) -> None:
    """Mark recent-log batches up to ``upto`` as covered by the batch view.
    Readers of the recent log skip them; the files stay until a retention
    policy removes them."""
    storage.write_marker(spark, f"{_root(store, 'recent')}/_retired/upto={batch_tag(upto)}", str(upto))


def retired_upto(spark: SparkSession, store: str) -> int | None:
    names = storage.list_files(spark, f"{_root(store, 'recent')}/_retired")
    marks = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")]
    return max(marks) if marks else None


def batch_versions(spark: SparkSession, store: str) -> list[int]:
    return [int(t) for t in publish.versions(spark, _root(store, BATCH))]


# -- speed layer -----------------------------------------------------------------


def write_speed_deltas(samples: DataFrame, store: str, run_id: int) -> str:
    """Publish the per-second deltas of ``samples`` as run ``run_id``, keyed by
    service, second and arrival batch. A replayed run finds its complete output
    and adds nothing."""
    deltas = rollups.second_rollup(samples, extra_keys=("ingest_batch",))
    return publish.publish(deltas, _root(store, SPEED), run_tag(run_id), prefix=RUN_PREFIX)


def speed_runs(spark: SparkSession, store: str) -> list[int]:
    return [int(t) for t in publish.versions(spark, _root(store, SPEED), prefix=RUN_PREFIX)]


def read_speed_files(spark: SparkSession, store: str, runs: list[int] | None = None) -> DataFrame | None:
    """The files of the given or all complete speed runs."""
    runs = speed_runs(spark, store) if runs is None else runs
    paths = [publish.version_path(_root(store, SPEED), run_tag(r), RUN_PREFIX) for r in runs]
    return spark.read.parquet(*paths) if paths else None


def read_speed_deltas(
    spark: SparkSession, store: str, after_batch: int | None = None, runs: list[int] | None = None
) -> DataFrame | None:
    """The stored deltas (with ``ingest_batch``) of the given or all complete
    runs, restricted to arrival batches after ``after_batch``."""
    deltas = read_speed_files(spark, store, runs)
    if deltas is None:
        return None
    if after_batch is not None:
        deltas = deltas.where(F.col("ingest_batch") > after_batch)
    return deltas.select(*VIEW_COLUMNS, "ingest_batch")


def compact_speed(spark: SparkSession, store: str) -> str | None:
    """Fold all speed runs into one per-second view, published as version R,
    the highest run folded in. Starts from the previous compaction, so each run
    is read once; the run files stay for readers that need arrival batches.

    Stops before the first run that a stream has claimed and not written yet:
    readers look for runs above R only."""
    runs = speed_runs(spark, store)
    waiting = storage.first_unfinished(spark, _root(store, SPEED), runs)
    runs = [r for r in runs if waiting is None or r < waiting]
    if not runs:
        return None
    highest = runs[-1]
    root = _root(store, SPEED_COMPACTED)
    done = [int(t) for t in publish.versions(spark, root)]
    if done and done[-1] >= highest:
        return publish.version_path(root, run_tag(done[-1]))
    parts = []
    if done:
        parts.append(spark.read.parquet(publish.version_path(root, run_tag(done[-1]))).select(*VIEW_COLUMNS))
    newer = [r for r in runs if not done or r > done[-1]]
    deltas = read_speed_deltas(spark, store, runs=newer)
    parts.append(deltas.select(*VIEW_COLUMNS))
    merged = rollups.merge_views(*parts).select(*VIEW_COLUMNS)
    # One compacted file set replaces many small per-run files; a modest
    # number of output partitions keeps files large.
    return publish.publish(merged, root, run_tag(highest), reads_own_versions=True)


def read_speed_view(spark: SparkSession, store: str) -> DataFrame:
    """The current per-second view: the newest compaction plus later runs."""
    root = _root(store, SPEED_COMPACTED)
    done = [int(t) for t in publish.versions(spark, root)]
    parts = []
    if done:
        parts.append(spark.read.parquet(publish.version_path(root, run_tag(done[-1]))).select(*VIEW_COLUMNS))
    newer = [r for r in speed_runs(spark, store) if not done or r > done[-1]]
    deltas = read_speed_deltas(spark, store, runs=newer) if newer else None
    if deltas is not None:
        parts.append(deltas.select(*VIEW_COLUMNS))
    if not parts:
        raise FileNotFoundError(f"no speed data under {store}")
    return rollups.merge_views(*parts).select(*VIEW_COLUMNS)


# -- serving ---------------------------------------------------------------------


def lambda_minute_view(
    spark: SparkSession, store: str, upto: int, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """A current minute view: the newest complete batch version covering
    arrival batches up to at most ``upto``, plus the speed deltas of every later
    arrival batch moved to minute starts. Sums and counts add, peaks take the
    maximum and are floored at 0, so each sample counts exactly once. With
    bounds, only days and seconds that can fall in [lo, hi] are read, and the
    result holds the minutes that start in that range."""
    covered = [h for h in batch_versions(spark, store) if h <= upto]
    parts = []
    after = None
    if covered:
        after = covered[-1]
        parts.append(read_view_version(spark, publish.version_path(_root(store, BATCH), batch_tag(after)), lo, hi))
    deltas = read_speed_deltas(spark, store, after_batch=after)
    if deltas is not None:
        if lo is not None and hi is not None:
            deltas = deltas.where(F.col("bucket_ts").between(floor_to(F.lit(lo), 60), hi + 59))
        moved = deltas.select(*VIEW_COLUMNS).withColumn("bucket_ts", floor_to("bucket_ts", 60))
        parts.append(moved)
    if not parts:
        raise FileNotFoundError(f"no batch version or speed data under {store}")
    view = rollups.merge_views(*parts, floor_peaks=True).select(*VIEW_COLUMNS)
    if lo is not None and hi is not None:
        view = view.where(F.col("bucket_ts").between(lo, hi))
    return view


def claim_run(spark: SparkSession, store: str, owner: str) -> int:
    """The speed run that ``owner`` writes, which no other owner gets."""

    def next_run() -> int:
        runs = speed_runs(spark, store)
        return runs[-1] + 1 if runs else 0

    return storage.claim_number(spark, _root(store, SPEED), owner, next_run)


def backfill_speed_runs(samples: DataFrame, store: str, run_id: int | None = None) -> list[int]:
    """Run the speed layer over a whole sample log in one Spark job: the
    per-second deltas of every arrival batch, kept apart by ``ingest_batch``,
    are published together as one run. Readers select arrival batches by that
    column, so one run serves them all; a rerun finds the run complete and adds
    nothing. Returns the runs now stored."""
    spark = samples.sparkSession
    write_speed_deltas(samples, store, claim_run(spark, store, "backfill") if run_id is None else run_id)
    return speed_runs(spark, store)
