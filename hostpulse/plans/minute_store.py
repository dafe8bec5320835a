"""An updatable minute view: merge new rollups into the stored minutes.

Layout under a store root::

    day=<d>/v=<attempt>/      a file set with the minutes of UTC day d
    _commits/<seq>            commit record

A commit rewrites only the days its new rows touch (copy-on-write per day): it
reads each such day's current file set, merges the new rows in (sums and counts
add, peaks take the maximum) and writes the day anew, in folders that no other
attempt uses. Its record then names the current file set of every day, the
arrival batches applied so far and the last micro-batch of every stream, so one
small file tells a reader what to open, files of an attempt that was cut short
are never read, and nothing is applied twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.operators import rollups
from hostpulse.schemas import VIEW_COLUMNS, VIEW_SCHEMA
from hostpulse.sinks import storage

DAY_SECONDS = 86400
_COMMITS = "_commits"


def _seq_name(seq: int) -> str:
    return f"{int(seq):020d}"


def commits(spark: SparkSession, root: str) -> list[int]:
    """Committed sequence numbers, oldest first."""
    return sorted(int(n) for n in storage.list_files(spark, f"{root}/{_COMMITS}") if n.isdigit())


def _newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and record of the newest commit; -1 for an empty store."""
    for seq in reversed(commits(spark, root)):
        if record := storage.read_marker(spark, f"{root}/{_COMMITS}/{_seq_name(seq)}"):  # else cut short
            return seq, json.loads(record)
    return -1, {"applied": [], "days": {}, "streams": {}}


def applied_batches(spark: SparkSession, root: str) -> set[int]:
    return set(_newest(spark, root)[1]["applied"])


def read_minute_store(spark: SparkSession, root: str, days: Iterable[int] | None = None) -> DataFrame | None:
    """The committed minute view (optionally only the given days)."""
    seq, record = _newest(spark, root)
    if seq < 0:
        return None
    wanted = None if days is None else {str(d) for d in days}
    paths = [f"{root}/{folder}" for d, folder in sorted(record["days"].items()) if wanted is None or d in wanted]
    if not paths:
        return spark.createDataFrame([], VIEW_SCHEMA)
    return spark.read.parquet(*paths).select(*VIEW_COLUMNS)


def _day(bucket):
    # Rows without a bucket start are kept in day partition -1.
    return F.coalesce(F.floor(bucket / F.lit(DAY_SECONDS)).cast("bigint"), F.lit(-1).cast("bigint"))


def _touched_days(rows: DataFrame) -> list[int]:
    # One value per distinct UTC day: a small, bounded list.
    days = rows.select(_day(F.col("bucket_ts")).alias("day")).distinct()
    return sorted(int(r[0]) for r in days.collect())


def commit_rows(
    spark: SparkSession, root: str, new_rows: DataFrame, applied: Iterable[int] = (), stream: tuple[str, int] | None = None
) -> int:
    """Merge minute-view rows into the store and return the commit's number.

    ``applied`` are the arrival batches that the rows come from. ``stream`` names
    a stream and its micro-batch; one that was committed before adds nothing."""
    before, record = _newest(spark, root)
    if stream and record["streams"].get(stream[0], -1) >= stream[1]:
        return before
    # The new rows are folded once and kept for both the day listing and the
    # write; they are a rollup, far smaller than the samples behind them.
    staged = rollups.regroup(new_rows.select(*VIEW_COLUMNS)).select(*VIEW_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = _write_days(spark, root, staged, record["days"])
    finally:
        staged.unpersist()
    record = {
        "applied": sorted({*record["applied"], *applied}),
        "days": record["days"] | written,
        "streams": record["streams"] | (dict([stream]) if stream else {}),
    }
    if not storage.write_marker(spark, f"{root}/{_COMMITS}/{_seq_name(before + 1)}", json.dumps(record)):
        raise RuntimeError(f"another job committed to {root} meanwhile")
    return before + 1


def _write_days(spark: SparkSession, root: str, staged: DataFrame, current: dict[str, str]) -> dict[str, str]:
    """Write the days that ``staged`` touches anew; returns their folders."""
    days = _touched_days(staged)
    if not days:
        return {}
    old_paths = [f"{root}/{current[str(d)]}" for d in days if str(d) in current]
    merged = staged
    if old_paths:
        merged = rollups.merge_views(staged, spark.read.parquet(*old_paths).select(*VIEW_COLUMNS)).select(*VIEW_COLUMNS)
    attempt = uuid.uuid4().hex
    staging = f"{root}/_staging/{attempt}"
    folders = {str(d): f"day={d}/v={attempt}" for d in days}
    try:
        # Range partitioning by day keeps each day in few files.
        rows = merged.withColumn("day", _day(F.col("bucket_ts"))).repartitionByRange("day", "service_id", "bucket_ts")
        rows.write.mode("errorifexists").partitionBy("day").parquet(staging)
        for day, folder in folders.items():
            if not storage.rename(spark, f"{staging}/day={day}", f"{root}/{folder}"):
                raise RuntimeError(f"could not move day {day} into {root}")
    finally:
        storage.remove_own(spark, staging)
    return folders


def init_minute_store(spark: SparkSession, root: str, view: DataFrame) -> int:
    """Load an existing minute view as the store's first commit."""
    if commits(spark, root):
        return commits(spark, root)[-1]
    return commit_rows(spark, root, view)


def upsert_samples(spark: SparkSession, root: str, samples: DataFrame) -> int | None:
    """Merge the minute rollup of the samples of arrival batches not yet
    applied; returns the commit seq, or None when there was nothing new."""
    present = sorted(int(r[0]) for r in samples.select("ingest_batch").distinct().collect() if r[0] is not None)
    todo = [b for b in present if b not in applied_batches(spark, root)]
    if not todo:
        return None
    fresh = samples.where(F.col("ingest_batch").isin(todo))
    return commit_rows(spark, root, rollups.minute_rollup(fresh), applied=todo)
