"""Intermediate tables, written once to the folder that the cluster shares.

A staged table cuts the lineage: a lost executor costs a re-read, not a new run
of what came before. Each one lies in a new folder. ``drop`` removes those that no
DataFrame needs any more, ``release`` all that this process made."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hostpulse.sinks import storage

_staged: dict[DataFrame, str] = {}
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stage(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """``df``, written and read again. What was shuffled for it is removed at once:
    otherwise it stays on the disks until the driver happens to collect garbage. Python
    functions get ``batch_rows`` rows at a time at most; whole texts take much memory."""
    spark = df.sparkSession
    path = storage.fresh_dir(spark, label)
    settings = {_CLEAN_UP: "true"} | ({_BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    _staged[table] = path
    return table


def drop(*tables: DataFrame) -> None:
    for table in tables:
        if path := _staged.pop(table, None):
            storage.remove_own(table.sparkSession, path)


def release(spark: SparkSession, keep: Collection[DataFrame] = ()) -> None:
    drop(*[table for table in _staged if table not in keep])
