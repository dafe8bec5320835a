"""Freeing the space of stored data that a published batch view covers.

The recent log, the speed deltas and older versions of the batch view only serve
until a newer version covers their arrival batches. Here they are deleted, once that
version is complete. The master log stays: every view can be made from it again.

Only folders that this process wrote itself are deleted, as a long-running ingest
does with its own. Others are returned by name, for the operator to decide on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.operators import rollups
from hostpulse.plans import lambda_store
from hostpulse.schemas import SAMPLE_COLUMNS
from hostpulse.sinks import publish, storage
from hostpulse.sources import sample_log


def _place_by_batch(rows: DataFrame, root: str, name: str, fmt: str) -> None:
    """Write ``rows`` in one job, with a folder ``<name><ingest_batch>`` for each
    arrival batch, none of which appears before it is complete."""
    spark, staging = rows.sparkSession, f"{root}/_staging/{storage.new_tag()}"
    try:
        rows.repartition("part").write.partitionBy("part").format(fmt).save(staging)
        for folder in storage.list_dirs(spark, staging):
            if folder.startswith("part="):
                batch = int(folder.removeprefix("part="))
                storage.write_marker(spark, f"{staging}/{folder}/_SUCCESS", "complete")
                storage.rename(spark, f"{staging}/{folder}", f"{root}/{name}{lambda_store.run_tag(batch) if fmt == 'parquet' else batch}")
    finally:
        storage.remove_own(spark, staging)


def load_store(samples: DataFrame, store: str) -> None:
    """A store's logs and speed deltas from typed samples, apart for each arrival
    batch as an ingest stream leaves them."""
    marked = F.col("ingest_batch").alias("part")
    for log in ("master", "recent"):
        _place_by_batch(samples.select(*SAMPLE_COLUMNS, marked), f"{store}/{log}", "ingest_batch=", "csv")
    deltas = rollups.second_rollup(samples, extra_keys=("ingest_batch",))
    _place_by_batch(deltas.select("*", marked), f"{store}/{lambda_store.SPEED}", lambda_store.RUN_PREFIX, "parquet")


def _log_folders(spark: SparkSession, store: str, log: str) -> dict[int, str]:
    names = [d for d in storage.list_dirs(spark, f"{store}/{log}") if d.startswith("ingest_batch=")]
    return {int(d.split("=", 1)[1]): f"{store}/{log}/{d}" for d in names}


def _last_batches(spark: SparkSession, store: str) -> dict[str, int]:
    """The folder of each speed run and the last arrival batch that it holds."""
    deltas = lambda_store.read_speed_files(spark, store)
    if deltas is None:
        return {}
    run = F.regexp_extract(F.col("_metadata.file_path"), rf"/{lambda_store.RUN_PREFIX}(\d+)/", 1)
    last = deltas.groupBy(run.alias("run")).agg(F.max("ingest_batch").alias("last")).collect()
    return {publish.version_path(f"{store}/{lambda_store.SPEED}", r.run, lambda_store.RUN_PREFIX): r.last for r in last}


def retire_covered(spark: SparkSession, store: str, age: int = 0) -> list[str]:
    """Delete the recent log and the speed deltas of arrival batches that the newest
    batch view has covered for ``age`` batches, and all older batch views. Returns
    the folders that are covered too but were written by another process. Reports
    over the whole store stay the same, and so does everything in a second run."""
    if age < 0:
        raise ValueError("only covered batches can be retired")
    versions = lambda_store.batch_versions(spark, store)
    if not versions:
        return []
    upto = versions[-1] - age
    covered = [path for batch, path in _log_folders(spark, store, "recent").items() if batch <= upto]
    covered += [path for path, last in _last_batches(spark, store).items() if last <= upto]
    covered += [publish.version_path(f"{store}/{lambda_store.BATCH}", lambda_store.batch_tag(v)) for v in versions[:-1]]
    return [path for path in covered if not storage.remove_placed(spark, path)]


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """Per arrival batch, the samples in the master log (``master_rows``), in the
    recent log (``recent_rows``) and in the speed deltas (``speed_rows``)."""
    columns = ("master_rows", "recent_rows", "speed_rows")
    parts = []
    for log, name in (("master", columns[0]), ("recent", columns[1])):
        if _log_folders(spark, store, log):
            parts.append(sample_log.scan_samples(spark, f"{store}/{log}").select("ingest_batch", F.lit(1).alias(name)))
    deltas = lambda_store.read_speed_deltas(spark, store)
    if deltas is not None:
        parts.append(deltas.select("ingest_batch", F.col("sample_count").alias(columns[2])))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    missing = [F.lit(None).cast("long").alias(c) for c in columns if c not in stacked.columns]
    return stacked.select("*", *missing).groupBy("ingest_batch").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns))
