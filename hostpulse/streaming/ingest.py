"""Continuous ingest of wire datagrams into the CSV sample logs.

Each micro-batch is one arrival batch, under a number that it claims in the store
(see ``claim_number``), so streams with different checkpoints can take turns. Its
ingestable datagrams are appended as CSV to the master log and then to the
recent log, both under ``ingest_batch=<id>``, and the datagrams that cannot be
ingested go with their payload and the reason to the quarantine. Each directory is written
into staging and renamed into place, so a log never shows half a batch and a
replayed micro-batch finds its directories complete and rewrites nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostpulse.plans import lambda_store
from hostpulse.schemas import METRICS, SAMPLE_COLUMNS
from hostpulse.sinks import storage
from hostpulse.sources import archive, sample_log, wire
from hostpulse.streaming._common import DATAGRAM_SCHEMA, micro_batch, read_files, with_trigger


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/ingest_batch={int(batch_id)}"


def _write_once(df: DataFrame, target: str, fmt: str, options: dict[str, str] | None = None) -> None:
    spark = df.sparkSession
    if storage.is_complete(spark, target):
        return
    staging = f"{target.rsplit('/', 1)[0]}/_staging/{target.rsplit('/', 1)[1]}-{storage.new_tag()}"
    try:
        writer = df.write.format(fmt).mode("errorifexists")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save(staging)
        if storage.exists(spark, target):  # half made by a run that was stopped
            storage.rename(spark, target, f"{staging}-incomplete")
        if not storage.rename(spark, staging, target):
            raise RuntimeError(f"could not move {staging} to {target}")
    finally:
        storage.remove_own(spark, staging)


def ingest_batch(datagrams: DataFrame, store: str, batch_id: int, payload_col: str = "payload") -> None:
    """Ingest one arrival batch of datagrams into the store's logs."""
    decoded = wire.decode_wire(datagrams, payload_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = decoded.where(F.col("ingestable")).select(
            # As float32, so that the log holds the number as it was sent.
            F.col("service_name").cast("int").alias("service_id"), "ts", *[F.col(c).cast("float").alias(c) for c in METRICS]
        )
        csv = {"header": "false"}
        _write_once(valid, _batch_dir(f"{store}/master", batch_id), "csv", csv)
        _write_once(valid, _batch_dir(f"{store}/recent", batch_id), "csv", csv)
        bad = decoded.where(~F.col("ingestable")).select(*datagrams.columns, "reason")
        _write_once(bad, _batch_dir(f"{store}/quarantine", batch_id), "parquet")
    finally:
        decoded.unpersist()


def seed_from_archive(lines: DataFrame, store: str) -> int:
    """Put the samples of JSON-lines archive ``lines`` into the store's logs, as one
    arrival batch whose number is returned. Any invalid line fails the call, which
    then adds nothing; a call for a store that has been seeded finds it done."""
    spark = lines.sparkSession
    number = storage.claim_number(spark, store, "archive", lambda: _next_arrival_batch(spark, store))
    samples = archive.archive_samples(lines).select(*SAMPLE_COLUMNS)
    for log in ("master", "recent"):
        _write_once(samples, _batch_dir(f"{store}/{log}", number), "csv", {"header": "false"})
    return number


def stream_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the ingest stream over datagram files arriving in ``landing``:
    Parquet files of ``recv_id, recv_ts, payload`` (``fmt='parquet'``) or text
    files with one received payload per line (``fmt='text'``, where the
    receive id and time are unknown and left NULL)."""
    if fmt == "parquet":
        source = read_files(spark, landing, "parquet", DATAGRAM_SCHEMA, max_files_per_trigger)
    elif fmt == "text":
        lines = read_files(spark, landing, "text", None, max_files_per_trigger)
        source = lines.select(
            F.lit(None).cast("bigint").alias("recv_id"),
            F.lit(None).cast("timestamp").alias("recv_ts"),
            F.col("value").alias("payload"),
        )
    else:
        raise ValueError(f"fmt must be 'parquet' or 'text', not {fmt!r}")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        number = storage.claim_number(spark, store, micro_batch(spark, checkpoint, batch_id), lambda: _next_arrival_batch(spark, store))
        ingest_batch(df, store, number)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _arrival_batches(spark: SparkSession, store: str) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in storage.list_dirs(spark, f"{store}/master") if d.startswith("ingest_batch=")]


def _next_arrival_batch(spark: SparkSession, store: str) -> int:
    return max(_arrival_batches(spark, store), default=-1) + 1


def read_master_log(spark: SparkSession, store: str) -> DataFrame:
    """The master log: every ingested sample with its ``ingest_batch``."""
    return sample_log.scan_samples(spark, f"{store}/master")


def read_recent_log(spark: SparkSession, store: str, after_batch: int | None = None) -> DataFrame:
    """The recent log without the batches already covered by the batch view:
    those up to ``after_batch``, by default up to the newest retirement mark."""
    if after_batch is None:
        after_batch = lambda_store.retired_upto(spark, store)
    rows = sample_log.scan_samples(spark, f"{store}/recent")
    if after_batch is not None:
        rows = rows.where(F.col("ingest_batch") > after_batch)
    return rows


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/quarantine")



def refresh_store(spark: SparkSession, store: str, upto: int | None = None, incremental: bool = True) -> tuple[int, str]:
    """Refresh the store's batch view from its own master log, by default
    incrementally from the newest earlier version; the master log is
    partitioned by ``ingest_batch``, so only the new batches are read.

    Covers no batch from the first one on that a stream has claimed and not
    written yet, whatever ``upto`` says: a view never looks back at the batches it
    covers, so rows that arrive there later would be lost."""
    batches = _arrival_batches(spark, store)
    waiting = storage.first_unfinished(spark, store, [b for b in batches if storage.is_complete(spark, _batch_dir(f"{store}/master", b))])
    ready = [b for b in batches if waiting is None or b < waiting]
    if not ready:
        raise ValueError("no arrival batch is complete yet")
    upto = max(ready) if upto is None else min(upto, max(ready))
    return lambda_store.refresh_batch_view(read_master_log(spark, store), store, upto, incremental=incremental)
