"""Streams that keep the speed and minute views current.

* :func:`stream_speed_view` reads the recent CSV log as it grows and stores
  each micro-batch's per-second deltas as one speed run; the view is the
  merge of all runs on read (sum, max, count), so late rows simply add to
  their own second.
* :func:`stream_minute_view` reads the same log and merges each micro-batch's
  minute rollup into an updatable minute store, rewriting only the days the
  micro-batch touches.
* :func:`stream_wire_second_view` builds the speed view straight from wire
  datagrams, setting the ones that cannot be ingested aside.

No watermark is used: aggregation state lives in the stores, not in Spark's
state store, so no row is ever too late.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostpulse.functions.names import wire_service_id
from hostpulse.operators import rollups
from hostpulse.plans import lambda_store, minute_store
from hostpulse.schemas import SAMPLE_COLUMNS
from hostpulse.sinks import storage
from hostpulse.sources import sample_log, wire
from hostpulse.streaming._common import DATAGRAM_SCHEMA, micro_batch, read_files, with_trigger
from hostpulse.streaming.ingest import _batch_dir, _write_once


def recent_log_stream(spark: SparkSession, recent_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed samples of the recent CSV log as a stream, with ``ingest_batch``
    taken from the ``ingest_batch=<n>`` folder of each file."""
    lines = read_files(spark, recent_dir, "text", None, max_files_per_trigger)
    rows = sample_log.parse_sample_lines(lines, "value", keep=("ingest_batch",))
    return rows.withColumn("ingest_batch", F.col("ingest_batch").cast("bigint"))


def stream_speed_view(
    spark: SparkSession,
    recent_dir: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the store's per-second speed view current from the recent log.

    Each micro-batch adds one run of small files; with ``compact_every`` the
    runs are folded into one compacted view after every that many
    micro-batches, so readers open few files however long the stream runs."""
    source = recent_log_stream(spark, recent_dir, max_files_per_trigger)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        run = lambda_store.claim_run(spark, store, micro_batch(spark, checkpoint, batch_id))
        lambda_store.write_speed_deltas(df, store, run)
        if compact_every and (batch_id + 1) % compact_every == 0:
            lambda_store.compact_speed(spark, store)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def stream_minute_view(
    spark: SparkSession,
    recent_dir: str,
    minute_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep an updatable minute view current from the recent log: each trigger
    merges its rows' minute rollup into the minutes it touches; the commit
    records the micro-batch, so a replay adds nothing."""
    source = recent_log_stream(spark, recent_dir, max_files_per_trigger)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        stream = storage.qualify(spark, checkpoint), batch_id
        minute_store.commit_rows(spark, minute_root, rollups.minute_rollup(df), stream=stream)

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def wire_batch_to_speed(datagrams: DataFrame, store: str, batch_id: int) -> None:
    """One micro-batch of datagrams: ingestable ones become a speed run keyed
    by arrival batch ``batch_id``, the rest go to the quarantine."""
    decoded = wire.decode_wire(datagrams).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        samples = decoded.where(F.col("ingestable")).select(
            wire_service_id(F.col("service_name")).alias("service_id"),
            *SAMPLE_COLUMNS[1:],
            F.lit(int(batch_id)).cast("bigint").alias("ingest_batch"),
        )
        lambda_store.write_speed_deltas(samples, store, batch_id)
        bad = decoded.where(~F.col("ingestable")).select(*datagrams.columns, "reason")
        _write_once(bad, _batch_dir(f"{store}/quarantine", batch_id), "parquet")
    finally:
        decoded.unpersist()


def stream_wire_second_view(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the per-second speed view current straight from datagram files."""
    source = read_files(spark, landing, "parquet", DATAGRAM_SCHEMA, max_files_per_trigger)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        wire_batch_to_speed(df, store, lambda_store.claim_run(spark, store, micro_batch(spark, checkpoint, batch_id)))

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_minute_view(spark: SparkSession, minute_root: str) -> DataFrame:
    view = minute_store.read_minute_store(spark, minute_root)
    if view is None:
        raise FileNotFoundError(f"no committed minutes under {minute_root}")
    return view
