"""Streams: late rows, stops and restarts, replayed micro-batches."""

import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.operators import rollups
from hostpulse.plans import lambda_store, minute_store
from hostpulse.schemas import SAMPLE_COLUMNS, SAMPLE_SCHEMA, VIEW_COLUMNS
from hostpulse.sinks.sample_log import append_sample_log
from hostpulse.streaming import views
from tests.test_stores import samples

TO_END = {"availableNow": True}


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*VIEW_COLUMNS).collect())


def land(df, recent, batches):
    part = df.where(F.col("ingest_batch").isin(batches)).repartition("ingest_batch")
    append_sample_log(part, recent, partition_by=("ingest_batch",))


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_speed_and_minute_streams_survive_restarts(spark, scratch):
    data = samples(spark, seed=21)
    recent = os.path.join(scratch, "recent")
    store, minutes = os.path.join(scratch, "store"), os.path.join(scratch, "minutes")

    def start_all():
        run(views.stream_speed_view(spark, recent, store, os.path.join(scratch, "cp-speed"), TO_END, 3))
        run(views.stream_minute_view(spark, recent, minutes, os.path.join(scratch, "cp-min"), TO_END, 3))

    land(data, recent, [0, 1, 2, 3])
    start_all()
    # A restart with no new files changes nothing.
    start_all()
    land(data, recent, [4, 5, 6, 7, 8, 9])
    start_all()
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))
    assert rows_of(views.read_minute_view(spark, minutes)) == rows_of(rollups.minute_rollup(data))


def test_replayed_micro_batch_adds_nothing(spark, scratch):
    data = samples(spark, seed=22)
    store = os.path.join(scratch, "store")
    lambda_store.write_speed_deltas(data, store, 7)
    lambda_store.write_speed_deltas(data, store, 7)
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))


def as_logged(samples):
    """Samples as the log gives them back: metrics as the shortest text of a float32."""
    return samples.withColumns({c: samples[c].cast("float").cast("string").cast("double") for c in SAMPLE_COLUMNS[2:]})


def logged(samples):
    return sorted(tuple(r) for r in as_logged(samples).collect())


def _land_datagrams(spark, landing, cases, start):
    df = spark.createDataFrame(
        [(start + i, None, p) for i, p in enumerate(cases)], "recv_id bigint, recv_ts timestamp, payload string"
    )
    df.coalesce(1).write.mode("append").parquet(landing)
    return df


def test_samples_schema_is_shared():
    assert [f.name for f in SAMPLE_SCHEMA.fields] == list(SAMPLE_COLUMNS)
    assert isinstance(SAMPLE_SCHEMA["ts"].dataType, T.LongType)


def test_speed_stream_compacts_as_it_goes(spark, scratch):
    data = samples(spark, seed=23)
    recent = os.path.join(scratch, "recent")
    store = os.path.join(scratch, "store")
    land(data, recent, list(range(10)))
    run(views.stream_speed_view(spark, recent, store, os.path.join(scratch, "cp"), TO_END, 2, compact_every=2))
    assert os.listdir(os.path.join(store, "speed_compacted"))
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))


def test_streams_after_a_backfill_or_with_a_new_checkpoint_lose_nothing(spark, scratch):
    data = samples(spark, seed=24)
    store, minutes = os.path.join(scratch, "store"), os.path.join(scratch, "minutes")
    recent_a, recent_b = os.path.join(scratch, "recent-a"), os.path.join(scratch, "recent-b")
    old = data.where("ingest_batch < 4")
    # The stores already hold run 0 and commit 0 before any stream starts.
    lambda_store.backfill_speed_runs(old, store)
    minute_store.init_minute_store(spark, minutes, rollups.minute_rollup(old))
    land(data, recent_a, [4, 5, 6])
    run(views.stream_speed_view(spark, recent_a, store, os.path.join(scratch, "cp-speed-1"), TO_END))
    run(views.stream_minute_view(spark, recent_a, minutes, os.path.join(scratch, "cp-min-1"), TO_END))
    # A second stream with its own checkpoint over other files.
    land(data, recent_b, [7, 8, 9])
    run(views.stream_speed_view(spark, recent_b, store, os.path.join(scratch, "cp-speed-2"), TO_END))
    run(views.stream_minute_view(spark, recent_b, minutes, os.path.join(scratch, "cp-min-2"), TO_END))
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))
    assert rows_of(views.read_minute_view(spark, minutes)) == rows_of(rollups.minute_rollup(data))
