"""Versioned publishing and the batch, speed and minute stores."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.operators import rollups
from hostpulse.plans import lambda_store, minute_store, retention
from hostpulse.schemas import SAMPLE_SCHEMA, VIEW_COLUMNS
from hostpulse.sinks import exports, storage
from hostpulse.sources import views

SCHEMA = T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("ingest_batch", T.LongType())])


def samples(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        batch = rnd.randint(0, 9)
        # Arrival batches are five minutes long; some rows arrive hours late.
        ts = 1772409600 + batch * 300 + rnd.randint(0, 299) - rnd.choice([0, 0, 0, 0, 7200, 86400])
        rows.append((rnd.choice([1, 1, 2, 3]), ts, rnd.randint(-1, 1024) / 1024, 8.0, rnd.randint(0, 64) / 8, 100.0, 50.0, batch))
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*VIEW_COLUMNS).collect())


def test_an_export_replaces_the_one_before_and_refuses_own_inputs(spark, scratch):
    root = os.path.join(scratch, "exports")
    view = rollups.minute_rollup(samples(spark))
    exports.write_batch_layout(view, root)
    exports.write_batch_layout(view, root)
    assert spark.read.parquet(root).count() == view.count()
    exports.write_batch_layout(view.where("service_id = 1"), root)
    assert exports.read_export(spark, root).select("serviceName").distinct().count() == 1
    # Exporting a plan into the folder it reads from is refused.
    from_root = views.from_batch_layout(exports.read_export(spark, root))
    with pytest.raises(ValueError):
        exports.write_batch_layout(from_root, root)
    failing = view.withColumn("service_id", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        exports.write_batch_layout(failing, root)
    assert spark.read.parquet(root).count() == view.where("service_id = 1").count()


def test_a_backfill_after_other_runs_adds_its_rows_once(spark, scratch):
    store, data = os.path.join(scratch, "speed-store"), samples(spark)
    lambda_store.write_speed_deltas(data.where("ingest_batch < 5"), store, lambda_store.claim_run(spark, store, "stream#0"))
    lambda_store.backfill_speed_runs(data.where("ingest_batch >= 5"), store)
    lambda_store.backfill_speed_runs(data.where("ingest_batch >= 5"), store)
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))


def test_a_commit_that_was_cut_short_leaves_nothing_behind(spark, scratch, monkeypatch):
    root, data = os.path.join(scratch, "minutes"), samples(spark)
    write = storage.write_marker
    monkeypatch.setattr(storage, "write_marker", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        minute_store.upsert_samples(spark, root, data.where("ingest_batch < 5"))
    monkeypatch.setattr(storage, "write_marker", write)
    minute_store.upsert_samples(spark, root, data)
    assert rows_of(minute_store.read_minute_store(spark, root)) == rows_of(rollups.minute_rollup(data))


def test_layout_order_and_types(spark, scratch):
    root = os.path.join(scratch, "speed")
    exports.write_speed_layout(rollups.second_rollup(samples(spark)), root)
    back = exports.read_export(spark, root)
    assert [f.simpleString() for f in back.schema.fields][:3] == ["timestamp:bigint", "serviceName:int", "RamTotal:double"]
    keys = [(r.timestamp, r.serviceName) for r in back.collect()]
    assert keys == sorted(keys)


def test_refresh_is_a_new_version_and_reruns_do_nothing(spark, scratch):
    store = os.path.join(scratch, "store")
    data = samples(spark)
    h, path = lambda_store.refresh_batch_view(data, store, upto=4)
    assert h == 4 and lambda_store.retired_upto(spark, store) == 4
    stamp = sorted(os.listdir(path))
    assert lambda_store.refresh_batch_view(data, store, upto=4)[1] == path
    assert sorted(os.listdir(path)) == stamp
    want = rollups.minute_rollup(data.where(F.col("ingest_batch") <= 4))
    assert rows_of(lambda_store.read_view_version(spark, path)) == rows_of(want)
    lambda_store.refresh_batch_view(data, store)
    assert lambda_store.batch_versions(spark, store) == [4, 9]


def test_lambda_view_counts_each_row_once_for_every_split(spark, scratch):
    store = os.path.join(scratch, "store")
    data = samples(spark, seed=5)
    lambda_store.backfill_speed_runs(data, store)
    full = rows_of(rollups.minute_rollup(data))
    assert rows_of(lambda_store.lambda_minute_view(spark, store, upto=-1 + 1)) == full
    for h in (2, 6, 9):
        lambda_store.refresh_batch_view(data, store, upto=h)
        assert rows_of(lambda_store.lambda_minute_view(spark, store, upto=h)) == full
    # A view for an earlier H falls back to the newest version at or below it.
    assert rows_of(lambda_store.lambda_minute_view(spark, store, upto=7)) == full


def test_speed_runs_replay_and_compaction(spark, scratch):
    store = os.path.join(scratch, "store")
    data = samples(spark, seed=6)
    first = data.where("ingest_batch < 5")
    lambda_store.write_speed_deltas(first, store, 0)
    lambda_store.write_speed_deltas(first, store, 0)
    lambda_store.compact_speed(spark, store)
    lambda_store.write_speed_deltas(data.where("ingest_batch >= 5"), store, 1)
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))
    lambda_store.compact_speed(spark, store)
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))


def test_minute_store_upserts_touched_days_once(spark, scratch):
    root = os.path.join(scratch, "minutes")
    data = samples(spark, seed=8)
    old = rollups.minute_rollup(data.where("ingest_batch < 3"))
    minute_store.init_minute_store(spark, root, old)
    days_before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("day=")}
    newer = data.where("ingest_batch >= 3")
    assert minute_store.upsert_samples(spark, root, newer) == 1
    assert minute_store.upsert_samples(spark, root, newer) is None
    assert minute_store.applied_batches(spark, root) == set(range(3, 10))
    want = rows_of(rollups.merge_views(old, rollups.minute_rollup(newer)))
    assert rows_of(minute_store.read_minute_store(spark, root)) == want
    touched = {int(r[0]) for r in newer.select(F.floor(F.col("ts") / 86400)).distinct().collect()}
    for day, versions in days_before.items():
        now = sorted(os.listdir(os.path.join(root, day)))
        if int(day[4:]) in touched:
            assert len(now) == len(versions) + 1
        else:
            assert now == versions


def test_failed_refresh_publishes_nothing(spark, scratch):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from hostpulse.sources import sample_log

    store = os.path.join(scratch, "store")
    data = samples(spark, seed=9)
    _, first = lambda_store.refresh_batch_view(data, store, upto=3)
    # A log holding one invalid line, made up for the test: the strict reader
    # fails while the refresh computes, before anything is published.
    lines = spark.createDataFrame([("1,60,0.5,8,4,100,50", 5), ("1,61,oops,8,4,100,50", 5)], "line string, ingest_batch bigint")
    broken = sample_log.strict_sample_lines(lines, keep=("ingest_batch",))
    with pytest.raises((PySparkException, Py4JJavaError)):
        lambda_store.refresh_batch_view(broken, store, upto=5)
    assert lambda_store.batch_versions(spark, store) == [3]
    assert lambda_store.retired_upto(spark, store) == 3
    assert rows_of(lambda_store.read_view_version(spark, first)) == rows_of(
        rollups.minute_rollup(data.where("ingest_batch <= 3"))
    )
    assert not [d for d in os.listdir(os.path.join(store, "batch")) if d.startswith("version=") and "5" in d[-2:]]


def test_incremental_refresh_equals_full_recompute(spark, scratch):
    data = samples(spark, seed=10)
    full_store, inc_store = os.path.join(scratch, "full"), os.path.join(scratch, "inc")
    lambda_store.refresh_batch_view(data, inc_store, upto=2)
    lambda_store.refresh_batch_view(data, inc_store, upto=5, incremental=True)
    _, inc = lambda_store.refresh_batch_view(data, inc_store, upto=9, incremental=True)
    _, full = lambda_store.refresh_batch_view(data, full_store, upto=9)
    assert rows_of(lambda_store.read_view_version(spark, inc)) == rows_of(lambda_store.read_view_version(spark, full))


def test_a_stopped_export_leaves_a_readable_one(spark, scratch, monkeypatch):
    root, view = os.path.join(scratch, "export"), rollups.minute_rollup(samples(spark))
    exports.write_batch_layout(view, root)
    move, moves = storage.rename, []
    monkeypatch.setattr(storage, "rename", lambda *a: moves.append(a) or (1 / 0 if len(moves) == 2 else move(*a)))
    with pytest.raises(ZeroDivisionError):
        exports.write_batch_layout(view.where("service_id = 1"), root)
    monkeypatch.setattr(storage, "rename", move)
    assert exports.read_export(spark, root).count() == view.count()
    exports.write_batch_layout(view.where("service_id = 1"), root)
    assert exports.read_export(spark, root).count() == view.where("service_id = 1").count()


def test_a_serving_folder_holds_one_view_at_every_step(spark, scratch, monkeypatch):
    folder, view = os.path.join(scratch, "served"), rollups.minute_rollup(samples(spark))
    served = lambda: spark.read.parquet(f"{folder}/*.parquet").count()
    exports.publish_file(view, folder)
    for step in ("list_files", "replace_file"):
        with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
            stopped.setattr(storage, step, lambda *a: 1 / 0)
            exports.publish_file(view.where("service_id = 1"), folder)
        assert served() == view.count()
    exports.publish_file(view.where("service_id = 1"), folder)
    assert served() == view.where("service_id = 1").count()


def test_retirement_frees_space_and_changes_no_report(spark, scratch, monkeypatch):
    store, data = os.path.join(scratch, "store"), samples(spark)
    retention.load_store(data, store)
    for upto in (2, 6):
        lambda_store.refresh_batch_view(data, store, upto)
    before = rows_of(lambda_store.lambda_minute_view(spark, store, 6))
    assert before == rows_of(rollups.minute_rollup(data))
    for age, left in ((3, range(4, 10)), (0, range(7, 10)), (0, range(7, 10))):
        assert retention.retire_covered(spark, store, age) == []
        folders = [d for d in storage.list_dirs(spark, f"{store}/recent") if d.startswith("ingest")]
        assert folders == [f"ingest_batch={b}" for b in left] and lambda_store.speed_runs(spark, store) == [*left]
        assert rows_of(lambda_store.lambda_minute_view(spark, store, 6)) == before
    assert lambda_store.batch_versions(spark, store) == [6]
    lambda_store.refresh_batch_view(data, store, 8)
    monkeypatch.setattr(storage, "_placed", set())  # as in a later process
    assert len(retention.retire_covered(spark, store)) == 5 and lambda_store.batch_versions(spark, store) == [6, 8]


def test_an_empty_marker_counts_as_none(spark, scratch):
    store = os.path.join(scratch, "claims")
    assert [storage.claim_number(spark, store, owner, lambda: 0) for owner in ("a", "b", "a")] == [0, 1, 0]
    for folder, _, names in os.walk(f"{store}/_claims/owners"):
        for name in names:
            open(os.path.join(folder, name), "w").close()  # deliberately cut short
    assert [storage.claim_number(spark, store, owner, lambda: 5) for owner in ("b", "c", "a")] == [1, 5, 0]


def test_compaction_waits_for_claimed_runs(spark, scratch):
    store, data = os.path.join(scratch, "store"), samples(spark)
    first, second = (lambda_store.claim_run(spark, store, owner) for owner in ("first", "second"))
    lambda_store.write_speed_deltas(data.where("ingest_batch >= 5"), store, second)
    assert lambda_store.compact_speed(spark, store) is None
    lambda_store.write_speed_deltas(data.where("ingest_batch < 5"), store, first)
    lambda_store.compact_speed(spark, store)
    assert rows_of(lambda_store.read_speed_view(spark, store)) == rows_of(rollups.second_rollup(data))
