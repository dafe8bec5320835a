"""The JSON-lines archive and its backfill into the CSV log."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hostpulse.sinks.sample_log import append_sample_log
from hostpulse.sources import archive, sample_log

VALID = [
    '{"serviceName": "svc-12", "Timestamp": 1772150656, "CPU": 0.22002815909627269, "RAM": {"Total": 7.7539, "Free": 3.49}, "Disk": {"Total": 58, "Free": 36.2}}',
    '{"serviceName":"api-4-b","Timestamp":5,"CPU":0.1,"RAM":{"Total":1,"Free":2},"Disk":{"Total":3,"Free":4},"Tags":["a","b"],"Comment":"x"}',
]
# Lines that must fail a backfill, made up for the test.
INVALID = [
    '{"serviceName": "a-b-3", "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": "12", "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"servicename": "svc-1", "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": "svc-1", "Timestamp": 1, "CPU": "0.1", "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": "svc-1", "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": 7, "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": "svc-1", "Timestamp": 1.5, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}}',
    '{"serviceName": "svc-1", "Timest',
    "",
    '{"serviceName": "svc-1", "Timestamp": 1, "CPU": 0.1, "RAM": {"Total": 1, "Free": 2}, "Disk": {"Total": 3, "Free": 4}} junk',
]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def test_names_and_ids(spark):
    df = frame(spark, VALID + INVALID)
    got = {r.line_id: (r.service_name, r.service_id) for r in archive.archive_service_ids(df).collect()}
    assert got[0] == ("svc-12", 12) and got[1] == ("api-4-b", 4)
    assert got[2] == ("a-b-3", None) and got[3] == ("12", None)
    assert got[4] == (None, None)
    assert got[7] == (None, None)
    assert got[1 + len(INVALID)] == (None, None)


def test_invalid_lines(spark):
    df = frame(spark, VALID + INVALID)
    assert sorted(r.line_id for r in archive.invalid_archive_lines(df).collect()) == list(range(2, 2 + len(INVALID)))


def test_samples_keep_full_precision(spark):
    rows = archive.archive_samples(frame(spark, VALID)).collect()
    assert rows[0].cpu == 0.22002815909627269 and rows[0].disk_total == 58.0
    assert (rows[1].service_id, rows[1].ts) == (4, 5)


def test_failed_backfill_appends_nothing(spark, scratch):
    log = os.path.join(scratch, "log")
    append_sample_log(archive.archive_samples(frame(spark, VALID)), log)
    before = sorted(os.listdir(log))
    with pytest.raises((PySparkException, Py4JJavaError)):
        append_sample_log(archive.archive_samples(frame(spark, VALID + INVALID[:1])), log)
    assert sorted(f for f in os.listdir(log) if not f.startswith("_")) == [f for f in before if not f.startswith("_")]
    assert sample_log.scan_samples_strict(spark, log).count() == 2


def test_archive_rules_match_sql_on_odd_lines(spark):
    from pathlib import Path

    import duckdb
    import pandas as pd

    sql_dir = Path(__file__).resolve().parents[1] / "hostpulse" / "plans" / "sql"
    texts = VALID + INVALID
    con = duckdb.connect()
    con.register("archive_lines", pd.DataFrame({"line_id": range(len(texts)), "line": texts}))
    df = frame(spark, texts)
    want_invalid = sorted(r[0] for r in con.execute((sql_dir / "invalid_archive_lines.sql").read_text()).fetchall())
    assert sorted(r.line_id for r in archive.invalid_archive_lines(df).collect()) == want_invalid
    want_ids = sorted(con.execute((sql_dir / "archive_service_ids.sql").read_text()).fetchall())
    assert sorted(tuple(r) for r in archive.archive_service_ids(df).collect()) == want_ids
