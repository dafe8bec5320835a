"""The CSV sample log: lenient and strict readers and the appender."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from hostpulse.schemas import SAMPLE_SCHEMA
from hostpulse.sinks.sample_log import append_sample_log
from hostpulse.sources import sample_log

GOOD = "1,60,0.5,8,4,100,50"
# Malformed lines of the kinds a real log holds, written for the test.
BAD = ["1,61,oops,8,4,100,50", "service-1,62,0.5,8,4,100,50", "1,63,0.5", "", "1,65,0.5,8,4,100,", " 1,66,0.5,8,4,100,50"]
EXTRA = "1,64,0.5,8,4,100,50,extra"


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def test_lenient_reader(spark):
    rows = sample_log.parse_sample_lines(lines(spark, [GOOD, EXTRA, *BAD])).collect()
    assert len(rows) == 2 + len(BAD) - 1  # the empty line is skipped
    by_ts = {r.ts: r for r in rows if r.ts is not None}
    assert by_ts[61].cpu is None and by_ts[61].ram_total == 8.0
    assert by_ts[63].ram_total is None and by_ts[63].disk_free is None
    assert by_ts[64].disk_free == 50.0
    assert by_ts[65].disk_free is None
    assert [r for r in rows if r.ts == 62][0].service_id is None
    assert [r.service_id for r in rows if r.ts == 66] == [None]


def test_strict_reader_accepts_good_lines(spark):
    got = sample_log.strict_sample_lines(lines(spark, [GOOD, EXTRA, "2,-5,1e-7,1E3,+0.5,.5,5."])).collect()
    assert [tuple(r) for r in got] == [
        (1, 60, 0.5, 8.0, 4.0, 100.0, 50.0),
        (1, 64, 0.5, 8.0, 4.0, 100.0, 50.0),
        (2, -5, 1e-7, 1000.0, 0.5, 0.5, 5.0),
    ]


@pytest.mark.parametrize("bad", BAD)
def test_strict_reader_fails_whatever_is_selected(spark, bad):
    df = sample_log.strict_sample_lines(lines(spark, [GOOD, bad, GOOD]))
    for probe in (df.select("service_id"), df.where(F.col("ts") == 60), df.select(F.lit(1))):
        with pytest.raises((PySparkException, Py4JJavaError)):
            probe.collect()


def test_invalid_lines_listing(spark):
    df = lines(spark, [GOOD, EXTRA, *BAD, BAD[0]])
    got = sorted(r.line_id for r in sample_log.invalid_sample_lines(df).collect())
    assert got == [2, 3, 4, 5, 6, 7, 8]


def test_append_round_trip(spark, scratch):
    log = os.path.join(scratch, "log")
    rows = [(1, 60, 0.1, 16.0, 4.0, 100.0, 50.0), (1, 60, 0.1, 16.0, 4.0, 100.0, 50.0), (2, -1, 1e-300, 1e300, 0.30000000000000004, 5.0, 6.0)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    append_sample_log(df.limit(1), log)
    first = set(os.listdir(log))
    append_sample_log(df, log)
    assert first <= set(os.listdir(log))
    back = sorted(tuple(r) for r in sample_log.scan_samples_strict(spark, log).collect())
    assert back == sorted([rows[0], *rows])


def test_scan_samples_reads_partitioned_logs(spark, scratch):
    log = os.path.join(scratch, "recent")
    df = spark.createDataFrame([(1, 60, 0.5, 1.0, 1.0, 1.0, 1.0, 3)], SAMPLE_SCHEMA.fieldNames() + ["ingest_batch"])
    append_sample_log(df, log, partition_by=("ingest_batch",))
    got = sample_log.scan_samples(spark, log).collect()
    assert got[0].ingest_batch == 3 and got[0].service_id == 1


def test_repaired_log_is_accepted_and_needs_no_further_repair(spark, scratch):
    from hostpulse.sinks.sample_log import repair_sample_log

    numbers = ",100,0.5,1,2,3,4"
    cases = {  # made-up lines and what a repair makes of them
        "5" + numbers: None,
        "api-12" + numbers: "12" + numbers,
        "api-12-x" + numbers + ",later": "12" + numbers + ",later",
        "api-+7" + numbers: "+7" + numbers,
        "api-x" + numbers: None,
        "api" + numbers: None,
        "-" + numbers: None,
        "api-12,100,0.5": None,
        "api-99999999999" + numbers: None,
        "": None,
    }
    lines = spark.createDataFrame([(i, i % 2, line) for i, line in enumerate([*cases, "api-12" + numbers])], "line_id long, ingest_batch long, line string")
    invalid = repair_sample_log(lines, f"{scratch}/first").collect()
    assert len(invalid) == len(lines.collect()) - 1
    assert all(r.repaired_line == cases[r.line] for r in invalid)
    log = sample_log.scan_samples_strict(spark, f"{scratch}/first/log")
    assert sorted((r.service_id, r.ingest_batch) for r in log.collect()) == [(5, 0), (7, 1), (12, 0), (12, 0), (12, 1)]
    again = spark.read.text(f"{scratch}/first/log").selectExpr("monotonically_increasing_id() as line_id", "ingest_batch", "value as line")
    assert repair_sample_log(again, f"{scratch}/second").count() == 0
