"""Many range reports at once, checked against one report per request."""

import datetime
import random

from hostpulse.operators import rollups, serving
from hostpulse.schemas import SAMPLE_SCHEMA


def test_parse_requests(spark):
    # Requests as users type them, malformed ones included, made up for the test.
    reqs = [
        (1, "27/2/2026 9:51", "27/02/2026 09:51"),
        (2, "02/03/2026 06:02", "02/03/2026 05:02"),
        (3, "31/02/2026 00:00", "01/03/2026 00:00"),
        (4, "02-03-2026 00:00", "02/03/2026 01:00"),
        (5, "02/03/2026", "02/03/2026 01:00"),
        (6, "", "02/03/2026 01:00"),
        (7, " 1/3/2026 21:23 ", "1/3/2026 22:23"),
    ]
    df = spark.createDataFrame(reqs, "request_id bigint, start_text string, end_text string")
    got = {r.request_id: r.error for r in serving.parse_range_requests(df).collect()}
    assert got == {1: None, 2: "order", 3: "format", 4: "format", 5: "format", 6: "format", 7: None}


def test_request_reports_equal_single_reports(spark):
    rnd = random.Random(7)
    base = 1772236800
    rows = [
        (rnd.choice([1, 2, 3, 4, 9]), base + rnd.randint(0, 5 * 86400), rnd.randint(0, 1024) / 1024, 8.0, 4.0, 100.0, 50.0)
        for _ in range(2000)
    ]
    view = rollups.minute_rollup(spark.createDataFrame(rows, SAMPLE_SCHEMA)).cache()
    texts = []
    for i in range(12):
        lo = base + rnd.randint(-3600, 4 * 86400)
        hi = lo + rnd.choice([0, 59, 60, 3599, 3600, 86399, 90000, 2 * 86400 + 7])
        texts.append((i, _text(lo), _text(hi)))
    texts.append((99, "02/03/2026 05:02", "01/03/2026 05:02"))
    requests = spark.createDataFrame(texts, "request_id bigint, start_text string, end_text string")
    got = sorted(tuple(r) for r in serving.request_reports(requests, view).collect())
    want = []
    for rid, s, e in texts[:-1]:
        for r in serving.service_report(view, s, e).collect():
            want.append((rid, *r))
    assert got == sorted(want)


def _text(t):
    d = datetime.datetime.fromtimestamp(t, datetime.timezone.utc)
    return "%d/%d/%d %d:%d" % (d.day, d.month, d.year, d.hour, d.minute)


def test_rejected_requests_keep_text_and_reason(spark):
    reqs = [(1, "1/3/2026 0:00", "1/3/2026 1:00"), (2, "1/3/2026 2:00", "1/3/2026 1:00"), (3, "30/2/2026 0:00", "1/3/2026 1:00")]
    df = spark.createDataFrame(reqs, "request_id bigint, start_text string, end_text string")
    got = sorted(tuple(r) for r in serving.rejected_requests(df).collect())
    assert got == [(2, "1/3/2026 2:00", "1/3/2026 1:00", "order"), (3, "30/2/2026 0:00", "1/3/2026 1:00", "format")]


def test_hourly_coverage_counts_minutes_once_and_samples_again(spark):
    from hostpulse.schemas import VIEW_SCHEMA

    row = (1, 3600 + 60, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2)
    rows = [row, row, (1, 3600 + 120, *row[2:-1], 3), (1, 7200, *row[2:-1], 1), (2, 3600, *row[2:-1], 5)]
    got = sorted(tuple(r) for r in serving.hourly_coverage(spark.createDataFrame(rows, VIEW_SCHEMA)).collect())
    assert got == [(1, 3600, 2, 7), (1, 7200, 1, 1), (2, 3600, 1, 5)]


def test_report_from_samples_with_unaligned_bounds(spark, tmp_path):
    from hostpulse.plans import reports

    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2, 3, 4, 5]), 1000 + rnd.randint(0, 3000), rnd.randint(0, 64) / 64, 1.0, 1.0, 1.0, 1.0, 0) for _ in range(600)]
    schema = "service_id int, ts bigint, cpu double, ram_total double, ram_free double, disk_total double, disk_free double, ingest_batch bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "samples.parquet"))
    full = rollups.minute_rollup(spark.read.parquet(str(tmp_path / "samples.parquet")))
    for lo, hi in ((1001, 1001), (1019, 2459), (1080, 1140), (999, 4100), (2000, 2059)):
        got = [tuple(r) for r in reports.report_from_samples_job(spark, str(tmp_path), lo, hi).collect()]
        want = [tuple(r) for r in serving.service_report(full, lo, hi).collect()]
        assert got == want, (lo, hi)
