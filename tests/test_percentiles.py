"""Percentiles from stored minute summaries against the samples themselves."""

import random

import pytest

from hostpulse.operators import percentiles
from hostpulse.operators.percentiles import PIECES, minute_summaries, range_percentiles
from hostpulse.plans import publishing, reports
from hostpulse.schemas import METRICS, SAMPLE_SCHEMA


def assert_within_bound(values, reported, percentile):
    n = len(values)
    rank, error = percentile / 100 * n, max(1, n / 200)
    assert sum(v < reported for v in values) <= rank + error
    assert sum(v <= reported for v in values) >= rank - error
    assert min(values) <= reported <= max(values)


def assert_report_matches(report, samples, lo, hi):
    groups = {}
    for s in samples:
        if lo <= s.ts - s.ts % 60 <= hi:
            for m in METRICS:
                groups.setdefault((s.service_id, m), []).append(s[m])
    rows = {(r.service_id, r.metric): r for r in report.collect()}
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        assert rows[key].sample_count == len(values)
        for p in (50, 95, 99):
            assert_within_bound(values, rows[key][f"p{p}"], p)


def test_summaries_of_busy_and_quiet_minutes_stay_within_the_bound(spark):
    rng = random.Random(5)
    rows = []
    for minute, n in ((0, 6000), (60, 1), (120, 2500), (86400, 3000), (86460, 7), (200000, 900)):
        for _ in range(n):
            # Levels differ between minutes, and a third of all values are equal.
            cpu = -1.0 if rng.random() < 0.33 else rng.random() + minute / 1e5
            rows.append((1, minute + rng.randrange(60), cpu, 8.0, rng.gauss(4, 1), rng.expovariate(1), 0.0))
    rows += [(2, 30, 0.5, 1.0, 2.0, 3.0, 4.0)] * 3
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    summaries = minute_summaries(samples)
    assert max(len(r.points) for r in summaries.collect()) <= PIECES
    data = samples.collect()
    for lo, hi in ((0, 300000), (0, 0), (60, 86459), (86400, 86400)):
        assert_report_matches(range_percentiles(summaries, lo, hi), data, lo, hi)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_job_answers_from_stored_summaries(spark, data_root, data_set):
    tables = f"{data_root}/{data_set}"
    report = publishing.range_percentiles_job(spark, tables)
    assert all("summaries" in f for f in report.inputFiles())
    assert_report_matches(report, reports.samples(spark, tables).collect(), 1772413200, 1772427600)


def test_bad_ranges_and_empty_tables(spark):
    empty = minute_summaries(spark.createDataFrame([], SAMPLE_SCHEMA))
    assert range_percentiles(empty, 0, 60).count() == 0
    for bounds in (("02/03/2026 05:00", "02/03/2026 01:00"), ("2026-03-02", "02/03/2026 01:00")):
        with pytest.raises(ValueError):
            range_percentiles(empty, *bounds)


def test_more_samples_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "SAMPLES_PER_TASK", 100, raising=False)
    samples = spark.createDataFrame([(i % 7, 60 * i, 0.5, 1.0, 2.0, 3.0, 4.0) for i in range(1000)], SAMPLE_SCHEMA)
    assert minute_summaries(samples).rdd.getNumPartitions() == 11
    assert minute_summaries(samples.limit(250)).rdd.getNumPartitions() == 3
