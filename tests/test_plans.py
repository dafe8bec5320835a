"""Physical plans: filters reach the Parquet scan, columns are pruned,
aggregations combine before the shuffle and nothing runs in Python."""

import inspect
import io
from contextlib import redirect_stdout

import pytest

from hostpulse.plans import reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_range_report_pushes_filters_and_prunes(spark, data_root):
    text = plan_text(reports.range_report_job(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(timestamp,1772236800)" in text and "LessThanOrEqual(timestamp,1772366400)" in text
    assert "In(serviceName, [1,2,3,4])" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("timestamp" in line for line in read_schema)


def test_samples_report_reads_only_its_range(spark, data_root):
    text = plan_text(reports.report_from_samples_job(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(ts,1772413200)" in text and "LessThanOrEqual(ts,1772420459)" in text
    assert "ingest_batch" not in [l for l in text.splitlines() if "ReadSchema" in l][0]


def test_rollups_aggregate_before_the_shuffle(spark, data_root):
    text = plan_text(reports.minute_rollup_job(spark, f"{data_root}/sf0.01"))
    assert "partial_sum" in text and "partial_max" in text and "partial_count" in text
    assert text.count("hashpartitioning(") == 1


def test_stored_view_reads_prune_days(spark, scratch):
    import os

    from hostpulse.operators import rollups
    from hostpulse.plans import lambda_store
    from hostpulse.schemas import SAMPLE_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("ingest_batch", T.LongType())])
    rows = [(1, 86400 * d + 30, 0.5, 1.0, 1.0, 1.0, 1.0, 0) for d in range(5)]
    store = os.path.join(scratch, "store")
    _, path = lambda_store.refresh_batch_view(spark.createDataFrame(rows, schema), store)
    view = lambda_store.read_view_version(spark, path, 2 * 86400, 2 * 86400 + 3599)
    text = plan_text(view)
    assert "PartitionFilters" in text and "day" in text.split("PartitionFilters")[1].splitlines()[0]
    assert [r.bucket_ts for r in view.collect()] == [2 * 86400]
    assert rollups.minute_rollup(spark.createDataFrame(rows, schema)).count() == 5


def test_merging_samples_into_a_view_shuffles_once(spark, data_root):
    text = plan_text(reports.merge_speed_views_job(spark, f"{data_root}/sf0.01"))
    assert text.count("hashpartitioning(") == 1
    assert "partial_sum" in text and "partial_max" in text


def test_lambda_report_reads_both_views_by_range(spark, data_root):
    text = plan_text(reports.lambda_range_report_job(spark, f"{data_root}/sf0.01"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(timestamp," in line and "LessThanOrEqual(timestamp," in line for line in pushed)


def test_request_batch_reads_only_the_requested_span(spark, data_root):
    text = plan_text(reports.report_request_batch_job(spark, f"{data_root}/sf0.01"))
    scans = [line for line in text.splitlines() if "PushedFilters" in line and "timestamp" in line]
    assert scans and all("GreaterThanOrEqual(timestamp," in line for line in scans)


def test_speed_report_pushes_its_range(spark, data_root):
    text = plan_text(reports.speed_range_report_job(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(timestamp,1772408700)" in text and "LessThanOrEqual(timestamp,1772410500)" in text
    assert "In(serviceName, [1,2,3,4])" in text
