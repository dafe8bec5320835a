"""Batch jobs over the stored views and the typed sample table that need no
storage of their own: rollups, merges, reports and request batches.

Each job takes a Spark session and the directory of a telemetry data set (see
:mod:`hostpulse.plans.tables`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.time import resolve_range
from hostpulse.operators import availability, baselines, comovement, counters, ordering, rollups, serving, text
from hostpulse.plans.tables import read_table
from hostpulse.schemas import SAMPLE_COLUMNS, VIEW_COLUMNS
from hostpulse.sources import views

# Report windows of the standard jobs, as d/m/Y H:M text in UTC.
RANGE_REPORT_WINDOW = ("28/02/2026 00:00", "01/03/2026 12:00")
FILTER_WINDOW = ("01/03/2026 00:00", "01/03/2026 06:00")
SAMPLES_REPORT_WINDOW = ("02/03/2026 01:00", "02/03/2026 03:00")
SPEED_REPORT_WINDOW = ("01/03/2026 23:45", "02/03/2026 00:15")
LAMBDA_REPORT_WINDOW = ("01/03/2026 23:00", "02/03/2026 00:30")
# Arrival batches: start of batch 0 (2026-03-02 00:00 UTC) and length in seconds.
FIRST_BATCH_TS, BATCH_SECONDS = 1772409600, 300


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "samples")


def minute_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored batch view in the common view shape."""
    return views.from_batch_layout(read_table(spark, tables_dir, "minute_view"))


def second_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored speed view in the common view shape (no CPU peak)."""
    return views.from_speed_layout(read_table(spark, tables_dir, "second_view"))


# -- rollups of the typed samples ------------------------------------------


def bucket_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample tagged with the start of its minute."""
    return rollups.bucket_minute(samples(spark, tables_dir))


def minute_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch view of all samples: per service and minute."""
    return rollups.minute_rollup(samples(spark, tables_dir))


def second_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed delta of all samples: per service and second."""
    return rollups.second_rollup(samples(spark, tables_dir))


def second_rollup_by_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second deltas kept apart per arrival batch, so that each batch's
    delta can be replaced on replay."""
    return rollups.second_rollup(samples(spark, tables_dir), extra_keys=("ingest_batch",))


def merge_speed_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second delta of the samples merged into the stored speed view."""
    return rollups.merge_samples_into_speed_view(samples(spark, tables_dir), second_view(spark, tables_dir))


def union_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute view stacked with the minute rollup of the samples,
    duplicates kept."""
    return rollups.union_views(minute_view(spark, tables_dir), rollups.minute_rollup(samples(spark, tables_dir)))


def speed_view_by_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored speed view moved to minute grain."""
    return rollups.to_minute_grain(second_view(spark, tables_dir))


def serving_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch view and speed view (moved to minutes) as one served view."""
    return rollups.serving_view(minute_view(spark, tables_dir), second_view(spark, tables_dir))


def sort_by_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second rollup of the samples in time, then service order."""
    return ordering.sort_by_time(rollups.second_rollup(samples(spark, tables_dir)))


def sort_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored minute view in service, then minute order."""
    return ordering.sort_by_service(minute_view(spark, tables_dir))


def preview_minute_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten rows of the minute rollup of all samples, by service and minute."""
    view = rollups.minute_rollup(samples(spark, tables_dir))
    return ordering.preview(view, 10, ("service_id", "bucket_ts"))


def preview_sample_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two samples in a total, repeatable order."""
    order = ("ts", *[c for c in SAMPLE_COLUMNS if c != "ts"], "ingest_batch")
    return ordering.preview(samples(spark, tables_dir), 2, order)


# -- scans of the stored views -------------------------------------------------


def scan_batch_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored batch-layout view, renamed by meaning into the view shape."""
    return minute_view(spark, tables_dir)


def scan_speed_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored speed-layout view in the view shape, with a NULL CPU peak."""
    return second_view(spark, tables_dir)


def filter_time_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-view buckets that start within the standard filter window."""
    return serving.filter_time_range(minute_view(spark, tables_dir), *FILTER_WINDOW)


def filter_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-view rows of the reported services 1-4."""
    return serving.filter_services(minute_view(spark, tables_dir))


def service_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every service over the whole minute view."""
    return serving.service_totals(minute_view(spark, tables_dir))


def derive_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row averages of the stored speed view."""
    return serving.derive_averages(second_view(spark, tables_dir), keys=("service_id", "bucket_ts"))


# -- reports -----------------------------------------------------------------


def range_report_job(
    spark: SparkSession, tables_dir: str, start: int | str = RANGE_REPORT_WINDOW[0], end: int | str = RANGE_REPORT_WINDOW[1]
) -> DataFrame:
    """Averages and peaks of services 1-4 over a range, from the minute view."""
    return serving.service_report(minute_view(spark, tables_dir), start, end)


def all_services_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service's averages and peaks over the whole minute view."""
    return serving.all_services_report(minute_view(spark, tables_dir))


def hourly_service_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service's averages and peaks per UTC hour of the minute view."""
    return serving.hourly_report(minute_view(spark, tables_dir))


def report_from_samples_job(
    spark: SparkSession,
    tables_dir: str,
    start: int | str = SAMPLES_REPORT_WINDOW[0],
    end: int | str = SAMPLES_REPORT_WINDOW[1],
) -> DataFrame:
    """The range report straight from the typed samples, via their minute rollup.

    The range is checked on the driver first, then applied to the samples'
    minute starts before the rollup, so only in-range samples are aggregated."""
    lo, hi = resolve_range(start, end)
    rows = samples(spark, tables_dir)
    # A sample's minute start lies in [lo, hi] exactly when its ts lies in
    # [ceil60(lo), floor60(hi) + 59]; this plain ts range reaches the Parquet
    # scan as a pushed filter.
    first = -(-lo // 60) * 60
    last = (hi // 60) * 60 + 59
    in_range = rows.where(F.col("ts").between(first, last))
    view = rollups.minute_rollup(in_range)
    return serving.service_report(view, start, end)


def speed_range_report_job(
    spark: SparkSession, tables_dir: str, start: int | str = SPEED_REPORT_WINDOW[0], end: int | str = SPEED_REPORT_WINDOW[1]
) -> DataFrame:
    """The range report from the speed view alone (raw seconds, no CPU peak)."""
    return serving.service_report(second_view(spark, tables_dir), start, end)


def lambda_range_report_job(
    spark: SparkSession, tables_dir: str, start: int | str = LAMBDA_REPORT_WINDOW[0], end: int | str = LAMBDA_REPORT_WINDOW[1]
) -> DataFrame:
    """The range report over the batch and speed views seen as one minute view.

    The range on minute starts is also stated on the speed view's raw seconds,
    so that both Parquet scans read only the rows in range."""
    lo, hi = resolve_range(start, end)
    first, last = -(-lo // 60) * 60, (hi // 60) * 60 + 59
    speed = second_view(spark, tables_dir).where(F.col("bucket_ts").between(first, last))
    served = rollups.serving_view(minute_view(spark, tables_dir), speed)
    return serving.service_report(served, start, end)


def hourly_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and UTC hour of the minute view, how many minutes hold
    samples and how many samples there are, to spot agents that went quiet."""
    return serving.hourly_coverage(minute_view(spark, tables_dir))


def parse_range_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report request with epoch bounds and an error flag."""
    return serving.parse_range_requests(read_table(spark, tables_dir, "report_requests"))


def rejected_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report requests that are rejected, with the reason."""
    return serving.rejected_requests(read_table(spark, tables_dir, "report_requests"))


def report_request_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored report request answered from the minute view."""
    requests = read_table(spark, tables_dir, "report_requests")
    return serving.request_reports(requests, minute_view(spark, tables_dir))


# -- host counters -----------------------------------------------------------


def capacity_gib_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw RAM and disk byte readings of the host agents in GiB."""
    return counters.capacity_gib(read_table(spark, tables_dir, "host_counters"))


def cpu_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-mode CPU share between consecutive tick-counter readings."""
    return counters.cpu_share(read_table(spark, tables_dir, "host_counters"))


def counters_to_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry samples derived from raw host readings, as agents send them."""
    return counters.counters_to_samples(read_table(spark, tables_dir, "host_counters"))


def counters_minute_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-minute batch view of samples derived from raw host readings."""
    derived = counters.counters_to_samples(read_table(spark, tables_dir, "host_counters"))
    return rollups.minute_rollup(derived)


def host_reboots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each host restarted, which explains gaps and impossible CPU shares."""
    return counters.host_reboots(read_table(spark, tables_dir, "host_counters"))


# -- planning -----------------------------------------------------------------


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late samples arrive, which tells how far back a refresh must reach."""
    return rollups.late_arrivals(samples(spark, tables_dir), FIRST_BATCH_TS, BATCH_SECONDS)


def disk_full_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each service's disk will be full, from the stored minute view."""
    return serving.disk_full_forecast(minute_view(spark, tables_dir))


# -- failures and changes ----------------------------------------------------------


def service_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every service, and whether it came back."""
    return availability.service_outages(minute_view(spark, tables_dir))


def services_down_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many services were down at the same time, over the whole history."""
    return availability.services_down_timeline(minute_view(spark, tables_dir))


def fleet_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAM and disk of the whole fleet for every hour, total and free."""
    return availability.fleet_capacity(minute_view(spark, tables_dir))


def unusual_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes with a CPU load far from what is usual at that hour of the week."""
    return baselines.unusual_minutes(minute_view(spark, tables_dir))


def level_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a service's CPU load or free memory or disk moved to a new level."""
    return baselines.level_shifts(minute_view(spark, tables_dir))


def services_moving_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of services whose memory use rises and falls together."""
    return comovement.services_moving_together(minute_view(spark, tables_dir))


def samples_with_host_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with the raw host reading in force at its time."""
    return counters.with_reading_in_force(samples(spark, tables_dir), read_table(spark, tables_dir, "host_counters"))


# -- text ---------------------------------------------------------------------


def cluster_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-separated word counts over all document texts."""
    return text.word_count(read_table(spark, tables_dir, "documents"), "text")
