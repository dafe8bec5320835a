"""Jobs that write files and return what they wrote, read back: exports in
the published layouts, the archive backfill of the CSV log, and the stores of
the batch, speed and updatable minute views.

Each job takes a Spark session and the directory of a telemetry data set (see
:mod:`hostpulse.plans.tables`); its output goes to a new folder under the
cluster's shared working folder (``spark.checkpoint.dir``), or to the
``out_dir``/``store`` the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.time import resolve_range
from hostpulse.operators import percentiles, rollups, serving
from hostpulse.plans import lambda_store, minute_store, retention
from hostpulse.plans.tables import read_table
from hostpulse.schemas import SAMPLE_COLUMNS, SAMPLE_SCHEMA, VIEW_COLUMNS
from hostpulse.sinks import exports, publish, storage
from hostpulse.sinks.sample_log import append_sample_log, repair_sample_log
from hostpulse.sources import archive, sample_log, views


# Range of the report over the maintained store, as d/m/Y H:M text in UTC.
STORE_REPORT_WINDOW = ("02/03/2026 04:00", "02/03/2026 06:00")
PERCENTILES_WINDOW = ("02/03/2026 01:00", "02/03/2026 05:00")


def _out(spark: SparkSession, given: str | None, label: str) -> str:
    return given or storage.fresh_dir(spark, label)


def batch_view_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the minute view from the CSV log and export it in the batch
    layout (service, then minute order). Invalid lines are set aside first; the
    run itself publishes nothing if it meets one. Returns the export read back."""
    root = _out(spark, out_dir, "batch-export")
    lines = sample_log.strict_sample_lines(sample_log.valid_sample_lines(read_table(spark, tables_dir, "log_lines")))
    exports.write_batch_layout(rollups.minute_rollup(lines), root)
    return exports.read_export(spark, root)


def speed_view_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aggregate the CSV log lines (read leniently) per service and second,
    merge them into the previous speed view and export the result in the speed
    layout (time, then service order), never into the old view's folder.
    Returns the export read back."""
    root = _out(spark, out_dir, "speed-export")
    rows = sample_log.parse_sample_lines(read_table(spark, tables_dir, "log_lines"))
    old = views.from_speed_layout(read_table(spark, tables_dir, "second_view"))
    merged = rollups.merge_samples_into_speed_view(rows, old)
    exports.write_speed_layout(merged, root)
    return exports.read_export(spark, root)


def write_batch_layout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the minute rollup of the samples in the batch layout."""
    root = _out(spark, out_dir, "batch-layout")
    exports.write_batch_layout(rollups.minute_rollup(read_table(spark, tables_dir, "samples")), root)
    return exports.read_export(spark, root)


def write_speed_layout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the per-second rollup of the samples in the speed layout."""
    root = _out(spark, out_dir, "speed-layout")
    exports.write_speed_layout(rollups.second_rollup(read_table(spark, tables_dir, "samples")), root)
    return exports.read_export(spark, root)


def archive_backfill_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Convert the JSON-lines archive into sample rows and append them to the
    CSV log, creating it when absent. Any invalid archive line fails the
    append, which then adds nothing. Returns the appended rows read back."""
    log = _out(spark, log_dir, "sample-log")
    before = set(storage.list_files(spark, log))
    append_sample_log(archive.archive_samples(read_table(spark, tables_dir, "archive_lines")), log)
    added = [f"{log}/{f}" for f in storage.list_files(spark, log) if f not in before and not f.startswith(("_", "."))]
    if not added:
        return spark.createDataFrame([], SAMPLE_SCHEMA)
    return sample_log.scan_samples_strict(spark, *added).select(*SAMPLE_COLUMNS)


def refresh_batch_view_job(
    spark: SparkSession, tables_dir: str, upto: int | None = None, store: str | None = None
) -> DataFrame:
    """Publish the minute view of every sample that arrived up to batch ``upto``
    (default: the newest) as a new version and retire the covered recent
    batches. Returns the published version read back."""
    store = _out(spark, store, "telemetry-store")
    _, path = lambda_store.refresh_batch_view(read_table(spark, tables_dir, "samples"), store, upto)
    return lambda_store.read_view_version(spark, path)


def middle_batch(samples: DataFrame) -> int:
    low, high = samples.agg(F.min("ingest_batch"), F.max("ingest_batch")).first()
    return (int(low) + int(high)) // 2


def lambda_minute_view_job(
    spark: SparkSession, tables_dir: str, upto: int | None = None, store: str | None = None
) -> DataFrame:
    """A current minute view from a store whose batch layer covers arrival
    batches up to ``upto`` (default: the middle of the batch range) and whose
    speed layer holds every batch: the batch version plus the speed deltas of
    later batches, each sample counted once."""
    store = _out(spark, store, "telemetry-store")
    samples = read_table(spark, tables_dir, "samples")
    h = middle_batch(samples) if upto is None else int(upto)
    lambda_store.refresh_batch_view(samples, store, h)
    lambda_store.backfill_speed_runs(samples, store)
    return lambda_store.lambda_minute_view(spark, store, h)


def store_range_report_job(
    spark: SparkSession,
    tables_dir: str,
    start: int | str = STORE_REPORT_WINDOW[0],
    end: int | str = STORE_REPORT_WINDOW[1],
    store: str | None = None,
) -> DataFrame:
    """The range report served from the maintained store, twice: with a batch view
    up to the middle arrival batch and a speed view of later ones, and again
    after a refresh to the newest batch. ``covered_batch`` tells them apart."""
    lo, hi = resolve_range(start, end)
    store = _out(spark, store, "telemetry-store")
    samples = read_table(spark, tables_dir, "samples")
    middle, newest = middle_batch(samples), lambda_store.highest_batch(samples)
    lambda_store.backfill_speed_runs(samples.where(F.col("ingest_batch") > middle), store)
    served = None
    for covered in sorted({middle, newest}):
        lambda_store.refresh_batch_view(samples, store, covered, incremental=True)
        view = lambda_store.lambda_minute_view(spark, store, covered, lo, hi)
        report = serving.report(serving.filter_services(view)).select(F.lit(covered).cast("bigint").alias("covered_batch"), "*")
        served = report if served is None else served.unionAll(report)
    return served


def compact_speed_deltas_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the speed deltas of the samples, one per service, second and
    arrival batch, as the speed layer does, then compact all stored deltas
    into one per-second view and return it."""
    store = _out(spark, store, "telemetry-store")
    lambda_store.backfill_speed_runs(read_table(spark, tables_dir, "samples"), store)
    path = lambda_store.compact_speed(spark, store)
    return spark.read.parquet(path).select(*VIEW_COLUMNS)


def upsert_minute_view_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the stored minute view into an updatable store and merge in the
    minute rollup of the logged samples. Returns the committed view."""
    root = _out(spark, store, "minute-store")
    minute_store.init_minute_store(spark, root, views.from_batch_layout(read_table(spark, tables_dir, "minute_view")))
    minute_store.upsert_samples(spark, root, read_table(spark, tables_dir, "samples"))
    return minute_store.read_minute_store(spark, root)


def publish_serving_folder_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the batch view in a folder that plain Parquet readers use: first with
    the samples up to the middle arrival batch, then with all. Returns what such a
    reader finds afterwards."""
    folder = _out(spark, folder, "serving-folder")
    samples = read_table(spark, tables_dir, "samples")
    for rows in (samples.where(F.col("ingest_batch") <= middle_batch(samples)), samples):
        exports.publish_file(rollups.minute_rollup(rows), folder)
    return spark.read.parquet(f"{folder}/*.parquet")


def retire_covered_data_job(spark: SparkSession, tables_dir: str, age: int = 0, store: str | None = None) -> DataFrame:
    """Load a store from the samples, publish its batch view up to the middle arrival
    batch in place of an earlier one, delete what that covers, and list the rows that
    remain of each arrival batch."""
    store = _out(spark, store, "telemetry-store")
    samples = read_table(spark, tables_dir, "samples")
    retention.load_store(samples, store)
    low, middle = samples.agg(F.min("ingest_batch")).first()[0], middle_batch(samples)
    for upto in sorted({int(low), middle}):
        lambda_store.refresh_batch_view(samples, store, upto, incremental=True)
    retention.retire_covered(spark, store, age)
    return retention.stored_rows(spark, store)


def range_percentiles_job(
    spark: SparkSession,
    tables_dir: str,
    start: int | str = PERCENTILES_WINDOW[0],
    end: int | str = PERCENTILES_WINDOW[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Store a summary of each service, minute and metric, and report the median, the
    95th and the 99th percentile over a range from these summaries."""
    resolve_range(start, end)
    summaries = percentiles.minute_summaries(read_table(spark, tables_dir, "samples"))
    stored = publish.publish(lambda_store.with_day(summaries), _out(spark, out_dir, "summaries"), partition_by=["day"])
    return percentiles.range_percentiles(spark.read.parquet(stored), start, end)


def repair_sample_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a log that batch runs accept from the raw log lines, with full service
    names replaced by their ids. Returns the invalid lines and what became of them."""
    return repair_sample_log(read_table(spark, tables_dir, "log_lines"), _out(spark, out_dir, "repaired-log"))
