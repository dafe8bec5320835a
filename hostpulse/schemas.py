"""Shapes used across hostpulse.

One sample holds five metrics of one service at one epoch second. Views hold,
per service and time bucket, the sum and the peak of each metric plus the
number of samples, so that two views of the same grain merge by adding sums
and counts and taking the larger peak. Averages are only derived at report
time (sum of sums over sum of counts), never stored.

Two published Parquet layouts exist besides our own view shape: the batch
(per-minute) export and the speed (per-second) export. They differ in column
names, order and count type, and the speed layout has no CPU peak. Readers bind
them by name into the common view shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five metrics, in report order.
METRICS: tuple[str, ...] = ("cpu", "ram_total", "ram_free", "disk_total", "disk_free")

SAMPLE_COLUMNS: tuple[str, ...] = ("service_id", "ts", *METRICS)

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("service_id", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
    ]
)


def sum_col(metric: str) -> str:
    return f"sum_{metric}"


def peak_col(metric: str) -> str:
    return f"peak_{metric}"


def avg_col(metric: str) -> str:
    return f"avg_{metric}"


VIEW_KEYS: tuple[str, ...] = ("service_id", "bucket_ts")
VIEW_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for m in METRICS for c in (sum_col(m), peak_col(m))
) + ("sample_count",)
VIEW_COLUMNS: tuple[str, ...] = VIEW_KEYS + VIEW_VALUE_COLUMNS

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("service_id", T.IntegerType()),
        T.StructField("bucket_ts", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in VIEW_VALUE_COLUMNS[:-1]],
        T.StructField("sample_count", T.LongType()),
    ]
)

REPORT_VALUE_COLUMNS: tuple[str, ...] = tuple(
    c for m in METRICS for c in (avg_col(m), peak_col(m))
) + ("sample_count",)
REPORT_COLUMNS: tuple[str, ...] = ("service_id",) + REPORT_VALUE_COLUMNS

# Batch (per-minute) export layout: published column name for each view column,
# in published order. The count is a 32-bit integer in this layout.
BATCH_LAYOUT: tuple[tuple[str, str], ...] = (
    ("serviceName", "service_id"),
    ("timestamp", "bucket_ts"),
    ("cpu", "sum_cpu"),
    ("peakCpu", "peak_cpu"),
    ("ramTotal", "sum_ram_total"),
    ("peakRamTotal", "peak_ram_total"),
    ("ramFree", "sum_ram_free"),
    ("peakRamFree", "peak_ram_free"),
    ("diskTotal", "sum_disk_total"),
    ("peakDiskTotal", "peak_disk_total"),
    ("diskFree", "sum_disk_free"),
    ("peakDiskFree", "peak_disk_free"),
    ("count", "sample_count"),
)

# Speed (per-second) export layout, in published order. It has no CPU peak and
# keeps the count as a 64-bit integer.
SPEED_LAYOUT: tuple[tuple[str, str], ...] = (
    ("timestamp", "bucket_ts"),
    ("serviceName", "service_id"),
    ("RamTotal", "sum_ram_total"),
    ("CPU", "sum_cpu"),
    ("RamFree", "sum_ram_free"),
    ("DiskTotal", "sum_disk_total"),
    ("DiskFree", "sum_disk_free"),
    ("count", "sample_count"),
    ("peakRamTotal", "peak_ram_total"),
    ("peakRamFree", "peak_ram_free"),
    ("peakDiskTotal", "peak_disk_total"),
    ("peakDiskFree", "peak_disk_free"),
)

# Services the range report shows unless the caller asks for others.
DEFAULT_REPORT_SERVICES: tuple[int, ...] = (1, 2, 3, 4)

GIB = 1 << 30
