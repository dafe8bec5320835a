"""Stored views in the two published Parquet layouts, read into the common
view shape by column name (never by position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.schemas import BATCH_LAYOUT, SPEED_LAYOUT, VIEW_COLUMNS, VIEW_SCHEMA

_TYPES = {f.name: f.dataType for f in VIEW_SCHEMA.fields}


def from_batch_layout(df: DataFrame) -> DataFrame:
    """Batch layout (``serviceName, timestamp, cpu, peakCpu, ... count``) to the
    view shape; the 32-bit count widens to BIGINT."""
    renamed = {ours: F.col(theirs).cast(_TYPES[ours]).alias(ours) for theirs, ours in BATCH_LAYOUT}
    return df.select(*[renamed[c] for c in VIEW_COLUMNS])


def from_speed_layout(df: DataFrame) -> DataFrame:
    """Speed layout (``timestamp, serviceName, RamTotal, CPU, ...``) to the view
    shape. The layout has no CPU peak, so ``peak_cpu`` is NULL."""
    renamed = {ours: F.col(theirs).cast(_TYPES[ours]).alias(ours) for theirs, ours in SPEED_LAYOUT}
    renamed["peak_cpu"] = F.lit(None).cast("double").alias("peak_cpu")
    return df.select(*[renamed[c] for c in VIEW_COLUMNS])


def to_batch_layout(view: DataFrame) -> DataFrame:
    """View shape to the batch layout, in published column order and types."""
    cols = []
    for theirs, ours in BATCH_LAYOUT:
        c = F.col(ours)
        cols.append((c.cast("int") if theirs in ("count", "serviceName") else c).alias(theirs))
    return view.select(*cols)


def to_speed_layout(view: DataFrame) -> DataFrame:
    """View shape to the speed layout, in published column order and types."""
    return view.select(*[F.col(ours).alias(theirs) for theirs, ours in SPEED_LAYOUT])


def scan_batch_view(spark: SparkSession, *paths: str) -> DataFrame:
    """Read batch-layout Parquet (directories or globs) as a view."""
    return from_batch_layout(spark.read.parquet(*paths))


def scan_speed_view(spark: SparkSession, *paths: str) -> DataFrame:
    """Read speed-layout Parquet (directories or globs) as a view."""
    return from_speed_layout(spark.read.parquet(*paths))


def scan_views(spark: SparkSession, paths: str | list[str], layout: str) -> DataFrame:
    """Read stored views from directories or ``*.parquet`` globs, in the
    ``'batch'`` or ``'speed'`` layout, as the common view shape. The two
    layouts cannot be read in one pass (their columns clash), so read each
    with its own call and stack the results with ``union_views``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if layout == "batch":
        return scan_batch_view(spark, *paths)
    if layout == "speed":
        return scan_speed_view(spark, *paths)
    raise ValueError(f"layout must be 'batch' or 'speed', not {layout!r}")
