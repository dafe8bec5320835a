"""Exports of views in the two published Parquet layouts.

The batch export is stored in service, then minute order; the speed export in
time, then service order. A target folder holds one export, so any Parquet reader
can use it. A new one is written beside it and takes its place when complete; the
previous one moves to ``_replaced`` beside the target. If a run is stopped between
these two steps, ``read_export`` and the next writer go on with the previous one.

``publish_file`` serves readers that know nothing of this and read all Parquet
files of a folder: the view is one file there, which the next one replaces in a
single step. All writers refuse a target that holds any input file of the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hostpulse.operators.ordering import sort_by_service, sort_by_time
from hostpulse.sinks import storage
from hostpulse.sinks.publish import refuse_own_inputs
from hostpulse.sources.views import to_batch_layout, to_speed_layout


def _current(spark: SparkSession, target: str) -> str:
    """``target``, or the export that was moved away from it last when a run was
    stopped before the new one took its place."""
    if storage.exists(spark, target):
        return target
    folder, name = target.rsplit("/", 1)
    replaced = [d for d in storage.list_dirs(spark, f"{folder}/_replaced") if re.fullmatch(rf"{re.escape(name)}-\d{{20}}-\w{{8}}", d)]
    return f"{folder}/_replaced/{replaced[-1]}" if replaced else target


def _replace(df: DataFrame, target: str) -> str:
    spark, target = df.sparkSession, target.rstrip("/")
    refuse_own_inputs(df, target)
    folder, name = target.rsplit("/", 1)
    if (current := _current(spark, target)) != target:
        storage.rename(spark, current, target)
    tag = f"{name}-{storage.new_tag()}"
    staging, replaced = f"{folder}/_staging/{tag}", f"{folder}/_replaced/{tag}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        had_one = storage.rename(spark, target, replaced) if storage.exists(spark, target) else False
        if not storage.rename(spark, staging, target):
            if had_one:
                storage.rename(spark, replaced, target)
            raise RuntimeError(f"could not replace {target}")
    finally:
        storage.remove_own(spark, staging)
    return target


def write_batch_layout(view: DataFrame, target: str) -> str:
    """Export a minute view in the batch layout; returns the target."""
    return _replace(to_batch_layout(sort_by_service(view)), target)


def write_speed_layout(view: DataFrame, target: str) -> str:
    """Export a per-second view in the speed layout; returns the target."""
    return _replace(to_speed_layout(sort_by_time(view)), target)


def publish_file(view: DataFrame, folder: str, name: str = "batch_view.parquet") -> str:
    """Put a minute view in the batch layout into ``folder`` as one file, in place
    of the one before; returns the file's path.

    Rows are aggregated and dealt out by many tasks; one task sorts and writes them
    range after range, so its memory doesn't grow with the view."""
    spark, folder = view.sparkSession, folder.rstrip("/")
    export = to_batch_layout(sort_by_service(view)).coalesce(1)
    refuse_own_inputs(export, folder)
    staging = f"{folder}/_staging/{storage.new_tag()}"
    try:
        export.write.mode("errorifexists").parquet(staging)
        written = [f for f in storage.list_files(spark, staging) if f.startswith("part-")]
        storage.replace_file(spark, f"{staging}/{written[0]}", f"{folder}/{name}")
    finally:
        storage.remove_own(spark, staging)
    return f"{folder}/{name}"


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """An export in its published layout and order, which its first two columns
    give."""
    export = spark.read.parquet(_current(spark, target.rstrip("/")))
    return export.orderBy(*export.columns[:2])
