"""Reading the named input tables of a telemetry data set.

A data set directory holds one Parquet file (or directory) per table, named
``<table>.parquet``: ``samples``, ``datagrams``, ``log_lines``,
``archive_lines``, ``host_counters``, ``minute_view``, ``second_view``,
``report_requests`` and ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
