"""Writing the headerless CSV sample log: appends of typed samples, and repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.schemas import SAMPLE_COLUMNS
from hostpulse.sources.sample_log import line_is_valid, repaired_line


def append_sample_log(samples: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append the seven sample columns as comma-separated lines without a header,
    creating the log when it is absent. Earlier files are never rewritten: each
    append adds new files, and Spark's commit protocol makes them visible only
    when the whole append succeeded, so a failed append adds nothing. Doubles
    are written as text that reads back to the same value."""
    writer = samples.select(*SAMPLE_COLUMNS, *partition_by).write.mode("append").option("header", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def repair_sample_log(lines: DataFrame, target: str) -> DataFrame:
    """Write a log that strict readers accept from raw ``lines`` (``line_id,
    ingest_batch, line``) into the new folder ``target``::

        log/         valid and repaired lines, under ``ingest_batch=<n>``
        invalid/     every invalid line unchanged, with ``repaired_line``

    Lines that can't be repaired have no ``repaired_line`` and are not in the log.
    Returns the invalid lines, read back."""
    line = F.col("line")
    judged = lines.select("line_id", "ingest_batch", "line", line_is_valid(line).alias("valid"), repaired_line(line).alias("repaired_line"))
    judged.where("not valid").drop("valid").write.parquet(f"{target}/invalid")
    accepted = judged.select("ingest_batch", F.when(F.col("valid"), line).otherwise(F.col("repaired_line")).alias("value"))
    accepted.where("value is not null").write.partitionBy("ingest_batch").text(f"{target}/log")
    return lines.sparkSession.read.parquet(f"{target}/invalid")
