"""The JSON-lines archive of older samples.

Archive keys are exact-case: ``serviceName`` (``<prefix>-<id>`` or
``<prefix>-<id>-<suffix>``), ``Timestamp``, ``CPU`` and the ``RAM`` and
``Disk`` objects with ``Total`` and ``Free``, at full double precision. A line
is valid when it is one JSON object holding all of them with the right types
and a name whose second '-'-separated token is an integer; other keys are
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostpulse.functions.names import archive_service_id

_PAIR = T.StructType([T.StructField("Total", T.DoubleType()), T.StructField("Free", T.DoubleType())])
_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("serviceName", T.StringType()),
        T.StructField("Timestamp", T.LongType()),
        T.StructField("CPU", T.DoubleType()),
        T.StructField("RAM", _PAIR),
        T.StructField("Disk", _PAIR),
        T.StructField("_corrupt", T.StringType()),
    ]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def _name_is_text(line: Column, parsed_name: Column) -> Column:
    # from_json renders any JSON value as text for a string field; a value
    # that looks like a number, literal, object or array is checked against
    # the token after the key to tell a real string apart.
    odd = parsed_name.rlike(r"^(-?[0-9].*|true|false|\{.*|\[.*)$")
    quoted = line.rlike(r'"serviceName"\s*:\s*"')
    return F.when(odd, quoted).otherwise(F.lit(True))


def parse_archive(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All input columns plus ``service_name`` (NULL unless a JSON string),
    the typed sample columns and ``valid``."""
    staged = lines.withColumn("_j", F.from_json(F.col(line_col), _ARCHIVE_SCHEMA, _JSON_OPTIONS))
    j = F.col("_j")
    line = F.col(line_col)
    # Spark's JSON reader keeps fields read before a syntax error and ignores
    # text after the first value; a line is one JSON object only when its
    # keys can be listed and nothing follows the closing brace.
    is_object = F.json_object_keys(line).isNotNull() & F.regexp_replace(line, r"\s+$", "").endswith("}")
    # In brackets, a second object would be a second element or a syntax error.
    is_object = is_object & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
    name = F.when(j.isNotNull() & is_object & _name_is_text(line, j["serviceName"]), j["serviceName"])
    service_id = archive_service_id(name)
    values = {
        "ts": j["Timestamp"],
        "cpu": j["CPU"],
        "ram_total": j["RAM"]["Total"],
        "ram_free": j["RAM"]["Free"],
        "disk_total": j["Disk"]["Total"],
        "disk_free": j["Disk"]["Free"],
    }
    valid = j.isNotNull() & j["_corrupt"].isNull() & is_object & service_id.isNotNull()
    for c in values.values():
        valid = valid & c.isNotNull()
    return staged.select(
        *lines.columns,
        name.alias("service_name"),
        service_id.alias("service_id"),
        *[c.alias(k) for k, c in values.items()],
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def archive_service_ids(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Per line: the name as text (NULL when not JSON, missing or not text) and
    the service id taken from its second hyphen token (NULL when that is not an
    integer)."""
    return parse_archive(lines).select(*keep, "service_name", "service_id")


def invalid_archive_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Archive rows that would make a backfill fail, unchanged."""
    return parse_archive(lines, line_col).where(~F.col("valid")).select(*lines.columns)


def archive_samples(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed samples of every archive line; the query fails at the first
    invalid line, whatever the caller selects or filters."""
    parsed = parse_archive(lines, line_col)
    check = F.when(F.col("valid"), F.spark_partition_id() >= 0).otherwise(
        F.raise_error(F.concat(F.lit("invalid archive line: "), F.coalesce(F.col(line_col), F.lit("<null>"))))
    )
    return parsed.where(check).select("service_id", "ts", "cpu", "ram_total", "ram_free", "disk_total", "disk_free")


def convert_archive(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Backfill the CSV sample log at ``dst`` (created when absent) from the
    JSON-lines archive files at ``src``. Any invalid line fails the job, which
    then appends nothing. Returns the converted samples (lazily, from ``src``)."""
    from hostpulse.sinks.sample_log import append_sample_log

    samples = archive_samples(spark.read.text(src), "value")
    append_sample_log(samples, dst)
    return samples
