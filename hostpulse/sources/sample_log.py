"""The headerless CSV sample log: ``service,ts,cpu,ram_total,ram_free,disk_total,disk_free``.

Two readers share one line parser:

* lenient (:func:`parse_sample_lines`): empty lines are skipped; every other
  line gives a row of its first seven fields, a missing or invalid field
  becoming NULL. This is how the speed layer reads the recent log.
* strict (:func:`strict_sample_lines`): every line must hold at least seven
  valid fields, or the whole read fails. This is how the batch layer reads the
  master log. :func:`invalid_sample_lines` lists what the strict reader would
  reject, so a failing batch run can be repaired.

Both work on a DataFrame of lines, so they serve text files
(:func:`scan_samples`) and line tables alike; the parse is built-in string
functions, so it runs inside generated code on every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT, double_or_null, int_or_null, long_or_null
from hostpulse.schemas import METRICS, SAMPLE_COLUMNS

_FIELDS = 7


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(line: Column, i: int) -> Column:
    return F.get(_fields(line), i)


def typed_fields(line: Column) -> list[Column]:
    """The seven sample columns of a log line, NULL where a field is missing or
    not a valid number of its type."""
    cols = [
        int_or_null(_field(line, 0)).alias("service_id"),
        long_or_null(_field(line, 1)).alias("ts"),
    ]
    cols += [double_or_null(_field(line, 2 + i)).alias(m) for i, m in enumerate(METRICS)]
    return cols


def line_is_valid(line: Column) -> Column:
    """True when the strict reader accepts the line: at least seven fields, an
    integer service id in 32-bit range, an integer epoch second in 64-bit range
    and five decimal numbers. Extra fields are ignored; an empty line fails."""
    fields = _fields(line)
    ok = line.isNotNull() & (F.size(fields) >= _FIELDS)
    ok = ok & F.get(fields, 0).rlike(INTEGER_TEXT) & F.get(fields, 0).try_cast("int").isNotNull()
    ok = ok & F.get(fields, 1).rlike(INTEGER_TEXT) & F.get(fields, 1).try_cast("bigint").isNotNull()
    for i in range(2, _FIELDS):
        ok = ok & F.get(fields, i).rlike(DECIMAL_TEXT) & F.get(fields, i).try_cast("double").isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_sample_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lenient parse: one row per non-empty line, bad fields as NULL."""
    line = F.col(line_col)
    return lines.where(F.length(line) > 0).select(*keep, *typed_fields(line))


def _fail_on_invalid(lines: DataFrame, line_col: str) -> DataFrame:
    # A filter is never pruned away, so the check runs whatever columns the
    # caller selects. The partition-id term makes the filter nondeterministic,
    # which stops Catalyst from merging a caller's later filter in front of it.
    line = F.col(line_col)
    check = F.when(line_is_valid(line), F.spark_partition_id() >= 0).otherwise(
        F.raise_error(F.concat(F.lit("invalid sample log line: "), F.coalesce(line, F.lit("<null>"))))
    )
    return lines.where(check)


def strict_sample_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Strict parse: one row per line; the query fails at the first invalid
    line, even if the caller selects only some columns or filters rows."""
    checked = _fail_on_invalid(lines, line_col)
    return checked.select(*keep, *typed_fields(F.col(line_col)))


def valid_sample_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line the strict reader accepts, unchanged."""
    return lines.where(line_is_valid(F.col(line_col)))


def invalid_sample_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line the strict reader would reject, unchanged."""
    return lines.where(~line_is_valid(F.col(line_col)))


def repaired_line(line: Column) -> Column:
    """An invalid line whose first field is a full service name, such as ``api-12``,
    with the id from that name in its place; NULL where that doesn't make it valid."""
    name = _field(line, 0)
    mended = F.concat(F.get(F.split(name, "-", -1), 1), F.substring(line, F.length(name) + 1, F.length(line)))
    return F.when(line_is_valid(mended), mended)


def scan_samples(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV log files leniently. Partition columns in the paths (such as
    ``ingest_batch=N``) are kept."""
    text = spark.read.text(list(paths))
    extra = [c for c in text.columns if c != "value"]
    return parse_sample_lines(text, "value", keep=extra).select(*SAMPLE_COLUMNS, *extra)


def scan_samples_strict(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more CSV log paths as one table, failing on any invalid line."""
    text = spark.read.text(list(paths))
    extra = [c for c in text.columns if c != "value"]
    return strict_sample_lines(text, "value", keep=extra).select(*SAMPLE_COLUMNS, *extra)
