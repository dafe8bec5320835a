"""Running totals along one time axis without a window over the whole of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(steps: DataFrame, ts: str, totals: Sequence[str], span_seconds: int) -> DataFrame:
    """Turn each column of ``totals`` into its sum over all rows up to and including
    this one, in order of ``ts`` (unique), and add ``next_ts``, the next row's time.

    Rows are summed within spans of ``span_seconds``. What a span starts with comes
    from a table of one row per span, the only one that a single task sorts."""
    spans = steps.withColumn("span", F.floor(F.col(ts) / F.lit(span_seconds)))
    along = Window.orderBy("span")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spans.groupBy("span")
        .agg(F.min(ts).alias("first"), *[F.sum(c).alias(c) for c in totals])
        .select(
            "span",
            F.lead("first").over(along).alias("_next_span"),
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in totals],
        )
    )
    within = Window.partitionBy("span").orderBy(ts)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    summed = spans.withColumns({c: F.sum(c).over(so_far) for c in totals} | {"next_ts": F.lead(ts).over(within)})
    return summed.join(starts, "span").select(
        *[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in totals else F.col(c) for c in steps.columns],
        F.coalesce("next_ts", "_next_span").alias("next_ts"),
    )
