"""Row orders of the published views and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_time(view: DataFrame) -> DataFrame:
    """Ascending bucket start, then service: the speed file's order."""
    return view.orderBy("bucket_ts", "service_id")


def sort_by_service(view: DataFrame) -> DataFrame:
    """Ascending service, then bucket start: the batch file's order.

    A stored view may hold copies of a row. Range partitioning sends equal sort
    keys to one task, so a per-row tie-breaker is added: it lets a key with
    very many copies spread over several tasks, and since copies are identical
    the visible order is the same."""
    return view.orderBy("service_id", "bucket_ts", F.monotonically_increasing_id())


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order, so a preview is repeatable.
    Spark plans this as a per-task top-n followed by a final merge, so no task
    sorts the whole input."""
    if not order_by:
        raise ValueError("preview needs an order so that its rows are repeatable")
    return df.orderBy(*order_by).limit(n)
