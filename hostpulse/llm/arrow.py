"""Small steps that the Arrow functions of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 500


def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """First column and second column's texts, some hundred rows at a time, so
    that what is made of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part.column(0), part.column(1).to_pylist()
