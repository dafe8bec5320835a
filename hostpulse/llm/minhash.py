"""Near-duplicate texts, proposed by MinHash signatures and confirmed exactly.

Circulant MinHash: one permutation gives each shingle a place in a table, a second
one fills the table with ranks. Shifting that table by one place gives the next
coordinate of the signature, so all coordinates of a shingle lie side by side and
two permutations stand for hundreds.

Signatures are cut into bands; texts that agree in a whole band share a group.
Two texts at the limit of 80 % share none of 40 bands of 6 coordinates in 5 of a
million cases. Pairs that met in a band are confirmed on their full sets.

Defined results: a text with fewer words than a shingle has is one shingle as a
whole. Null, empty and blank texts have no shingles and are linked with nothing.
Documents without an id link others too."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.linking import Comparison, component_ids, distinct_sketches, links_within, parity, set_id, shingles, short_sketch
from hostpulse.llm.staging import drop, stage

BANDS, ROWS = 40, 6
PLACES = 20  # bits
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row ``p`` holds the ranks at place ``p`` for all shifts of the table."""
    ranks = np.random.default_rng(7).permutation(1 << PLACES).astype(np.uint32)
    width = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[: width - 1]), width)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest rank among a set's shingles, for each shift."""
    places = (shingle_set.view(np.uint64) * _FACTOR) >> np.uint64(64 - PLACES)
    lowest = np.full(BANDS * ROWS, 1 << PLACES, np.uint32)
    for start in range(0, len(places), 1024):
        lowest = np.minimum(lowest, _shifted_ranks()[places[start : start + 1024]].min(0))
    return lowest


def bands(signatures: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    parts = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        mixed = (mixed ^ parts[:, :, i]) * _FACTOR
        mixed = mixed ^ (mixed >> np.uint64(31))
    return mixed.view(np.int64)


def _signed(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document; for the first
    of equal sets in a batch also its ``bands`` and sketches."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, seen, first, signatures = [], [], set(), [], []
            sketches = [None] * len(batch)
            for row, text in enumerate(batch["text"]):
                found = shingles(text.as_py(), words)
                sizes.append(len(found))
                ids.append(set_id(found))
                if len(found) and ids[-1] not in seen:
                    seen.add(ids[-1])
                    first.append(row)
                    signatures.append(signature(found))
                    sketches[row] = parity(found)
            groups = [None] * len(ids)
            for row, hashes in zip(first, bands(np.array(signatures, np.uint32))):
                groups[row] = hashes
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(groups, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            columns.append(pa.array([x and short_sketch(x) for x in sketches], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands", "parity", "short"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return stage(texts.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, bands array<long>, parity binary, short array<long>"), "signatures")


def near_copies(documents: DataFrame, percent: int = 80, words: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links of at least ``percent`` similarity lead to) and ``kept``, which is true
    for one document of each component."""
    signed = _signed(documents, words)
    listed = signed.select("doc_id", "n_shingles", "set_id")
    sketches = distinct_sketches(signed, "bands")
    members = sketches.select(F.explode("bands").alias("group"), "set_id", "n", F.lit(True).alias("home"))
    roots = links_within(members, sketches, percent, Comparison(documents, listed, sketches, words, percent).linked)
    drop(sketches)
    found = component_ids(listed, roots)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
