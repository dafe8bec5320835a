"""Joining texts whose word shingles have a high Jaccard similarity, exactly.

The join divides the space of shingle sets around pivots. The first pivots are the
single shingles. A set is equally near to each of its own, and lies at distance 1
from all others, so its region is that of its first shingle in one common order.
By the triangle inequality a similar set can have its first common shingle only a
few places further on, so a set is copied to the regions of as many shingles as that
takes. Frequent shingles come last in the order: a passage that many texts quote
draws no region around texts that hold enough else.

Regions are cut into windows of size, the distance to the empty set. Similar sets
lie in the same window or in neighbouring ones, so each set is copied to the next.

Sets that meet in small regions are counted: similar ones share so many of the
shingles that name regions that few other pairs reach that number. In large regions
sets are pivots themselves. Sets within the radius of a pivot are linked through it, and
the rest goes on with new pivots, until all sets of a window are connected or none is
left. Sketches of the sets bound their distances from below.

Defined results: a text with fewer words than a shingle has is one shingle as a
whole. Null, empty and blank texts have no shingles and are linked with nothing.
Documents without an id link others too; where links lead to no id at all,
``component_id`` is null."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.arrow import batched
from hostpulse.llm.components import if_few
from hostpulse.llm.linking import Comparison, component_ids, distinct_sketches, links_within, parity, set_id, shingles, short_sketch
from hostpulse.llm.staging import drop, stage

#: Tasks that the texts around one frequent shingle are spread over.
SPREAD = 64
#: Ranges of hashes in which shingles are counted one after the other.
RANGES = 16
#: Texts that a task reads at a time, and whose shingles it holds while it looks for
#: frequent ones.
TEXTS = 2500


def frequent_shingles(sets: Collection[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that at least ``least`` of the sorted ``sets`` hold, and how many
    do. Counting one range of hashes at a time takes little memory beside the sets."""
    bounds = np.arange(1 - RANGES // 2, RANGES // 2) * (2**64 // RANGES)
    cuts = [np.r_[0, np.searchsorted(s, bounds), len(s)].astype(np.int32) for s in sets]
    often = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i in range(RANGES):
        found, uses = np.unique(np.concatenate([np.zeros(0, np.int64), *(s[c[i] : c[i + 1]] for s, c in zip(sets, cuts))]), return_counts=True)
        often.append((found[uses >= least], uses[uses >= least]))
    return tuple(map(np.concatenate, zip(*often)))


def read_sets(batches: Iterator[pa.RecordBatch], words: int, frequent: float) -> Iterator[pa.RecordBatch]:
    """What ``_read_sets`` returns. Only the shingles of ``TEXTS`` texts are held at a
    time, and none while the next batch arrives."""

    def read(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(text.as_py(), words) for text in part["text"]]
        ids = [set_id(s) for s in sets]
        first = {i: row for row, i in reversed([*enumerate(ids)])}
        sketches = [parity(s) if first[i] == row and len(s) else None for row, (i, s) in enumerate(zip(ids, sets))]
        often, uses = frequent_shingles({i: s for i, s in zip(ids, sets)}.values(), max(4, frequent * len(sets)))
        n, m = len(sets), len(often)
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([part["doc_id"], pa.nulls(m, pa.int64())]), pa.array([*map(len, sets), *[None] * m], pa.int64()),
                pa.array([*ids, *[None] * m], pa.int64()), pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(often)]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(uses)]),
                pa.array([*sketches, *[None] * m], pa.binary()), pa.array([*(x and short_sketch(x) for x in sketches), *[None] * m], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "shingle", "uses", "parity", "short"],
        )

    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield read(batch.slice(start, TEXTS))


def _read_sets(documents: DataFrame, words: int, frequent: float) -> DataFrame:
    """A row per document (``doc_id``, ``n_shingles``, ``set_id``), with sketches for
    the first of equal sets in some thousand texts, and rows with ``shingle`` and
    ``uses`` for what is frequent within these."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, n_shingles long, set_id long, shingle long, uses long, parity binary, short array<long>"
    return stage(texts.mapInArrow(lambda batches: read_sets(batches, words, frequent), kind), "shingle-sets", TEXTS)


def _regions(documents: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``region``, ``set_id`` and ``n`` of all sets that share a region with another."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for _, texts in batched(batches):
            seen, posted = set(), []
            for text in texts:
                found = shingles(text, words)
                own = set_id(found)
                if own in seen or not len(found):
                    continue
                seen.add(own)
                is_late = np.isin(found, late, assume_unique=True, kind="sort") if len(late) else np.zeros(len(found), bool)
                first = np.argsort(is_late, kind="stable")[: len(found) + 1 + -percent * len(found) // 100]
                n = len(first)
                posted.append((found[first], is_late[first] * np.int32(1 + own % SPREAD), np.full(n, own), np.full(n, len(found), np.int32)))
            if posted:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*posted)], ["region", "spread", "set_id", "n"])

    posted = documents.select("doc_id", "text").mapInArrow(post, "region long, spread int, set_id long, n int")
    near = Window.partitionBy("region", "spread")
    alone = (F.col("spread") == 0) & (F.min("set_id").over(near) == F.max("set_id").over(near))
    return stage(posted.withColumn("alone", alone).where("not alone").select("region", "set_id", "n").distinct(), "regions", TEXTS)


def _windows(regions: DataFrame, percent: int) -> DataFrame:
    """Each set in the window of its size (``home``) and in the next one."""
    window = F.floor(F.log("n") / (math.log(100 / percent) + 1e-9))
    placed = regions.withColumn("window", F.explode(F.array(window, window + 1)))
    return placed.select(F.xxhash64("region", "window").alias("group"), "set_id", "n", (F.col("window") == window).alias("home"))


def similar_components(documents: DataFrame, percent: int = 75, words: int = 5, frequent: float = 0.001) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    smallest ``doc_id`` that links of at least ``percent`` similarity lead to.

    Shingles in more than the share ``frequent`` of all texts come last in the
    order that forms regions; this decides on speed alone."""
    read = _read_sets(documents, words, frequent)
    listed = read.where("set_id is not null").select("doc_id", "n_shingles", "set_id")
    often = read.where("shingle is not null").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    often = often.where(F.col("uses") >= frequent * listed.count()).select("shingle").toArrow()["shingle"].to_numpy()

    members = _windows(_regions(documents, words, percent, np.sort(often)), percent)
    sketches = distinct_sketches(read)
    linked = Comparison(documents, listed, sketches, words, percent).linked
    roots = links_within(members, sketches, percent, linked, lambda n: F.ceil(percent * n / 100) - 1)
    drop(sketches)
    return component_ids(listed, roots)


def drop_similar(documents: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """``documents`` without those that are linked with one of a smaller id.
    Documents without an id are kept."""
    found = similar_components(documents, percent, words)
    dropped = found.groupBy("doc_id").agg(F.bool_and(F.col("component_id") != F.col("doc_id")).alias("drop"))
    dropped = stage(dropped.where("drop").select("doc_id"), "similar-ids")
    return documents.join(if_few(dropped, dropped), "doc_id", "left_anti").select(*documents.columns)
