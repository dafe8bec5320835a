"""Compressing vectors to a few bytes: one code per part, from learned codebooks.

Lloyd's rounds assign each part of each vector to its nearest codebook entry and
move the entries to the mean of what they got. Cover trees spare most of the
comparisons. Every task arranges its own vectors' parts in such trees once: a node
is a ball around one of its points, its children are smaller balls whose centres
lie apart. Points are kept in tree order with cumulative sums, so a node's sum is
one subtraction. If the nearest entry is nearer to a ball's centre than any other
by more than twice the radius, the whole ball belongs to it by the triangle
inequality. Only ambiguous balls are opened, and only their last points compared.

All sums are exact whole numbers, so neither the order of rows nor the number of
tasks changes a code. Defined results: no vectors give no rows; repeated rows count
each time; with fewer vectors than entries, the codebooks are smaller."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.staging import stage
from hostpulse.llm.vectors import matrix, staged_vectors

#: Vectors that share a set of trees, and points that a ball holds unopened at most.
BLOCK, LEAF = 2048, 8
#: Below this size of components, squared distances are exact as doubles.
EXACT = 2**22


@dataclass
class CoverTree:
    order: np.ndarray  # the row of each point, in tree order
    points: np.ndarray
    sums: np.ndarray  # of all points before each place
    first: np.ndarray  # a node's points are first to last; its centre comes first
    last: np.ndarray
    radius: np.ndarray
    children: np.ndarray  # first and last child of each node, equal for leaves

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        kind = float if np.abs(points).max(initial=0) < EXACT else object  # object: whole numbers of any size
        points = points.astype(kind)
        order = np.arange(len(points))
        nodes, children, at = [(0, len(points))], [], 0
        radii = []
        while at < len(nodes):
            first, last = nodes[at]
            rows = order[first:last]
            distance = _lengths(points[rows] - points[rows[0]])
            radii.append(distance.max())
            children.append((len(nodes), len(nodes)))
            if last - first > LEAF and radii[-1] > 0:
                groups, near = [], distance <= radii[-1] / 2
                while len(rows):
                    groups.append(rows[near])
                    rows = rows[~near]
                    if len(rows):
                        near = _lengths(points[rows] - points[rows[0]]) <= radii[-1] / 2
                order[first:last] = np.concatenate(groups)
                ends = first + np.cumsum([0, *map(len, groups)])
                nodes.extend(zip(ends, ends[1:]))
                children[-1] = (children[-1][0], len(nodes))
            at += 1
        points = points[order]
        sums = np.vstack([np.zeros((1, points.shape[1]), kind), np.cumsum(points, 0)])
        first, last = np.array(nodes).T
        return cls(order, points, sums, first, last, np.array(radii), np.array(children))

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``first``, ``last`` and nearest entry of ranges that cover all points
        once. Of equally near entries the first counts."""
        entries = entries.astype(self.points.dtype)
        nodes = np.array([0])
        while len(nodes):
            first, last = self.first[nodes], self.last[nodes]
            squares = _squares(self.points[first], entries)
            nearest = squares.argmin(1)
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float)) if len(entries) > 1 else np.array([[0.0, np.inf]])
            whole = (self.radius[nodes] == 0) | (two[:, 1] - two[:, 0] > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6)
            yield first[whole], last[whole], nearest[whole]
            start, end = self.children[nodes[~whole]].T
            leaf = start == end
            places = _ranges(first[~whole][leaf], last[~whole][leaf])
            for some in np.array_split(places, len(places) // BLOCK + 1):
                yield some, some + 1, _squares(self.points[some], entries).argmin(1)
            nodes = _ranges(start[~leaf], end[~leaf])


def _lengths(points: np.ndarray) -> np.ndarray:
    return np.sqrt((points * points).sum(1).astype(float))


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, exact for whole numbers."""
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``first`` up to its ``last``."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _plant(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """The trees of every block of vectors, with their ids and labels."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                trees = [CoverTree.of(points) for points in np.split(matrix(part["vector"], size), parts, axis=1)]
                rows = [pa.array([part[c].to_pylist()], pa.list_(part[c].type)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*rows, pa.array([pickle.dumps(trees)], pa.binary())], ["vec_id", "label", "trees"])

    label = vectors.schema["label"].dataType.simpleString()
    return stage(vectors.mapInArrow(build, f"vec_id array<long>, label array<{label}>, trees binary"), "cover-trees")


def _moved(planted: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded
    down, or where it was if it has none."""
    parts, entries, width = codebooks.shape
    names = [f"c{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    for first, last, nearest in tree.assign(codebooks[part]):
                        np.add.at(counts[part], nearest, last - first)
                        np.add.at(totals[part], nearest, (tree.sums[last] - tree.sums[first]).astype(np.int64))
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.copy()) for c in columns], ["part", "entry", "uses", *names])

    sums = planted.select("trees").mapInArrow(add, "part long, entry long, uses long, " + ", ".join(f"{c} long" for c in names))
    moved = codebooks.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("uses").alias("uses"), *(F.sum(c).alias(c) for c in names)).collect():
        moved[row.part, row.entry] = [row[c] // row.uses for c in names]
    return moved


def learn_codebooks(vectors: DataFrame, planted: DataFrame, size: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), starting from the vectors with the
    smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).toArrow()["vector"]
    codebooks = np.stack(np.split(matrix(first.combine_chunks(), size), parts, axis=1))
    for _ in range(rounds):
        codebooks = _moved(planted, codebooks)
    return codebooks


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (the entry of each part, two hex digits each),
    ``error`` (squared distance to what the code stands for) and
    ``codebooks_sha256``, a digest of all codebooks, for every vector.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers
    whose length ``parts`` divides; null vectors are left out."""
    if entries > 256:
        raise ValueError("two hex digits name 256 entries at most")
    vectors, size = staged_vectors(vectors.select(F.col("vec_id").cast("long"), "label", "vector"))
    label = vectors.schema["label"].dataType.simpleString()
    result = f"vec_id long, label {label}, code string, error long"
    if not size:
        return vectors.sparkSession.createDataFrame([], f"{result}, codebooks_sha256 string")
    if size % parts:
        raise ValueError(f"{parts} equal parts can't be made of {size} components")
    planted = _plant(vectors, size, parts)
    codebooks = learn_codebooks(vectors, planted, size, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*(batch[c] for c in ("vec_id", "label", "trees"))):
                codes, errors = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    for first, last, nearest in tree.assign(codebooks[part]):
                        codes[tree.order[_ranges(first, last)], part] = np.repeat(nearest, last - first)
                    off = tree.points - codebooks[part][codes[tree.order, part]]
                    errors[tree.order] += (off * off).sum(1).astype(np.int64)
                columns = [ids.values, labels.values, pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return planted.mapInArrow(encode, result).withColumn("codebooks_sha256", F.lit(digest))


def with_label_errors(compressed: DataFrame) -> DataFrame:
    """``compressed`` with ``label_error``, the errors summed over equal labels;
    null counts as a label of its own."""
    compressed = stage(compressed, "codes")
    sums = stage(compressed.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return compressed.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
