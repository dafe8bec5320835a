"""Fingerprints whose distance shows how much two texts have in common.

Terms are a text's words and pairs of neighbouring words. The hash of each term
votes on every bit, weighted by the root of how often the term occurs, so common
words don't decide alone; a bit is set where the votes for it prevail. Texts that
share terms share most bits, unrelated ones about half.

To find all fingerprints within a radius, they are cut into blocks. Two that
differ in at most ``radius`` bits agree on all but that many blocks, so with a
table for each choice of the others they meet under an equal key at least once.

Defined results: a null text is an empty one; texts without words share the
fingerprint of no votes. Equal texts have equal fingerprints."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.arrow import batched
from hostpulse.llm.staging import stage

BITS = 128
#: Terms that vote together; a longer text votes in several rounds.
ROUND = 1 << 14
#: Bits in which fingerprints of nearly equal texts differ at most.
NEAR = 3
_LANES = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _term_bits(terms: np.ndarray) -> np.ndarray:
    """``BITS`` pseudo-random bits for each term."""
    mixed = terms[:, None] ^ _LANES
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return np.unpackbits(mixed.view(np.uint8), axis=1)


def fingerprint(text: str) -> bytes:
    words = text.lower().encode().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    terms, counts = np.unique(np.concatenate([hashes, pairs]), return_counts=True)
    weights = np.sqrt(counts).astype(np.float32)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), ROUND):
        part = slice(start, start + ROUND)
        votes += weights[part] @ _term_bits(terms[part]).astype(np.float32)
    return np.packbits(votes * 2 > weights.sum(dtype=np.float64)).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of equal bits."""
    return 1 - (int.from_bytes(one) ^ int.from_bytes(other)).bit_count() / BITS


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of the whole text, in hexadecimal."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in batched(batches):
            prints = pa.array([fingerprint(t or "").hex() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, prints], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, fingerprint string")


def _distance(one: Column, other: Column) -> Column:
    pieces = [F.conv(F.substring(c, i, 16), 16, -10).cast("long") for i in range(1, BITS // 4, 16) for c in (one, other)]
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(pieces[::2], pieces[1::2])), F.lit(0))


def near_fingerprints(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``radius`` bits:
    ``one``, ``other``, ``distance``.

    Documents with equal fingerprints are one entry; join ``fingerprint`` back
    for its members. More ``blocks`` make longer keys and more tables."""
    blocks = blocks or radius + 2
    if not radius < blocks <= BITS // 4:
        raise ValueError(f"needs more than {radius} and at most {BITS // 4} blocks")
    digits = [BITS // 4 * i // blocks for i in range(blocks + 1)]
    cut = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(digits, digits[1:])]
    keys = [F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(cut, blocks - radius))]
    table = stage(prints.select("fingerprint").distinct(), "fingerprints").select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    pairs = table.withColumnRenamed("fingerprint", "one").join(table.withColumnRenamed("fingerprint", "other"), "key").where("one < other")
    pairs = pairs.withColumn("distance", _distance(F.col("one"), F.col("other"))).where(F.col("distance") <= radius)
    return pairs.select("one", "other", "distance").distinct()


def count_near(prints: DataFrame, radius: int = NEAR) -> DataFrame:
    """``prints`` with ``n_near``, the number of other fingerprints that differ from
    a row's own in at most ``radius`` bits."""
    ends = near_fingerprints(prints, radius).select(F.explode(F.array("one", "other")).alias("fingerprint"))
    counts = stage(ends.groupBy("fingerprint").agg(F.count("*").alias("n_near")), "near-counts")
    return prints.join(counts, "fingerprint", "left").select(*prints.columns, F.coalesce("n_near", F.lit(0)).alias("n_near"))


def with_tail_of(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    part = len(text) // 3
    return text[: len(text) - part] + following[:part]


COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
COMPARED_DDL = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
EDGED = COMPARED.append(pa.field("edge", pa.string())).append(pa.field("text", pa.string()))


def _compared(doc_id: int | None, text: str, own: bytes, following: str, following_print: bytes) -> tuple:
    edited = with_tail_of(text, following)
    edited_print = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own.hex(), edited_print.hex(), likeness(own, edited_print), likeness(own, following_print)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each text of a sorted part with its follower; hands on the first
    and the last text, whose neighbours lie in other parts."""
    before = None
    for doc_ids, texts in batched(batches):
        rows = []
        for doc_id, text in zip(doc_ids.to_pylist(), texts):
            own = fingerprint(text)
            rows.append((*_compared(*before, text, own), None, None) if before else (*[None] * len(COMPARED), "first", text))
            before = doc_id, text, own
        yield _batch(rows, EDGED)
    if before:
        yield _batch([(before[0], *[None] * (len(COMPARED) - 1), "last", before[1])], EDGED)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "following")))
        yield _batch([_compared(i, text, fingerprint(text), nxt, fingerprint(nxt)) for i, text, nxt in pairs], COMPARED)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How stable fingerprints are under an edit, and how far apart neighbours lie.

    Each text is compared with itself after its last third was replaced by the
    beginning of the next document's (by descending ``doc_id``, null last; the
    last document is followed by the first), and with that next document.

    Texts are sorted across the cluster once, and compared within each sorted
    part. Only the pairs that span two parts are joined afterwards."""
    order = F.desc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    walked = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_walk, f"{COMPARED_DDL}, edge string, text string")
    walked = stage(walked.withColumn("part", F.spark_partition_id()), "compared-texts")

    firsts = walked.where("edge = 'first'").select("part", F.col("text").alias("following"))
    parts = firsts.select("part")
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follower = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.first("part").over(by_part))
    parts = parts.select(F.col("part").alias("of"), follower.alias("part"))
    lasts = walked.where("edge = 'last'").select("doc_id", "text", F.col("part").alias("of"))
    spanning = lasts.join(parts, "of").join(firsts, "part").select("doc_id", "text", "following")
    return walked.where("edge is null").select(*COMPARED.names).unionAll(spanning.mapInArrow(_compare_pairs, COMPARED_DDL))
