"""Linking similar shingle sets that share groups, and the components they form.

What the searches for similar texts have in common: texts become sets of hashed
word shingles, texts with equal sets share one ``set_id``, a search puts sets that
may be similar into groups, and exact comparisons decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.arrow import batched
from hostpulse.llm.components import FEW_IDS, if_few, merged_components
from hostpulse.llm.staging import drop, stage

#: Bits of the shortest parity sketch, bits for each shingle, and size of groups
#: that are searched by pivots instead of pair by pair.
BITS, BITS_EACH, BUSY = 512, 4, 12
#: Pivots that a group has in the first turn, and how many times as many in each later one.
FIRST_PIVOTS, MORE_PIVOTS = 4, 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a whole text. Letters A to Z
    count as lower case."""
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes.view(np.int64)
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def set_id(shingle_set: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingle_set.tobytes())).view(np.int64))


def parity(shingle_set: np.ndarray) -> bytes:
    """A sketch whose bits tell whether an odd number of shingles fall on them. Two
    sketches differ in as many bits at most as the sets in shingles. Its length is a
    power of two, and its halves combined are the sketch of half the length."""
    bits = max(BITS, 1 << (BITS_EACH * len(shingle_set)).bit_length())
    return np.packbits((np.bincount(shingle_set & (bits - 1), minlength=bits) & 1).astype(bool)).tobytes()


def folded(sketch: bytes, size: int = BITS // 8) -> np.ndarray:
    """The sketch of ``size`` bytes that a longer one holds."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.int64).reshape(-1, size // 8))


def short_sketch(sketch: bytes) -> np.ndarray:
    """The sketch with a bit or two for each shingle, but ``BITS`` at least, that a longer
    one holds."""
    return folded(sketch, max(BITS // 8, len(sketch) // 4))


class Comparison:
    """Exact overlaps of chosen pairs, read from the texts of one document per set.

    Sets that only documents without an id hold are looked for among all of those."""

    def __init__(self, documents: DataFrame, listed: DataFrame, sketches: DataFrame, words: int, percent: int) -> None:
        self._texts = documents.select(F.col("doc_id").cast("long"), "text")
        self._listed, self._sketches, self._words, self._percent = listed, sketches, words, percent

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` whose sketches don't rule out that they are similar."""
        percent = self._percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for n, m, one, other in zip(*(batch[c].to_pylist() for c in ("one_n", "other_n", "one_parity", "other_parity"))):
                    size = min(len(one), len(other))
                    apart = int(np.bitwise_count((folded(one, size) ^ folded(other, size)).view(np.uint64)).sum())  # of signed ones it counts the absolute value's
                    keep.append((100 + percent) * apart <= (100 - percent) * (n + m))
                yield batch.filter(pa.array(keep, pa.bool_())).select(["one", "other"])

        one, other = F.col("one_end"), F.col("other_end")
        both = self._with_ends(pairs, self._sketches.select("set_id", F.struct("n", "parity").alias("end")))
        both = both.select("one", "other", one["n"].alias("one_n"), one["parity"].alias("one_parity"), other["n"].alias("other_n"), other["parity"].alias("other_parity"))
        return stage(both.mapInArrow(compare, "one long, other long"), "plausible-pairs")

    @staticmethod
    def _with_ends(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The ``pairs`` with the ``end`` that ``sets`` has of both sides."""
        sides = pairs.select("one", "other", F.explode(F.array("one", "other")).alias("set_id"))
        found = sets.join(if_few(sides, pairs), "set_id")
        ends = (F.first(F.when(F.col("set_id") == F.col(side), F.col("end")), ignorenulls=True).alias(f"{side}_end") for side in ("one", "other"))
        return found.groupBy("one", "other").agg(*ends)

    def _sets(self, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The shingles of the ``wanted`` sets, and the staged table that they need."""
        words = self._words

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for ids, texts in batched(batches):
                sets = []
                for expected, text in zip(ids.to_pylist(), texts):
                    found = shingles(text, words)
                    own = set_id(found)
                    if expected in (None, own) and own not in seen:  # a repeated doc_id may have another text
                        seen.add(own)
                        sets.append((own, found))
                columns = [pa.array([i for i, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles"])

        chosen = stage(self._listed.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "compared-ids")
        n, with_id = chosen.agg(F.count("*"), F.count("doc_id")).first()
        few = F.broadcast(chosen) if n <= FEW_IDS else chosen
        kind = "set_id long, shingles array<long>"
        sets = self._texts.join(few, "doc_id").select("set_id", "text").mapInArrow(read, kind)
        if with_id < n:
            others = self._texts.where("doc_id is null").select(F.lit(None).cast("long").alias("set_id"), "text").mapInArrow(read, kind)
            others = others.join(chosen.where("doc_id is null").select("set_id"), "set_id", "left_semi")
            sets = sets.unionAll(others.dropDuplicates(["set_id"]))
        return sets, chosen

    def linked(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` (``one``, ``other``) that are similar enough."""
        pairs = self._plausible(pairs)
        wanted = pairs.select(F.explode(F.array("one", "other")).alias("set_id"))
        sets, chosen = self._sets(if_few(wanted, pairs))
        both = self._with_ends(pairs, sets.withColumnRenamed("shingles", "end"))
        overlap = F.size(F.array_intersect("one_end", "other_end"))
        enough = (100 + self._percent) * overlap >= self._percent * (F.size("one_end") + F.size("other_end"))
        found = stage(both.where(enough).select("one", "other"), "links")
        drop(chosen, pairs)
        return found


def _pairs_in_small_groups(members: DataFrame, percent: int, unseen: Callable[[Column], Column] | None) -> DataFrame:
    """All pairs of groups under ``BUSY`` members that can be similar."""
    group = Window.partitionBy("group")
    earlier = F.collect_list(F.struct("set_id", "n", "home")).over(group.orderBy("set_id").rowsBetween(2 - BUSY, -1))
    met = members.withColumn("earlier", earlier).withColumn("all", F.count("*").over(group)).where(F.col("all").between(2, BUSY - 1))
    n, m = F.col("n"), F.col("with.n")
    alike = (F.col("home") | F.col("with.home")) & (100 * F.least(n, m) >= percent * F.greatest(n, m))
    met = met.select("set_id", "n", "home", F.explode("earlier").alias("with")).where(alike)
    pairs = met.groupBy(F.col("with.set_id").alias("one"), F.col("set_id").alias("other"), m.alias("m"), n.alias("n")).agg(F.count("*").alias("shared"))
    if unseen:
        pairs = pairs.where((100 + percent) * (F.col("shared") + unseen(F.greatest("n", "m"))) >= percent * (F.col("n") + F.col("m")))
    return pairs.select("one", "other")


def _busiest_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each set with the first one of its groups that it meets most often."""
    first = F.min(F.struct("set_id", *(c for c in members.columns if c not in ("group", "set_id")))).over(Window.partitionBy("group"))
    met = members.withColumn("pivot", first).select("*", *(F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in members.columns if c != "group"))
    met = met.where(_comparable(percent)).groupBy(F.col("pivot_set_id").alias("one"), F.col("set_id").alias("other")).count()
    return met.groupBy("other").agg(F.max_by("one", F.struct("count", "one")).alias("one")).select("one", "other")


def links_within(
    members: DataFrame, sketches: DataFrame, percent: int, linked: Callable[[DataFrame], DataFrame], unseen: Callable[[Column], Column] | None = None
) -> DataFrame | None:
    """The ``node`` and ``root`` of all sets that similar ones of their groups lead to
    a smaller ``set_id`` from, or None without any.

    ``members`` has a row for each ``group`` and ``set_id`` in it, with the set's
    size ``n``. ``home`` is false where the set is only a copy; two copies needn't be
    compared. ``sketches`` has a ``short`` one of each set. ``linked`` keeps the pairs
    that are similar.

    Near copies meet in many groups with different pivots. So in a first turn, each
    set is compared with the pivot alone that it meets most often. Pairs of small groups
    follow, as far as that didn't connect them. Where groups stand for shingles,
    ``unseen`` tells how many more than those of common groups two sets can share, given
    the larger one's size. Most pairs that meet by chance meet too seldom to be similar.

    Some members of each larger group are its pivots. The others are compared with
    them unless sizes or sketches rule out that they are similar. After that a pivot
    has met its whole group and leaves it. Sets of small components are drawn first. So a
    large group of near copies is finished once the few that stand apart have been
    pivots, and never takes all of its pairs.

    Sketches are longer than all else that is known of a member, so they are added for
    each turn instead of being kept with every group."""
    columns = ["group", "set_id", "n", "home", "root", "size"]
    short = sketches.select("set_id", F.col("short").alias("parity"))
    busy = members.withColumn("all", F.count("*").over(Window.partitionBy("group"))).where(F.col("all") >= BUSY)
    open_members = stage(with_roots(busy, None).select(*columns), "open-members")
    few = stage(_pairs_in_small_groups(members, percent, unseen), "pairs")
    pairs = stage(_busiest_pairs(open_members.join(short, "set_id"), percent), "pairs")
    found = _merge_links(None, linked(pairs))
    rest = stage(_unconnected(few, found).join(pairs, ["one", "other"], "left_anti"), "pairs")
    found = _merge_links(found, linked(rest))
    members, tried, pivots, gone = open_members, few.unionAll(pairs), FIRST_PIVOTS, None
    while True:
        if found:
            members = with_roots(members.drop("root", "size"), found)
            gone = gone and with_roots(gone.drop("root", "size"), found)
        last, open_members = open_members, stage(_in_open_groups(members, gone).select(*columns, "rank"), "open-members")
        drop(last)
        if open_members.isEmpty():
            drop(open_members)
            return found
        drawn = open_members.where(F.col("rank") <= pivots)
        ends = drawn.join(short, "set_id").select(*(F.col(c).alias(f"pivot_{c}") for c in (*columns, "parity")))
        pairs = open_members.join(short, "set_id").join(ends, (F.col("group") == F.col("pivot_group")) & _comparable(percent))
        pairs = pairs.select(F.least("pivot_set_id", "set_id").alias("one"), F.greatest("pivot_set_id", "set_id").alias("other"), F.lit(False).alias("tried"))
        pairs = pairs.unionAll(tried.withColumn("tried", F.lit(True))).groupBy("one", "other").agg(F.bool_or("tried").alias("tried"))
        pairs = stage(pairs.where("not tried").select("one", "other"), "pairs")
        tried = tried.unionAll(pairs)
        members, gone = (rows.withColumn("drawn_size", F.col("size")).drop("rank") for rows in (open_members, drawn))
        pivots *= MORE_PIVOTS
        found = _merge_links(found, linked(pairs))


def _merge_links(found: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """The components ``found`` so far, merged where ``links`` connect them."""
    merged = found if links.isEmpty() else merged_components(found, links)
    drop(links)
    return merged


def _unconnected(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The ``pairs`` whose sides don't belong to one component yet."""
    if roots is None:
        return pairs
    for end in ("one", "other"):
        pairs = pairs.join(if_few(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), roots), end, "left")
    return pairs.where(F.coalesce("one_root", "one") != F.coalesce("other_root", "other")).select("one", "other")


def _in_open_groups(members: DataFrame, gone: DataFrame | None) -> DataFrame:
    """The ``members`` without the pivots in ``gone``, as far as their groups then hold
    more than one component; ``all`` counts those of the group, and ``rank`` tells in
    which order they are drawn as its next pivots."""
    group = Window.partitionBy("group")
    if gone:
        drawn = F.struct("drawn_size", "set_id")
        rows = members.withColumn("last", F.when(F.lit(False), drawn)).unionByName(gone.withColumn("last", drawn), allowMissingColumns=True)
        members = rows.withColumn("until", F.max("last").over(group)).where(F.col("last").isNull() & (drawn > F.col("until"))).drop("last", "until")
    order = F.row_number().over(group.orderBy("size", "set_id")) if "size" in members.columns else F.lit(None).cast("int")
    seen = members.withColumns({"rank": order, "all": F.count("*").over(group), "needed": F.max("home").over(group), "low": F.min("root").over(group), "high": F.max("root").over(group)})
    return seen.where("needed and low < high").drop("needed", "low", "high")


def _comparable(percent: int) -> Column:
    """Whether a member and a pivot aren't connected yet and can be similar."""
    n, other_n = F.col("n"), F.col("pivot_n")
    most = (100 - percent) * (n + other_n)  # shingles that only one of them may have, times 100 + percent
    one, other, least = F.col("parity"), F.col("pivot_parity"), BITS // 64
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    halved = lambda x: F.when(F.size(x) == shorter, x).otherwise(F.zip_with(F.slice(x, 1, shorter), F.slice(x, shorter + 1, shorter), lambda a, b: a.bitwiseXOR(b)))
    apart = F.zip_with(halved(one), halved(other), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    few = sum((F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(least)), F.lit(0))
    bits = F.when(longer == least, few).when(longer <= 2 * shorter, F.aggregate(apart, F.lit(0), lambda total, x: total + x)).otherwise(0)
    return (
        (F.col("root") != F.col("pivot_root")) & (F.struct("size", "set_id") > F.struct("pivot_size", "pivot_set_id")) & (F.col("home") | F.col("pivot_home"))
        & (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * bits <= most)
    )


def with_roots(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``rows`` with the ``root`` of each ``set_id``, and the ``size`` of that
    component."""
    if roots is None:
        return rows.withColumns({"root": F.col("set_id"), "size": F.lit(1).cast("long")})
    found = roots.withColumnRenamed("node", "set_id")
    sizes = found.groupBy("root").agg((F.count("*") + 1).alias("size"))
    found = found.join(if_few(sizes, roots), "root").unionAll(sizes.select("root", F.col("root").alias("set_id"), "size"))
    return rows.join(if_few(found, roots), "set_id", "left").withColumns({"root": F.coalesce("root", "set_id"), "size": F.coalesce("size", F.lit(1))})


def component_ids(listed: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of the documents in
    ``listed`` (which has ``set_id`` too). Copies share a set, so they belong
    together without any link. Documents without shingles stay alone."""
    rooted = stage(with_roots(listed, roots).drop("size"), "rooted")
    smallest = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size"))
    smallest = stage(smallest.where("size > 1").drop("size"), "smallest-ids")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def distinct_sketches(read: DataFrame, *more: str) -> DataFrame:
    """``set_id``, ``n``, ``parity``, ``short`` and the columns ``more`` of every set in
    ``read``."""
    sets = read.where("parity is not null").groupBy("set_id")
    return stage(sets.agg(F.first("n_shingles").cast("int").alias("n"), *(F.first(c).alias(c) for c in ("parity", "short", *more))), "sketches")
