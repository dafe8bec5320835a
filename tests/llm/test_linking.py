"""What sketches may say about the distance of sets."""

import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hostpulse.llm import jaccard_join, staging
from hostpulse.llm.components import merged_components
from hostpulse.llm.linking import _in_open_groups, folded, links_within, parity, short_sketch


def test_sketches_never_exceed_the_true_difference():
    draw = np.random.default_rng(6)
    for n in (1, 40, 150, 700, 3000):
        one = np.unique(draw.integers(-(2**63), 2**63 - 1, n))
        for changed in (0, 1, n // 10, n // 2):
            other = np.unique(np.r_[one[changed:], draw.integers(-(2**63), 2**63 - 1, 2 * changed)])
            apart = len(np.setxor1d(one, other))
            sketches = parity(one), parity(other)
            for size in (64, min(map(len, sketches))):
                bits = sum(((int(a) ^ int(b)) & (2**64 - 1)).bit_count() for a, b in zip(*(folded(x, size) for x in sketches)))
                assert bits <= apart and (bits >= 0.7 * apart or size == 64 or changed > n // 10)


def test_components_merged_in_turns_equal_those_found_at_once(spark):
    draw = np.random.default_rng(2)
    turns = [[(int(a), int(b)) for a, b in draw.integers(0, 150, (n, 2))] for n in (30, 1, 25, 40)]
    roots, links = None, []
    for turn in turns:
        links += turn
        roots = merged_components(roots, spark.createDataFrame(turn, "one long, other long"))
        want = {i: i for i in range(150)}
        while any(want[a] != want[b] for a, b in links):
            for a, b in links:
                want[a] = want[b] = min(want[a], want[b])
        assert sorted(map(tuple, roots.collect())) == sorted((i, root) for i, root in want.items() if i != root)


def test_frequent_shingles_are_counted_in_little_memory():
    draw = np.random.default_rng(8)
    shared = draw.integers(-(2**63), 2**63 - 1, 50)
    sets = [np.unique(np.r_[draw.choice(shared, 12), draw.integers(-(2**63), 2**63 - 1, 600)]) for _ in range(2000)]
    found, uses = np.unique(np.concatenate(sets), return_counts=True)
    tracemalloc.start()
    try:
        often, counts = jaccard_join.frequent_shingles(sets, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert often.tolist() == found[uses >= 4].tolist() and counts.tolist() == uses[uses >= 4].tolist()
    assert len(often) == 50 and peak < sum(s.nbytes for s in sets) / 2
    assert [len(column) for column in jaccard_join.frequent_shingles([], 4)] == [0, 0]


def test_reading_holds_the_shingles_of_few_texts_at_a_time():
    texts = [" ".join(f"{i}x{k}" for k in range(120)) for i in range(12000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    tracemalloc.start()
    try:
        sizes = [n for part in jaccard_join.read_sets(iter([batch]), 5, 0.001) for n in part["n_shingles"].to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [116] * len(texts) and peak < 8 * sum(sizes)


def test_groups_close_with_the_pivots_that_stood_apart(spark):
    kind = "group long, set_id long, home boolean, root long, drawn_size long"
    apart = [(1, 5, True, 5, 1), (2, 5, True, 5, 1), (3, 5, True, 5, 1)]
    others = [(1, 7, True, 6, 3), (1, 8, True, 6, 3), (2, 7, True, 6, 3), (2, 9, True, 9, 3), (3, 7, False, 6, 3), (3, 9, False, 9, 3)]
    left = _in_open_groups(spark.createDataFrame([*apart, *others], kind), spark.createDataFrame(apart, kind))
    assert sorted((r.group, r.set_id, r["all"]) for r in left.collect()) == [(2, 7, 2), (2, 9, 2)]


def test_texts_that_share_little_are_never_looked_up(spark):
    """Made-up sets: long ones that share a group of their own size with many others,
    short ones that meet in one small group, and two similar ones that meet in many."""
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(-(2**63), 2**63 - 1, 1100 + 20 * (i % 5))) for i in range(30)]
    sets += [np.unique(draw.integers(-(2**63), 2**63 - 1, 100)) for _ in range(4)]
    sets.append(np.unique(np.r_[sets[30][3:], 1, 2, 3]))
    members = [(1, i, len(sets[i]), True) for i in range(30)] + [(2, i, 100, True) for i in range(30, 34)] + [(g, i, 100, True) for g in range(3, 29) for i in (30, 34)]
    members = spark.createDataFrame(members, "group long, set_id long, n int, home boolean")
    sketches = spark.createDataFrame([(i, short_sketch(parity(s)).tolist()) for i, s in enumerate(sets)], "set_id long, short array<long>")
    asked = []

    def linked(pairs):
        asked.extend(map(tuple, pairs.collect()))
        return pairs.select("one", "other")

    roots = links_within(members, sketches, 75, linked, lambda n: F.ceil(75 * n / 100) - 1)
    assert asked == [(30, 34)] and [tuple(r) for r in roots.collect()] == [(34, 30)]


def test_copies_that_are_connected_are_not_compared_again(spark):
    """Made-up sets: 40 near copies that all meet in one large group, and in small
    groups of five with each other."""
    draw = np.random.default_rng(4)
    shared = draw.integers(-(2**63), 2**63 - 1, 200)
    sets = [np.unique(np.r_[shared, draw.integers(-(2**63), 2**63 - 1, 4)]) for _ in range(40)]
    members = [(0, i, 204, True) for i in range(40)] + [(1 + i // 5 + 8 * g, i, 204, True) for i in range(40) for g in range(3)]
    members = spark.createDataFrame(members, "group long, set_id long, n int, home boolean")
    sketches = spark.createDataFrame([(i, short_sketch(parity(s)).tolist()) for i, s in enumerate(sets)], "set_id long, short array<long>")
    asked = []

    def linked(pairs):
        asked.extend(map(tuple, pairs.collect()))
        return pairs.select("one", "other")

    roots = links_within(members, sketches, 75, linked)
    assert sorted(asked) == [(0, i) for i in range(1, 40)]
    assert sorted(map(tuple, roots.collect())) == [(i, 0) for i in range(1, 40)]


def test_staging_leaves_no_shuffled_rows_on_the_disks(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    table = staging.stage(spark.range(20000).groupBy((F.col("id") % 5000).alias("key")).count(), "counts")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 5000
