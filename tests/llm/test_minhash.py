"""The search for near copies against plain Python sets."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostpulse.llm import jobs, minhash
from hostpulse.llm.linking import shingles

WORDS = [f"word{i}" for i in range(300)]
SCHEMA = "doc_id long, text string, root string, kept string, component_id string"


def changed(words, places):
    return " ".join("other" if i in places else w for i, w in enumerate(words))


def made_up_texts():
    """Groups of near copies, texts around one passage, copies, and odd ones."""
    draw = np.random.default_rng(4)
    texts = [None, "", " \t", "a b", "A  b", "a b c", " ".join(WORDS), " ".join(WORDS).upper(), "é " * 90]
    for group in range(3):
        words = [f"g{group}w{i}" for i in range(120)]
        texts += [changed(words, set(draw.integers(0, 120, draw.integers(1, 7)))) for _ in range(25)]
    return texts + [" ".join([*WORDS[:60], *(f"own{i}x{k}" for k in range(draw.integers(5, 60)))]) for i in range(120)]


def plain_components(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_components_equal_brute_force(spark, scratch):
    texts = made_up_texts()
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[10], rows[3]], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.near_copies_job(spark, scratch).collect()
    want = plain_components(texts, 4, 80)
    assert len({root for _, root in want.values()}) < len(texts) - 30
    assert len(found) == len(rows) + 2
    for row in found:
        assert (row.n_shingles, row.component_id) == want[row.doc_id] and row.kept == (row.doc_id == row.component_id)


def test_empty_table_and_missing_ids(spark):
    assert minhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    long = " ".join(WORDS)
    found = minhash.near_copies(spark.createDataFrame([(None, long), (None, None), (4, changed(WORDS, {7})), (9, changed(WORDS, {290}))], "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found.where(F.col("n_shingles") > 0).collect() if r.doc_id) == [(4, 4, True), (9, 4, False)]


@pytest.mark.parametrize("changes", [2, 10, 30])
def test_equal_coordinates_estimate_similarity(changes):
    one, other = (shingles(t, 4) for t in (" ".join(WORDS), changed(WORDS, set(range(0, 10 * changes, 10)))))
    similarity = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
    assert np.mean(minhash.signature(one) == minhash.signature(other)) == pytest.approx(similarity, abs=0.12)
