"""Whitening and compression of embeddings against plain numpy."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from hostpulse.llm import jobs
from hostpulse.llm.code_compression import CoverTree
from hostpulse.llm.whitening import leading_components

ODD = [(900, None, 1, "x"), (901, [0.5, None] * 4, 1, "x"), (902, [float("nan")] * 8, None, "x"), (903, [float("inf")] * 8, 2, "x")]
SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def embeddings(n, seed=3):
    """Made-up vectors around a few centres, with copies and a null label."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(5, 8))[draw.integers(0, 5, n)] + 0.3 * draw.normal(size=(n, 8)) * np.arange(1, 9)
    rows[n // 2 :: 3] = rows[0]
    return [(i, row.astype(np.float32).tolist(), None if i % 7 == 0 else i % 3, "x") for i, row in enumerate(rows)]


@pytest.fixture
def stored(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
        return scratch

    return write


def test_solver_finds_the_largest_eigenpairs():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(120, 120)))[0]
    for values in (np.arange(120.0), 1 + np.arange(120) / 1e4, np.r_[np.zeros(110), [5.0] * 6, range(6, 10)]):
        matrix = (turn * values) @ turn.T
        passes = []
        found, vectors = leading_components(lambda x: passes.append(x) or matrix @ x, 120, 8)
        assert np.allclose(found, np.sort(values)[::-1][:8], rtol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(found)
        assert len(passes) < 120


def test_whitened_coordinates(spark, stored):
    rows = embeddings(500)
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ turn[:, ::-1] / np.sqrt(values[::-1])
    found = jobs.whitened_embeddings_job(spark, stored([*rows, *ODD])).collect()
    assert len(found) == 8 * len(rows)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-9)
        assert (r.n, r.deviation) == (len(x), deviation[r.vec_id]) and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_whitening_of_few_vectors(spark, stored):
    assert jobs.whitened_embeddings_job(spark, stored(ODD)).count() == 0
    assert jobs.whitened_embeddings_job(spark, stored(embeddings(1))).count() == 0
    found = jobs.whitened_embeddings_job(spark, stored([*embeddings(3), (None, [0.0] * 8, 0, "x")])).collect()
    assert Counter(r.vec_id for r in found) == {0: 2, 1: 2, 2: 2, None: 2}  # three different vectors lie in a plane


def plain_codes(rows, parts=4):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(int)
    points = np.stack(np.split(x, parts, axis=1))
    books = points[:, :256].copy()
    assign = lambda: np.array([((p[:, None] - b) ** 2).sum(2).argmin(1) for p, b in zip(points, books)])
    for _ in range(4):
        codes = assign()
        for part in range(parts):
            for entry in set(codes[part]):
                own = points[part][codes[part] == entry]
                books[part, entry] = own.sum(0) // len(own)
    codes = assign()
    errors = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(points, books, codes))
    return codes.T, errors, hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


@pytest.mark.parametrize("n", [40, 900])
def test_codes(spark, stored, n):
    rows = embeddings(n)
    codes, errors, digest = plain_codes(rows)
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    found = {r.vec_id: r for r in jobs.compressed_embeddings_job(spark, stored([*rows, *ODD])).collect()}
    assert found.keys() == {r[0] for r in rows}
    for row, code, error in zip(rows, codes, errors):
        assert tuple(found[row[0]])[1:] == ("".join(f"{c:02x}" for c in code), error, by_label[row[2]], digest)


def test_codes_without_vectors(spark, stored):
    assert jobs.compressed_embeddings_job(spark, stored(ODD)).count() == 0


def test_whole_balls_are_assigned_at_once():
    draw = np.random.default_rng(2)
    centres = 1000 * np.eye(6, dtype=int)
    points = centres[draw.integers(0, 6, 3000)] + draw.integers(-20, 20, (3000, 6))
    tree = CoverTree.of(points)
    ranges = [np.column_stack(r) for r in tree.assign(centres) if len(r[0])]
    assert sum(map(len, ranges)) < 20
    for large in (1, 2**40):  # beyond what doubles hold exactly
        tree = CoverTree.of(points * large)
        found = np.full(len(points), -1)
        for first, last, nearest in tree.assign(points[:50] * large):
            for a, b, c in zip(first, last, nearest):
                found[tree.order[a:b]] = c
        assert (found == ((points[:, None] - points[:50]) ** 2).sum(2).argmin(1)).all()
