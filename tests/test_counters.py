"""Samples from raw host readings, checked against a per-service sort in Python."""

import random

import pytest

from hostpulse.operators import counters

SCHEMA = (
    "service_id int, ts bigint, system_ticks bigint, total_ticks bigint, ram_total_bytes bigint, "
    "ram_free_bytes bigint, disk_total_bytes bigint, disk_free_bytes bigint"
)
GIB = 2**30


def brute_force(rows):
    def key(r):
        return (r[1],) + tuple((v is None, v if v is not None else 0) for v in r[2:])

    out = []
    for sid in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == sid), key=key)
        for a, b in zip(ordered, ordered[1:]):
            if None in (a[2], a[3], b[2], b[3]):
                cpu = -1.0
            elif b[3] == a[3]:
                continue
            else:
                cpu = (b[2] - a[2]) / (b[3] - a[3])
            out.append((sid, a[1], cpu, *[None if v is None else v / GIB for v in b[4:]]))
    return sorted(out, key=lambda r: tuple((v is None, v) for v in r))


def test_ticks_cases(spark):
    rows = [
        (5, 100, 10, 100, GIB, GIB, GIB, GIB),
        (5, 101, 35, 200, 2 * GIB, GIB, GIB, GIB),
        (5, 102, 35, 200, 3 * GIB, GIB, GIB, None),
        (5, 103, None, None, 4 * GIB, GIB, GIB, GIB),
    ]
    got = sorted(tuple(r) for r in counters.cpu_share(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(5, 100, 0.25), (5, 102, -1.0)]


def _random_readings(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        sid = rnd.choice([5, 5, 5, 6, 7])
        # Readings spread over several hours, with restarts, NULL ticks, ties
        # and copies.
        ts = 1772409600 + rnd.choice([rnd.randint(0, 4 * 3600), 3599, 3600, 7199])
        sys_t = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        tot_t = None if rnd.random() < 0.05 else rnd.choice([100, 200, 300, rnd.randint(0, 1000)])
        ram = rnd.choice([GIB, 2 * GIB, None])
        row = (sid, ts, sys_t, tot_t, 8 * GIB, ram, 100 * GIB, 40 * GIB)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_counters_to_samples_matches_brute_force(spark, seed):
    rows = _random_readings(seed)
    got = counters.counters_to_samples(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((tuple(r) for r in got), key=lambda r: tuple((v is None, v) for v in r))
    assert got == brute_force(rows)


def test_capacity(spark):
    rows = [(1, 1, None, None, GIB, None, 3 * GIB // 2, 0)]
    got = counters.capacity_gib(spark.createDataFrame(rows, SCHEMA)).first()
    assert tuple(got) == (1, 1, 1.0, None, 1.5, 0.0)


@pytest.mark.parametrize("seed", [14, 15])
def test_pairing_across_many_spans_and_blocks(spark, seed):
    from hostpulse.operators.counters import _intervals

    rows = _random_readings(seed, n=300)
    df = spark.createDataFrame(rows, SCHEMA)
    # Spans of one minute in blocks of three, so that readings cross many
    # span and block edges, some of them after gaps.
    small = _intervals(df, span_seconds=60, spans_per_block=3)
    default = _intervals(df)
    cols = ["service_id", "ts", "sys0", "tot0", "sys1", "tot1", "copies"]

    def rows_of(d):
        return sorted((tuple(r) for r in d.select(*cols).collect()), key=lambda r: [(v is None, v) for v in r])

    assert rows_of(small) == rows_of(default)
    got = sorted(
        (tuple(r) for r in counters._expand(counters._cpu(small)).select("service_id", "ts", "cpu").collect()),
        key=lambda r: [(v is None, v) for v in r],
    )
    want = sorted(((r[0], r[1], r[2]) for r in brute_force(rows)), key=lambda r: [(v is None, v) for v in r])
    assert got == want
