"""Services that move together, against the correlation of every pair."""

import numpy as np
import pytest
from hostpulse.plans import reports


def every_pair(view):
    """Hours in common and correlation of all pairs that move together."""
    series = {}
    for row in view.collect():
        sums = series.setdefault(row.service_id, {}).setdefault(row.bucket_ts // 3600, [0.0, 0.0])
        sums[0] += row.sum_ram_free
        sums[1] += row.sum_ram_total
    use = {s: {h: 1 - free / total for h, (free, total) in hours.items() if total} for s, hours in series.items()}
    found = {}
    for a in use:
        for b in use:
            common = sorted(use[a].keys() & use[b].keys())
            if a < b and len(common) >= 24:
                one, other = (np.array([use[s][h] for h in common]) for s in (a, b))
                if min(np.ptp(one), np.ptp(other)) > 1e-12 and (r := np.corrcoef(one, other)[0, 1]) >= 0.9:
                    found[a, b] = (len(common), r)
    return found


def compare(found, want):
    rows = {(r.service_a, r.service_b): (r.hours, r.correlation) for r in found.collect()}
    assert len(rows) >= 0.9 * len(want)
    for pair, (hours, correlation) in rows.items():
        assert want[pair] == (hours, pytest.approx(correlation))


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1", "odd"])
def test_stored_view(spark, data_root, data_set):
    tables = f"{data_root}/{data_set}"
    want = every_pair(reports.minute_view(spark, tables))
    assert want
    compare(reports.services_moving_together_job(spark, tables), want)
