"""Trade gaps computed per day and stitched across days equal a brute-force walk over each
customer's sorted distinct times (hand-built rows, made up for the test)."""

import datetime as dt
import random

import pytest

from tradelake.plans.customer_reports import trade_gaps


def brute(rows):
    out = {}
    by_customer = {}
    for cid, t in rows:
        by_customer.setdefault(cid, set()).add(t)
    for cid, ts in by_customer.items():
        ts = sorted(ts)
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(ts, ts[1:])]
        out[cid] = (len(ts), max(gaps) if gaps else None, sum(gaps) / len(gaps) if gaps else None,
                    gaps[-1] if gaps else None)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for cid in ("A", "B", "C"):
        for _ in range(rng.randint(1, 40)):
            rows.append((cid, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 9))))
    rows += [("A", rows[0][1]), ("D", base), ("E", base), ("E", base + dt.timedelta(days=2, hours=5))]
    df = spark.createDataFrame(rows, "cliente_id string, data_hora timestamp")
    got = {r.cliente_id: (r.distinct_times, r.max_gap_hours, r.mean_gap_hours, r.last_gap_hours)
           for r in trade_gaps(df).collect()}
    expected = brute(rows)
    assert set(got) == set(expected)
    for cid, want in expected.items():
        have = got[cid]
        assert have[0] == want[0]
        for a, b in zip(have[1:], want[1:]):
            assert (a is None and b is None) or a == pytest.approx(b)
