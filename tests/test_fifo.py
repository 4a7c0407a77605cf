"""First-in, first-out gains against a plain queue of purchases, on random trades made up for the test."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from tradelake.operators import fifo

SCHEMA = ("cliente_id string, asset_symbol string, data_hora timestamp, trade_id string, tipo_operacao string, "
          "quantidade double, preco double")


def by_queue(trades):
    """Matched, gain, uncovered, open and cost per customer and asset, one trade after the other."""
    out = {}
    groups = defaultdict(list)
    for row in trades:
        groups[row[:2]].append(row)
    for key, rows in groups.items():
        stock, matched, gain, uncovered = deque(), 0.0, 0.0, 0.0
        for *_, side, quantity, price in sorted(rows, key=lambda r: (r[2], r[3])):
            if side == "COMPRA":
                stock.append([quantity, price])
                continue
            while quantity > 1e-12 and stock:
                used = min(quantity, stock[0][0])
                matched, gain = matched + used, gain + used * (price - stock[0][1])
                quantity -= used
                stock[0][0] -= used
                if stock[0][0] <= 1e-12:
                    stock.popleft()
            uncovered += max(quantity, 0.0)
        out[key] = (matched, gain, uncovered, sum(q for q, _ in stock), sum(q * p for q, p in stock))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_queue(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    trades = [(rng.choice("ABCD"), rng.choice(["BTC", "OIL"]), start + dt.timedelta(hours=rng.randrange(200)),
               f"t{n}", rng.choice(["COMPRA", "VENDA"]), rng.randrange(1, 400) / 8, rng.randrange(10, 99) / 4)
              for n in range(500)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in fifo.gains(spark.createDataFrame(trades, SCHEMA)).collect()}
    expected = by_queue(trades)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def test_a_later_purchase_never_covers_a_sale(spark):
    day = dt.datetime(2024, 5, 1, 12)
    trades = [("A", "OIL", day, "1", "VENDA", 5.0, 10.0), ("A", "OIL", day, "2", "COMPRA", 5.0, 8.0)]
    assert tuple(fifo.gains(spark.createDataFrame(trades, SCHEMA)).first()) == ("A", "OIL", 0.0, 0.0, 5.0, 5.0, 40.0)


def test_no_trades(spark):
    assert fifo.gains(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_trades_meet_their_months_where_they_are(spark):
    trades = [("A", "OIL", dt.datetime(2024, month, 1), str(month), "COMPRA", 1.0, 2.0) for month in range(1, 13)]
    rows = fifo.running_values(spark.createDataFrame(trades, SCHEMA)).persist()
    assert rows.count() == 12
    # Only the months are moved to the trades, not the trades again.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fifo.gains_from(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows.unpersist()
    join = plan[plan.index("SortMergeJoin"):plan.index("InMemoryTableScan")]
    assert "Exchange" not in join, plan
