"""The best split of a customer's days against trying every day, on random days made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tradelake.operators.activity_shifts import largest_shift

START = dt.date(2024, 1, 1)


def best_split(counts, last):
    """Every split is tried; ``counts`` maps day numbers to rows."""
    first = min(counts)
    span, after = last - first, {d - first: n for d, n in counts.items() if d > first}
    n = sum(after.values())
    if span < 2 or not n:
        return None
    fit = lambda rows, days: rows * math.log(rows / days) if rows else 0.0
    tried = []
    for d in range(1, span):
        n1 = sum(c for at, c in after.items() if at <= d)
        gain = round(fit(n1, d) + fit(n - n1, span - d) - fit(n, span), 6)
        tried.append((gain, -d, START + dt.timedelta(first + d + 1), n1 / d, (n - n1) / (span - d)))
    gain, _, *rest = max(tried)
    return (*rest, gain)


def test_equals_trying_every_day(spark):
    random.seed(4)
    customers = {f"c{i}": {random.randrange(60): random.randint(1, 9) for _ in range(random.randint(1, 12))}
                 for i in range(200)}
    customers |= {"once": {3: 5}, "last two days": {58: 1, 59: 2}, "steady": {d: 1 for d in range(60)}}
    rows = [(c, START + dt.timedelta(d), n) for c, days in customers.items() for d, n in days.items()]
    last = max(d for days in customers.values() for d in days)
    got = {r[0]: tuple(r)[1:] for r in largest_shift(
        spark.createDataFrame(rows, "cliente_id string, day date, trades long"),
        F.lit(START + dt.timedelta(last))).collect()}
    expected = {c: best_split(days, last) for c, days in customers.items()}
    assert set(got) == {c for c, best in expected.items() if best}
    for customer, values in got.items():
        assert values[0] == expected[customer][0]
        assert values[1:] == pytest.approx(expected[customer][1:], abs=2e-6)


def test_days_are_sorted_once(spark):
    days = spark.range(9).selectExpr("string(id % 2) cliente_id", "date_add(date'2024-01-01', int(id)) day", "id trades")
    found = largest_shift(days.repartition(2), F.lit(START + dt.timedelta(20)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
