"""The fee ledger is the same however deliveries are batched, and sums to the latest versions' fees at any time."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.operators import latest, ledger
from tradelake.plans.flow import Flow
from tradelake.streaming import fee_ledger
from tradelake.streaming.flow import StreamingFlow

VERSIONS = ("source_feed string, transaction_id string, booked_at timestamp, data_hora timestamp, cliente_id string, "
            "asset_symbol string, fee double")


def day(n):
    return dt.datetime(2024, 3, n)


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*ledger.COLUMNS).collect()), key=repr)


def load(spark, booked, versions):
    """The ledger after loading a batch, as rows."""
    old = spark.createDataFrame(booked, ledger.SCHEMA)
    return booked + [tuple(r) for r in ledger.entries(versions, old).select(*old.columns).collect()]


def test_corrections_reverse_what_was_booked(spark):
    # Made up: a trade is repeated, moved to another customer, withdrawn, repeated and booked again.
    fees = [(1, "A", 5.0), (2, "A", 5.0), (3, "B", 5.0), (4, "B", 0.0), (5, "B", 0.0), (6, "B", 7.0)]
    versions = [("btc", "t", day(n), day(1), customer, "BTC", fee) for n, customer, fee in fees]
    expected = [(1, "booking", "A", 5.0), (3, "booking", "B", 5.0), (3, "reversal", "A", -5.0),
                (4, "reversal", "B", -5.0), (6, "booking", "B", 7.0)]
    for size in (1, 2, 6):
        booked = []
        for start in range(0, 6, size):
            batch = spark.createDataFrame(versions[start:start + size], VERSIONS)
            booked = load(spark, booked, batch)
            assert load(spark, booked, batch) == booked
        assert load(spark, booked, spark.createDataFrame(versions, VERSIONS)) == booked
        assert sorted((r[2].day, r[3], r[4], r[7]) for r in booked) == expected


def test_batches_and_sums_on_the_feeds(spark):
    flow = Flow(spark, data_dir("odd"))
    delivered = latest.delivery_rows(flow.feed("transaction_btc"), flow.feed("transaction_commodities"))
    versions = ledger.trade_versions(delivered, flow.quotes(), flow.customers())
    at_once = load(spark, [], versions)
    part = (F.col("booked_at") >= "2024-05-01").cast("int") + (F.col("booked_at") >= "2024-10-01").cast("int")
    in_parts = []
    for n in range(3):
        in_parts = load(spark, in_parts, versions.where(part == n))
    assert at_once and sorted(in_parts, key=repr) == sorted(at_once, key=repr)

    rows = [tuple(r) for r in versions.select("source_feed", "transaction_id", "booked_at", "fee").collect()]
    moments = sorted({r[2] for r in rows})
    for moment in moments[::len(moments) // 5]:
        current = {r[:2]: r[3] for r in sorted(rows, key=lambda r: r[2]) if r[2] <= moment}
        sums = defaultdict(float)
        for r in at_once:
            sums[r[:2]] += r[7] if r[2] <= moment else 0.0
        assert all(sums[k] == pytest.approx(fee, abs=1e-9) for k, fee in current.items())


def test_refresh_appends_once(spark, tmp_path):
    flow = StreamingFlow(spark, data_dir("odd"), root=str(tmp_path / "lake"))
    first = rows_of(fee_ledger.refresh(flow))
    files = sorted(p.name for p in (tmp_path / "lake/gold/fee_ledger").glob("*.parquet"))
    assert first and rows_of(fee_ledger.refresh(flow)) == first
    assert sorted(p.name for p in (tmp_path / "lake/gold/fee_ledger").glob("*.parquet")) == files
