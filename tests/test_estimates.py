"""Approximate queries stay within their stated bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.plans import estimates
from tradelake.plans.flow import Flow


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_distinct_customers_within_bounds(spark, folder):
    approx = estimates.approx_distinct_customers_daily(spark, folder)
    exact = (Flow(spark, folder).revenue()
             .groupBy("asset_symbol", F.to_date("data_hora").alias("trade_date"))
             .agg(F.countDistinct("cliente_id").alias("exact"), F.count(F.lit(1)).alias("rows")))
    joined = approx.join(exact, ["asset_symbol", "trade_date"])
    assert joined.count() == exact.count() == approx.count()
    errors = [abs(r.approx_customers - r.exact) / r.exact for r in joined.collect()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert joined.filter(F.col("revenue_rows") != F.col("rows")).count() == 0


def test_merged_sketches_within_bounds(spark, folder):
    merged = {r.asset_symbol: r.approx_customers for r in estimates.approx_distinct_customers_by_asset(spark, folder).collect()}
    exact = {r.asset_symbol: r.n for r in Flow(spark, folder).revenue().groupBy("asset_symbol")
             .agg(F.countDistinct("cliente_id").alias("n")).collect()}
    assert set(merged) == set(exact)
    assert all(abs(merged[k] - exact[k]) / exact[k] <= 0.05 for k in exact)


def test_quantiles_are_values_with_small_rank_error(spark, folder):
    q = {r.asset_symbol: r for r in estimates.approx_ticket_quantiles(spark, folder).collect()}
    revenue = Flow(spark, folder).revenue()
    for symbol, row in q.items():
        values = sorted(r.gross_value for r in revenue.filter(F.col("asset_symbol") == symbol).select("gross_value").collect())
        n = len(values)
        assert row.revenue_rows == n
        for prob, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in set(values)
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = prob * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_sample_is_reproducible_and_close(spark):
    folder = data_dir("sf0.1")
    first = {r.asset_symbol: (r.sampled_rows, r.estimated_fee_total) for r in estimates.sampled_fee_estimate(spark, folder).collect()}
    again = {r.asset_symbol: (r.sampled_rows, r.estimated_fee_total) for r in estimates.sampled_fee_estimate(spark, folder).collect()}
    assert first == again
    exact = {r.asset_symbol: (r.n, r.fee) for r in Flow(spark, folder).revenue().groupBy("asset_symbol")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("fee_revenue").alias("fee")).collect()}
    for symbol, (n, fee) in exact.items():
        if n >= 100_000:
            assert abs(first[symbol][1] - fee) / fee <= 0.05
