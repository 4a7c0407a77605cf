"""Laws that hold for every input, checked on the odd-rows copy (NULLs, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.plans import customer_reports, quality_reports, revenue_reports
from tradelake.plans.flow import Flow


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def flow(spark, odd):
    return Flow(spark, odd)


def test_signed_value_magnitude(flow):
    bad = flow.revenue().filter(F.abs(F.col("gross_value_sinal")) != F.col("gross_value"))
    assert bad.count() == 0


def test_gold_counts_add_up(flow):
    total = flow.gold(sort=False).agg(F.sum("total_transacoes")).first()[0]
    assert total == flow.revenue().count()


def test_quarantine_plus_silver_is_input(spark, odd, flow):
    trades_in = flow.feed("transaction_btc").count() + flow.feed("transaction_commodities").count()
    assert quality_reports.trade_quarantine(spark, odd).count() + flow.trades().count() == trades_in
    quotes_in = flow.feed("quotation_btc").count() + flow.feed("quotation_yfinance").count()
    assert quality_reports.quote_quarantine(spark, odd).count() + flow.quotes().count() == quotes_in
    customers_in = flow.feed("customer_feed").count()
    assert quality_reports.customer_quarantine(spark, odd).count() + flow.customers().count() == customers_in


def test_rejects_plus_revenue_is_all_combinations(spark, odd, flow):
    rejects = quality_reports.revenue_rule_rejects(spark, odd).count()
    assert rejects + flow.revenue().count() == flow.combinations().count()


def test_metrics_add_up_per_rule(spark, odd):
    for row in quality_reports.expectation_metrics(spark, odd).collect():
        assert row.passed >= 0 and row.failed >= 0
    totals = {r.table_name: r.n for r in quality_reports.expectation_metrics(spark, odd)
              .groupBy("table_name").agg(F.max(F.col("passed") + F.col("failed")).alias("n")).collect()}
    spread = {r.table_name: r.n for r in quality_reports.expectation_metrics(spark, odd)
              .groupBy("table_name").agg(F.min(F.col("passed") + F.col("failed")).alias("n")).collect()}
    assert totals == spread


def test_no_clear_tax_id_leaves_bronze(spark, odd):
    leaks = quality_reports.pii_leak_check(spark, odd)
    assert leaks.count() > 0
    assert leaks.filter((F.col("clear_matches") > 0) | (F.col("shaped_values") > 0)).count() == 0


def test_asset_shares_sum_to_one(spark, odd):
    sums = revenue_reports.customer_asset_mix(spark, odd).groupBy("cliente_id").agg(F.sum("fee_share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_net_flow_is_sales_minus_purchases(spark, odd):
    flows = revenue_reports.customer_net_flow(spark, odd)
    bad = flows.filter(F.abs(F.col("net_value") - (F.col("sell_value") - F.col("buy_value"))) > 1e-6)
    assert bad.count() == 0


def test_cohorts_start_fully_retained(spark, odd):
    first = customer_reports.cohort_retention(spark, odd).filter(F.col("months_since") == 0)
    assert first.filter(F.col("retention") != 1.0).count() == 0
