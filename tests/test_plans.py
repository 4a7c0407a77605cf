"""Plan checks: built-in expressions only, no Cartesian products, filters reach the scans."""

import pytest

from tests.support import data_dir
from tradelake.plans.catalog import QUERIES
from tradelake.session import SKEW_THRESHOLD, ensure_utc

BATCH = ["gold_customer_ranking_batch", "revenue_by_symbol_day", "customer_rfm_scores", "asof_price_join",
         "expectation_metrics", "customer_trade_gaps", "quote_forward_fill", "fees_by_segment_country"]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cartesian(spark, name):
    plan = physical(QUERIES[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_trade_rules_pushed_into_scan(spark):
    # Scan metadata is abbreviated in plan strings unless the limit is raised.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical(QUERIES["silver_trades_batch"](spark, data_dir("sf0.001")))
    assert "GreaterThan(quantidade,0.0)" in plan
    assert "In(tipo_operacao, [COMPRA,VENDA])" in plan


def test_skewed_partitions_are_split_early_unless_told_otherwise(spark):
    other = spark.newSession()
    assert ensure_utc(other).conf.get(SKEW_THRESHOLD) == "64m"
    other.conf.set(SKEW_THRESHOLD, "8m")
    assert ensure_utc(other).conf.get(SKEW_THRESHOLD) == "8m"
