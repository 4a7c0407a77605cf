"""Approximate and model-based estimates over the revenue fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import utc_date
from ..operators import approx
from .flow import Flow

# Share of revenue rows drawn by the sampled fee estimate, and its default seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def daily_customer_sketches(revenue: DataFrame) -> DataFrame:
    """Per asset and day: exact row count and a mergeable sketch of the distinct customers."""
    return (revenue.groupBy("asset_symbol", utc_date("data_hora").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("revenue_rows"),
                 approx.customer_sketch(F.col("cliente_id")).alias("customer_sketch")))


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trading customers per asset and day (HyperLogLog)."""
    sketches = daily_customer_sketches(Flow(spark, data_dir).revenue())
    return sketches.select("asset_symbol", "trade_date", "revenue_rows",
                           approx.sketch_estimate(F.col("customer_sketch")).alias("approx_customers"))


def approx_distinct_customers_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period estimate per asset, obtained by merging the daily sketches."""
    sketches = daily_customer_sketches(Flow(spark, data_dir).revenue())
    return (sketches.groupBy("asset_symbol")
            .agg(F.sum("revenue_rows").cast("long").alias("revenue_rows"),
                 approx.merged_estimate(F.col("customer_sketch")).alias("approx_customers")))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail trade values per asset (fan-out rows count)."""
    revenue = Flow(spark, data_dir).revenue()
    q = approx.quantiles(F.col("gross_value"), [0.5, 0.9, 0.99])
    return (revenue.groupBy("asset_symbol")
            .agg(F.count(F.lit(1)).alias("revenue_rows"), q.alias("q"))
            .select("asset_symbol", "revenue_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def sampled_fee_estimate(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """Total fee per asset estimated from a Bernoulli sample of revenue rows, scaled up."""
    revenue = Flow(spark, data_dir).revenue()
    counts = approx.bernoulli_sample_counts(revenue, ["asset_symbol", "fee_revenue"], fraction, seed)
    sampled = counts.filter(F.col("sampled") > 0)
    return (sampled.groupBy("asset_symbol")
            .agg(F.sum("sampled").cast("long").alias("sampled_rows"),
                 (F.sum(F.col("fee_revenue") * F.col("sampled")) / F.lit(fraction)).alias("estimated_fee_total")))
