"""Queries returning the silver and gold layers computed in batch from the landing tables.

These are the one-shot forms of the layer jobs: the same operators the streaming jobs run,
applied to whole tables.  ``segmentation_end_to_end`` and the streaming module run the
incremental, table-writing forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .flow import Flow


def silver_trades_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Flow(spark, data_dir).trades()


def silver_trades_unified_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade fact with the documented single symbol mapping applied to both feeds."""
    return Flow(spark, data_dir).trades(unified=True)


def silver_quotes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Flow(spark, data_dir).quotes()


def silver_customers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Flow(spark, data_dir).customers()


def silver_revenue_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Flow(spark, data_dir).revenue()


def gold_customer_ranking_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Flow(spark, data_dir).gold()
