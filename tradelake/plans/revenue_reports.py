"""Reports over the priced-trade fact (fan-out rows count, as in the ranking).

Each is one aggregation over ``Flow.revenue()``; partial aggregation combines rows before
the shuffle, so a very large customer or asset never lands whole in one task.  Money is
accumulated in decimal (``money_sum``) so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import money_sum, utc_date, utc_month
from ..functions.money import SUM_SCALE
from ..operators import pricing
from ..sources.feeds import read_feed
from .flow import Flow

_DEC = f"decimal(38,{SUM_SCALE})"


def revenue_by_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traded value and fee revenue per asset."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy("asset_symbol", utc_date("data_hora").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("revenue_rows"),
                 F.countDistinct("transaction_id").alias("distinct_trades"),
                 money_sum(F.col("gross_value")).alias("gross_value_total"),
                 money_sum(F.col("gross_value_sinal")).alias("net_value_total"),
                 money_sum(F.col("fee_revenue")).alias("fee_total")))


def fees_by_channel_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue by sales channel and market, values exactly as given."""
    rev = Flow(spark, data_dir).revenue()
    by = (rev.groupBy("canal", "mercado")
          .agg(F.count(F.lit(1)).alias("revenue_rows"),
               F.countDistinct("cliente_id").alias("distinct_customers"),
               money_sum(F.col("gross_value")).alias("gross_value_total"),
               money_sum(F.col("fee_revenue")).alias("fee_total")))
    # The few result rows add up to the total.
    everything = F.sum(F.col("fee_total").cast("decimal(38,18)")).over(Window.partitionBy()).cast("double")
    return by.withColumn("fee_share", F.col("fee_total") / everything)


def fees_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue by the segment and country of the customer row that formed each revenue row."""
    rev = Flow(spark, data_dir).revenue(customer_extra=("segmento", "pais"))
    return (rev.groupBy("segmento", "pais")
            .agg(F.count(F.lit(1)).alias("revenue_rows"),
                 F.countDistinct("cliente_id").alias("distinct_customers"),
                 money_sum(F.col("gross_value")).alias("gross_value_total"),
                 money_sum(F.col("fee_revenue")).alias("fee_total"))
            .withColumn("avg_ticket", F.col("gross_value_total") / F.col("revenue_rows")))


def revenue_rollup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over every subset of {segment, country, asset}, subtotals and grand total included."""
    rev = Flow(spark, data_dir).revenue(customer_extra=("segmento", "pais"))
    cube = rev.cube("segmento", "pais", "asset_symbol").agg(
        F.count(F.lit(1)).alias("revenue_rows"),
        money_sum(F.col("gross_value")).alias("gross_value_total"),
        money_sum(F.col("fee_revenue")).alias("fee_total"),
        (F.grouping("segmento") + F.grouping("pais") + F.grouping("asset_symbol")).cast("int").alias("rolled_up"))
    return cube.select("segmento", "pais", "asset_symbol", "rolled_up", "revenue_rows",
                       "gross_value_total", "fee_total")


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue by customer country and state, flagging pairs missing from the state list."""
    rev = Flow(spark, data_dir).revenue(customer_extra=("pais", "estado"))
    by = (rev.groupBy("pais", "estado")
          .agg(F.count(F.lit(1)).alias("revenue_rows"),
               F.countDistinct("cliente_id").alias("distinct_customers"),
               money_sum(F.col("fee_revenue")).alias("fee_total")))
    pairs = read_feed(spark, data_dir, "state_codes").select(
        "pais", "estado", F.lit(True).alias("valid_pair")).dropDuplicates(["pais", "estado"])
    return (by.join(pairs, ["pais", "estado"], "left")
            .select("pais", "estado", "revenue_rows", "distinct_customers", "fee_total",
                    F.coalesce("valid_pair", F.lit(False)).alias("valid_pair")))


def currency_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the trade's stated currency; prices are USD and nothing converts."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy("moeda")
            .agg(F.count(F.lit(1)).alias("revenue_rows"),
                 F.countDistinct("transaction_id").alias("distinct_trades"),
                 money_sum(F.col("gross_value")).alias("gross_value_total"),
                 money_sum(F.col("fee_revenue")).alias("fee_total"))
            .withColumn("is_usd", F.coalesce(F.col("moeda") == F.lit("USD"), F.lit(False))))


def customer_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, value sold minus value bought (the signed value the ranking ignores)."""
    rev = Flow(spark, data_dir).revenue()
    side = F.col("tipo_operacao")
    return (rev.groupBy("cliente_id")
            .agg(money_sum(F.when(side == "VENDA", F.col("gross_value")).otherwise(F.lit(0.0))).alias("sell_value"),
                 money_sum(F.when(side == "COMPRA", F.col("gross_value")).otherwise(F.lit(0.0))).alias("buy_value"),
                 money_sum(F.col("gross_value_sinal")).alias("net_value"),
                 F.count(F.lit(1)).alias("revenue_rows")))


def vwap_by_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price at which trades were priced, per asset and day."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy("asset_symbol", utc_date("data_hora").alias("trade_date"))
            .agg(money_sum(F.col("quantidade")).alias("quantity_total"),
                 money_sum(F.col("gross_value")).alias("value_total"),
                 F.min("preco_cotacao").alias("min_price"),
                 F.max("preco_cotacao").alias("max_price"))
            .select("asset_symbol", "trade_date", "quantity_total", "value_total",
                    (F.col("value_total") / F.col("quantity_total")).alias("vwap"),
                    "min_price", "max_price"))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with priced trades per calendar month, with their fee revenue."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy(utc_month("data_hora").alias("month"))
            .agg(F.countDistinct("cliente_id").alias("active_customers"),
                 F.count(F.lit(1)).alias("revenue_rows"),
                 money_sum(F.col("fee_revenue")).alias("fee_total"))
            .withColumn("fee_per_customer", F.col("fee_total") / F.col("active_customers")))


def customer_monthly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue and activity per customer per month (months without rows are absent)."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy("cliente_id", utc_month("data_hora").alias("month"))
            .agg(F.count(F.lit(1)).alias("revenue_rows"),
                 F.countDistinct("transaction_id").alias("distinct_trades"),
                 money_sum(F.col("gross_value")).alias("gross_value_total"),
                 money_sum(F.col("fee_revenue")).alias("fee_total")))


def daily_fee_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue per day and its running total.  The running window sees one row per day."""
    rev = Flow(spark, data_dir).revenue()
    daily = (rev.groupBy(utc_date("data_hora").alias("trade_date"))
             .agg(F.sum(F.col("fee_revenue").cast(_DEC)).alias("fee_dec"),
                  F.count(F.lit(1)).alias("rows_day")))
    running = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("trade_date", F.col("fee_dec").cast("double").alias("fee_day"), "rows_day",
                        F.sum("fee_dec").over(running).cast("double").alias("fee_cumulative"))


def rolling_30d_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and trading day, fees over the trailing 30 calendar days.

    Rows are first reduced to one per (customer, day); the range window then spans at most
    30 of those per output row, whatever the size of the customer.
    """
    rev = Flow(spark, data_dir).revenue()
    daily = (rev.groupBy("cliente_id", utc_date("data_hora").alias("trade_date"))
             .agg(F.sum(F.col("fee_revenue").cast(_DEC)).alias("fee_dec"),
                  F.count(F.lit(1)).alias("rows_day")))
    day_number = F.datediff(F.col("trade_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("cliente_id").orderBy(day_number).rangeBetween(-29, 0)
    return daily.select("cliente_id", "trade_date",
                        F.col("fee_dec").cast("double").alias("fee_day"),
                        F.sum("fee_dec").over(trailing).cast("double").alias("fee_30d"),
                        F.sum("rows_day").over(trailing).cast("long").alias("rows_30d"))


def customer_asset_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, how fee revenue splits across the assets (shares sum to 1)."""
    rev = Flow(spark, data_dir).revenue()
    per = (rev.groupBy("cliente_id", "asset_symbol")
           .agg(F.count(F.lit(1)).alias("revenue_rows"),
                F.sum(F.col("fee_revenue").cast(_DEC)).alias("fee_dec")))
    customer = Window.partitionBy("cliente_id")
    return per.select("cliente_id", "asset_symbol", "revenue_rows",
                      F.col("fee_dec").cast("double").alias("fee_total"),
                      (F.col("fee_dec").cast("double") / F.sum("fee_dec").over(customer).cast("double"))
                      .alias("fee_share"))


def cross_asset_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which assets each customer trades (at most four distinct values per customer)."""
    rev = Flow(spark, data_dir).revenue()
    return (rev.groupBy("cliente_id")
            .agg(F.array_sort(F.collect_set("asset_symbol")).alias("assets"),
                 F.count(F.lit(1)).alias("revenue_rows"))
            .select("cliente_id", "assets", F.size("assets").cast("int").alias("distinct_assets"),
                    "revenue_rows"))


def fanout_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much repeated quotes, trades and customer rows inflate revenue rows over trades."""
    rev = Flow(spark, data_dir).revenue()
    per_trade = (rev.groupBy("cliente_id", "transaction_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.col("fee_revenue").cast(_DEC)).alias("fee_dec"),
                      F.min(F.struct("timestamp_cotacao", "fee_revenue")).alias("first_quote")))
    return (per_trade.groupBy("cliente_id")
            .agg(F.sum("rows").cast("long").alias("revenue_rows"),
                 F.count(F.lit(1)).alias("distinct_trades"),
                 F.sum("fee_dec").cast("double").alias("fee_total"),
                 F.sum(F.col("first_quote.fee_revenue").cast(_DEC)).cast("double").alias("fee_first_quote"))
            .select("cliente_id", "revenue_rows", "distinct_trades",
                    (F.col("revenue_rows") / F.col("distinct_trades")).alias("inflation"),
                    "fee_total", "fee_first_quote"))


def late_trade_revenue_impact(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per asset and month, the revenue rows and fees that come from trades imported more than
    ``late_after_days`` days after they happened: what a refresh adds to months already reported."""
    flow = Flow(spark, data_dir)
    late = F.col("importado_em") > F.col("data_hora") + F.make_dt_interval(F.lit(late_after_days))
    revenue = pricing.silver_revenue(flow.trades().withColumn("late", F.coalesce(late, F.lit(False))),
                                     flow.quotes(), flow.customers(), flow.fee_rate, trade_extra=("late",))
    late_fee = F.when(F.col("late"), F.col("fee_revenue")).otherwise(F.lit(0.0))
    return (revenue.groupBy("asset_symbol", utc_month("data_hora").alias("month"))
            .agg(F.count(F.lit(1)).alias("revenue_rows"), F.count_if("late").alias("late_rows"),
                 money_sum(F.col("fee_revenue")).alias("fee_total"), money_sum(late_fee).alias("late_fee_total"))
            .withColumn("late_fee_share", F.col("late_fee_total") / F.col("fee_total")))
