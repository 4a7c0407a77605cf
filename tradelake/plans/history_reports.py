"""Month-by-month indicators, forecasts and gains over the priced trades of the feeds and the settled
trades of broker-served accounts.

Each report first reduces the trades to one row per customer and month, or asset and month. All
series are then built from those few rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import fee_revenue, gross_value, money_sum, parse_timestamp, utc_month
from ..functions.symbols import btc_feed_symbol, commodity_symbol
from ..operators import activity_shifts, asof, fifo, latest, quality
from ..sources.lakehouse import reliable_checkpoint
from .flow import Flow

FEEDS, HISTORY = "feeds", "history"
# Trading frequency is counted over the last days of each month.
FREQUENCY_DAYS = 30
# A seasonal forecast never moves a month by more than this factor.
SEASONAL_LIMIT = 2.0
_MONEY = "decimal(38,18)"


def settled_trades(flow: Flow) -> DataFrame:
    """The settled trades of broker-served accounts that have a quantity and a price."""
    return flow.feed("trade_history").where("quantidade > 0 and preco > 0")


def earning_rows(flow: Flow) -> DataFrame:
    """Every row that brings a fee: ``source``, customer, asset, time, value and fee."""
    columns = ["cliente_id", "asset_symbol", "data_hora", "gross_value", "fee_revenue"]
    value = gross_value(F.col("quantidade"), F.col("preco"))
    settled = settled_trades(flow).withColumn("gross_value", value).withColumn(
        "fee_revenue", fee_revenue(value, flow.fee_rate))
    return flow.revenue().select(F.lit(FEEDS).alias("source"), *columns).unionByName(
        settled.select(F.lit(HISTORY).alias("source"), *columns))


def _months(first: Column | str, last: Column | str) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def target_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, lifetime value, fee growth, trading frequency and average ticket of every month.

    The window of the trading frequency can begin in the month before (February is shorter than it),
    so each customer's month also counts the trades that fall in the next month's window.
    """
    month, day = utc_month("data_hora"), F.to_date("data_hora")

    def in_window(months_later: int) -> Column:
        return F.count_if(day >= F.date_sub(F.add_months(month, months_later + 1), FREQUENCY_DAYS))

    active = reliable_checkpoint(
        earning_rows(Flow(spark, data_dir)).groupBy("source", "cliente_id", month.alias("month")).agg(
            F.count(F.lit(1)).alias("trades"), F.sum(F.col("gross_value").cast(_MONEY)).alias("value"),
            F.sum(F.col("fee_revenue").cast(_MONEY)).alias("fees"),
            in_window(0).alias("recent"), in_window(1).alias("recent_next")))

    own = Window.partitionBy("source", "cliente_id").orderBy("month")
    totals = (active.withColumn("is_new", F.lag("month").over(own).isNull())
              .withColumn("stays", F.lead("month").over(own) == F.add_months("month", 1))
              .groupBy("source", "month").agg(
                  F.count(F.lit(1)).alias("customers"), F.count_if("is_new").alias("new_customers"),
                  F.count_if("stays").alias("staying"), F.sum("trades").alias("trades"),
                  F.sum("value").alias("value"), F.sum("fees").alias("fees")))
    frequency = (active.select("source", "cliente_id", F.explode(F.array(
                     F.struct("month", F.col("recent").alias("n")),
                     F.struct(F.add_months("month", 1).alias("month"), F.col("recent_next").alias("n")))).alias("w"))
                 .where("w.n > 0").groupBy("source", F.col("w.month").alias("month"))
                 .agg((F.sum("w.n") / F.countDistinct("cliente_id")).alias("avg_trades_30d")))
    calendar = totals.groupBy("source").agg(F.min("month").alias("a"), F.max("month").alias("z")).select(
        "source", _months("a", "z").alias("month"))

    by_month = Window.partitionBy("source").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("active_customers").over(by_month)
    fees_before = F.lag("fee_total").over(by_month)
    return (calendar.join(totals, ["source", "month"], "left").join(frequency, ["source", "month"], "left")
            .withColumn("active_customers", F.coalesce("customers", F.lit(0)))
            .withColumn("fee_total", F.coalesce(F.col("fees").cast("double"), F.lit(0.0)))
            .select("source", "month", "active_customers",
                    F.try_divide(100.0 * (before - F.coalesce(F.lag("staying").over(by_month), F.lit(0))),
                                 before).alias("churn_pct"),
                    F.try_divide(F.sum("fees").over(so_far).cast("double"),
                                 F.sum("new_customers").over(so_far)).alias("avg_ltv"),
                    "fee_total",
                    F.try_divide(100.0 * (F.col("fee_total") - fees_before), fees_before).alias("fee_growth_pct"),
                    "avg_trades_30d",
                    (F.col("value").cast("double") / F.col("trades")).alias("avg_ticket")))


def forecast(series: DataFrame) -> DataFrame:
    """``series`` (source, asset_symbol, month, fee; no month missing) with the month after the last,
    and for each month but the first a forecast from the months before it.

    Three simple forecasts run side by side: the month before, the mean of the last three months, and
    the month before moved as it moved a year ago. Each month takes the one that has erred least so far.
    """
    key = ["source", "asset_symbol"]
    ahead = series.groupBy(*key).agg(F.add_months(F.max("month"), 1).alias("month")).withColumn(
        "fee", F.lit(None).cast("double"))
    months = Window.partitionBy(*key).orderBy("month")
    before = months.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.lag("fee", 1).over(months)
    moved = F.try_divide(F.lag("fee", 12).over(months), F.lag("fee", 13).over(months))
    ways = {"by_month": previous, "by_quarter": F.avg("fee").over(months.rowsBetween(-3, -1)),
            "by_year": previous * F.greatest(
                F.lit(1 / SEASONAL_LIMIT), F.least(F.lit(SEASONAL_LIMIT), F.coalesce(moved, F.lit(1.0))))}
    tried = series.select(*key, "month", "fee").unionByName(ahead).withColumns(ways)
    for way in ways:
        tried = tried.withColumn(f"{way}_error", F.coalesce(
            F.sum(F.abs(F.col(way) - F.col("fee"))).over(before), F.lit(0.0)))
    least = F.least(*[F.col(f"{way}_error") for way in ways])
    best = F.coalesce(*[F.when(F.col(f"{way}_error") == least, F.col(way)) for way in ways])
    return tried.where(F.col("by_month").isNotNull()).select(
        *key, "month", F.col("by_month").alias("previous_fee"), F.col("fee").alias("actual_fee"),
        best.alias("forecast_fee"))


def fee_forecast_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's fee revenue per asset, with the forecasts of past months beside what came true."""
    key = ["source", "asset_symbol"]
    fees = earning_rows(Flow(spark, data_dir)).groupBy(*key, utc_month("data_hora").alias("month")).agg(
        money_sum(F.col("fee_revenue")).alias("fee"))
    # One row per asset and month: small enough to keep, and read three times.
    fees = reliable_checkpoint(fees)
    last = fees.groupBy("source").agg(F.max("month").alias("last"))
    calendar = fees.groupBy(*key).agg(F.min("month").alias("first")).join(last, "source").select(
        *key, _months("first", "last").alias("month"))
    return forecast(calendar.join(fees, [*key, "month"], "left").fillna(0.0, ["fee"]))


def customer_fifo_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gains and open holdings of each customer and asset, oldest purchases sold first.

    Feed trades count once, in their latest delivery, at the latest quote of the day before them.
    """
    flow = Flow(spark, data_dir)
    delivered = latest.current_rows(latest.merge(None, latest.delivery_rows(
        flow.feed("transaction_btc"), flow.feed("transaction_commodities"))))
    time = parse_timestamp("data_hora")
    current = quality.trade_rules().keep(delivered.select(
        "transaction_id", "cliente_id", "tipo_operacao", "quantidade", time.alias("data_hora"),
        F.date_trunc("hour", time).alias("data_hora_aproximada"),
        F.when(F.col("source_feed") == "transaction_btc", btc_feed_symbol(F.col("asset_code")))
        .otherwise(commodity_symbol(F.col("asset_code"))).alias("asset_symbol")))
    priced = asof.latest_quote_within(current.where("cliente_id is not null"), flow.quotes())
    columns = ["cliente_id", "asset_symbol", "data_hora", "tipo_operacao", "quantidade"]
    trades = priced.select(*columns, F.col("transaction_id").alias("trade_id"),
                           F.col("preco_cotacao").alias("preco")).unionByName(
        settled_trades(flow).select(*columns, F.col("trade_id").cast("string").alias("trade_id"), "preco"))
    # Kept on disk in their partitions, so that the trades are brought together and sorted once for both readings.
    rows = fifo.running_values(trades).persist(StorageLevel.DISK_ONLY)
    found = reliable_checkpoint(fifo.gains_from(rows))
    rows.unpersist()
    return found


def customer_activity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each customer's trading level changed most, with the rates before and after it."""
    # One row per customer and day: small beside the trades, and read twice.
    days = reliable_checkpoint(earning_rows(Flow(spark, data_dir)).groupBy(
        "cliente_id", F.to_date("data_hora").alias("day")).agg(F.count(F.lit(1)).alias("trades")))
    return activity_shifts.largest_shift(days, days.agg(F.max("day")).scalar())
