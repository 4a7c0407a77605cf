"""First-in, first-out matching of each customer's sales with its earlier purchases.

Nothing pairs a sale with its purchases. Sales use purchases up in the order they were made, so
it is enough to know how much a sale found in stock and how much of the purchases was used up in
the end. With the running balance (bought minus sold), the quantity sold beyond the stock up to a
moment is the deepest the balance has been below zero, and all other sales were covered.

Running values are computed per customer, asset and month, then over the months. The second pass has at
most one row per month of the calendar, so an account with a tenth of all trades is spread over its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions import money_sum, utc_month

KEY = ["cliente_id", "asset_symbol"]
MONTH_KEY = [*KEY, "month"]
# Quantities are exact: 8 decimals, 20 digits before them.
QUANTITY = "decimal(28,8)"


def _total(value: Column | str, window: WindowSpec) -> Column:
    return F.sum(value).over(window).cast(QUANTITY)


def _shortfall(lowest: Column) -> Column:
    """How far a balance has been below zero, given its lowest value."""
    return F.greatest(-F.coalesce(lowest, F.lit(0)), F.lit(0)).cast(QUANTITY)


def running_values(trades: DataFrame) -> DataFrame:
    """The trades with the running values of their customer, asset and month.

    ``trades`` has ``cliente_id``, ``asset_symbol``, ``data_hora``, ``trade_id`` (text),
    ``tipo_operacao`` (COMPRA or VENDA), ``quantidade`` and ``preco``.
    """
    side, quantity = F.col("tipo_operacao"), F.col("quantidade").cast(QUANTITY)
    none = F.lit(0).cast(QUANTITY)
    in_month = Window.partitionBy(*MONTH_KEY).orderBy("data_hora", "trade_id")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_month.rowsBetween(Window.unboundedPreceding, -1)
    rows = trades.select(*KEY, utc_month("data_hora").alias("month"), "data_hora", "trade_id", "preco",
                         F.when(side == "COMPRA", quantity).otherwise(none).alias("bought"),
                         F.when(side == "VENDA", quantity).otherwise(none).alias("sold"))
    # With a number of partitions that is given, rows that are kept can meet their months where they are.
    partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(partitions, *MONTH_KEY)
            .withColumns({"balance": _total(F.col("bought") - F.col("sold"), so_far),
                          "stock_start": _total("bought", so_far) - F.col("bought")})
            .withColumns({"low_now": F.min("balance").over(so_far), "low_earlier": F.min("balance").over(earlier)})
            .select(*MONTH_KEY, "preco", "bought", "sold", "stock_start", "low_now", "low_earlier"))


def gains(trades: DataFrame) -> DataFrame:
    """Matched, uncovered and open quantities per customer and asset, with the realised gain."""
    return gains_from(running_values(trades))


def gains_from(rows: DataFrame) -> DataFrame:
    """The gains, from trades with their ``running_values``. These are read twice."""
    none = F.lit(0).cast(QUANTITY)
    all_months = Window.partitionBy(*KEY)
    months_before = all_months.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (rows.groupBy(*MONTH_KEY)
              .agg(F.sum("bought").cast(QUANTITY).alias("month_bought"), F.sum("sold").cast(QUANTITY).alias("month_sold"),
                   F.min("low_now").alias("month_low"))
              .withColumn("bought_before", F.coalesce(_total("month_bought", months_before), none))
              .withColumn("balance_before", F.coalesce(
                  _total(F.col("month_bought") - F.col("month_sold"), months_before), none))
              .withColumn("low", (F.col("balance_before") + F.col("month_low")).cast(QUANTITY))
              .withColumn("low_before", F.min("low").over(months_before))
              .withColumn("used", (_total("month_sold", all_months)
                                   - _shortfall(F.min("low").over(all_months))).cast(QUANTITY))
              .select(*MONTH_KEY, "bought_before", "balance_before", "low_before", "used"))

    def lowest(in_month_low: str) -> Column:
        # LEAST skips NULL, which stands for "no earlier trade".
        return F.least("low_before", F.col("balance_before") + F.col(in_month_low))

    placed = (rows.join(months, MONTH_KEY)
              .withColumn("uncovered", _shortfall(lowest("low_now")) - _shortfall(lowest("low_earlier")))
              .withColumn("matched", F.col("sold") - F.col("uncovered"))
              .withColumn("gone", F.greatest(none, F.least(
                  "bought", F.col("used") - F.col("bought_before") - F.col("stock_start"))))
              .withColumn("open", F.col("bought") - F.col("gone")))

    def worth(amount: str) -> Column:
        return F.col(amount).cast("double") * F.col("preco")

    return placed.groupBy(*KEY).agg(
        F.sum("matched").cast("double").alias("matched_qty"),
        money_sum(worth("matched") - worth("gone")).alias("realised_gain"),
        F.sum("uncovered").cast("double").alias("uncovered_qty"),
        F.sum("open").cast("double").alias("open_qty"),
        money_sum(worth("open")).alias("open_cost"))
