"""The day on which a customer's rate of trading changed most.

A customer's days are split in two, each part with a constant rate of rows per day. The split that explains
the rows best, by a likelihood ratio of Poisson rates, dates the change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fit(rows: Column, days: Column) -> Column:
    """The part of the log-likelihood that depends on the split: 0 without rows."""
    return F.when(rows > 0, rows * F.log(rows / days)).otherwise(0.0)


def largest_shift(days: DataFrame, last_day: Column) -> DataFrame:
    """The best split of each customer, from ``days``: ``cliente_id``, ``day`` and ``trades`` (rows that day).

    A customer's span runs from the day after its first day to ``last_day``. Customers with a span under two
    days, or without rows in it, have no split. Between two days with rows the gain is convex in the split's
    place, so the best split lies right before or right after a day with rows, and only those are tried.
    """
    # All windows share one order, so that a customer's days are sorted once.
    in_order = Window.partitionBy("cliente_id").orderBy("day")
    own = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_rows = F.first("trades").over(in_order)
    placed = days.select(
        "cliente_id", "day", "trades", F.min("day").over(own).alias("first_day"),
        (F.sum("trades").over(own) - first_rows).alias("n"),
        (F.sum("trades").over(in_order) - first_rows).alias("so_far"))
    at = F.datediff("day", "first_day")
    n, span = F.col("n"), F.col("span")

    def split(d: Column, n1: Column) -> Column:
        gain = F.round(_fit(n1, d) + _fit(n - n1, span - d) - _fit(n, span), 6) + F.lit(0.0)
        return F.when((d >= 1) & (d < span), F.struct(
            gain.alias("gain"), (-d).alias("earliest"), F.date_add("first_day", d + 1).alias("shift_date"),
            (n1 / d).alias("rate_before"), ((n - n1) / (span - d)).alias("rate_after")))

    # The better of a day's two splits is taken in its own row: the days stay in order and need no second sort.
    better = F.greatest(split(at - 1, F.col("so_far") - F.col("trades")), split(at, F.col("so_far")))
    best = (placed.withColumn("span", F.datediff(last_day, "first_day")).where(at >= 1)
            .select("cliente_id", better.alias("split"))
            .groupBy("cliente_id").agg(F.max("split").alias("best")).where("best is not null"))
    return best.select("cliente_id", "best.shift_date", "best.rate_before", "best.rate_after", "best.gain")
