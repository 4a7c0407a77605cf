"""Pricing of trades, quotes and customers that arrive in any order, without keeping join state.

Revenue has a row for every trade, quote of its symbol and hour, and customer row of its customer. When new
rows arrive, only the combinations that hold one of them are new:

* new trades meet all quotes and customers;
* new quotes meet the earlier trades of their days, however late they are;
* new customers meet the trades that have waited for them. A trade waits, in a table of its own, if its
  customer was unknown when it came. Only further rows of a known customer meet all of its earlier trades.

Earlier rows are read from the silver tables, and only the columns, days and customers asked for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import pricing

HOUR = "data_hora_aproximada"


@dataclass
class Arrivals:
    """The rows of a silver table that are ``new`` in this refresh and those that came ``before``."""

    new: DataFrame
    before: DataFrame
    any_new: bool = True
    any_before: bool = True

    def all(self) -> DataFrame:
        return self.before.unionByName(self.new) if self.any_before else self.new


def within_days_of(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The trades on the days of the quotes, as a filter that reaches the files: days that follow each other make
    one range. There is at most one range for every other day of the calendar."""
    days = sorted(r[0] for r in quotes.select(F.to_date(HOUR)).distinct().collect())
    ranges: list[list[dt.date]] = []
    for day in days:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    inside = [(F.col(HOUR) >= F.lit(a).cast("timestamp")) & (F.col(HOUR) < F.lit(b).cast("timestamp")) for a, b in ranges]
    return trades.where(reduce(Column.__or__, inside, F.lit(False)))


def of_customers(trades: DataFrame, customers: DataFrame) -> DataFrame:
    return trades.join(customers, trades["cliente_id"] == customers["customer_id"], "left_semi")


def with_customers(trades: Arrivals, customers: Arrivals) -> DataFrame:
    """The new trades, once for each row of their customer, or without ``customer_id`` if it is unknown so far."""
    new, known = pricing.trade_side(trades.new), pricing.customer_side(customers.all())
    return new.join(known, new["cliente_id"] == known["customer_id"], "left")


def waiting(placed: DataFrame) -> DataFrame:
    """The new trades whose customer is unknown so far, from those ``with_customers``."""
    return placed.where("customer_id is null").drop("customer_id", "customer_sk")


def new_combinations(placed: DataFrame, trades: Arrivals, quotes: Arrivals, customers: Arrivals, waited: DataFrame,
                     fee_rate: float) -> DataFrame:
    """The combinations that new rows bring, before the revenue rules. ``placed`` are the new trades
    ``with_customers``, ``waited`` the earlier trades that found no customer when they came."""
    priced = placed.where("customer_id is not null").join(pricing.quote_side(quotes.all()), pricing.PRICE_KEYS)
    parts = []
    if quotes.any_new and trades.any_before:
        parts.append((within_days_of(trades.before, quotes.new), quotes.new, customers.all()))
    if customers.any_new and trades.any_before and quotes.any_before:
        new, before = customers.new, customers.before
        if customers.any_before:
            again = new.join(before.select("customer_id"), "customer_id", "left_semi")
            if not again.isEmpty():
                parts.append((of_customers(trades.before, again), quotes.before, again))
            new = new.join(before.select("customer_id"), "customer_id", "left_anti")
        parts.append((of_customers(waited, new), quotes.before, new))
    return reduce(DataFrame.unionByName, [pricing.combinations(*part, fee_rate) for part in parts],
                  pricing.with_values(priced, fee_rate))
