"""Pricing: pair each valid trade with the quotes of its symbol and clock hour and with its
customer row, then compute value, signed value and fee.

The time match is an equi-join on ``(asset_symbol, data_hora_aproximada)`` followed by the
rule that the quote is not later than the trade; Catalyst moves that rule into the join
condition.  Every combination counts: several quotes in an hour or repeated customer rows
multiply a trade, as the flow specifies.  The quote and customer sides are projected to the
join keys and the few columns used before joining, so little is shuffled.

No join strategy is forced.  The quote side has a fixed size and the customer side grows with
the data; adaptive execution broadcasts a side only after measuring it and otherwise runs a
sort-merge join whose skewed partitions (a very large customer) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import fee_revenue, gross_value, signed_value
from ..functions.money import FEE_RATE
from . import quality

REVENUE_COLUMNS = [
    "customer_sk", "cliente_id", "transaction_id", "data_hora", "data_hora_aproximada",
    "asset_symbol", "quantidade", "tipo_operacao", "moeda", "canal", "mercado", "preco_cotacao",
    "timestamp_cotacao", "gross_value", "gross_value_sinal", "fee_revenue", "processed_at",
]

PRICE_KEYS = ["asset_symbol", "data_hora_aproximada"]


def quote_side(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        *PRICE_KEYS,
        F.col("preco").alias("preco_cotacao"),
        F.col("horario_coleta").alias("timestamp_cotacao"),
    )


def customer_side(customers: DataFrame, *extra: str) -> DataFrame:
    return customers.select("customer_id", "customer_sk", *extra)


def trade_side(trades: DataFrame, *extra: str) -> DataFrame:
    return trades.select(
        "cliente_id", "transaction_id", "data_hora", "data_hora_aproximada", "asset_symbol",
        "quantidade", "tipo_operacao", "moeda", "canal", "mercado", *extra,
    )


def combinations(trades: DataFrame, quotes: DataFrame, customers: DataFrame,
                 fee_rate: float = FEE_RATE, stamp: Column | None = None,
                 customer_extra: tuple[str, ...] = (),
                 trade_extra: tuple[str, ...] = ()) -> DataFrame:
    """Every (trade, quote of the same symbol and hour, customer row with the trade's id)
    with its computed columns, before the revenue rules."""
    t = trade_side(trades, *trade_extra)
    q = quote_side(quotes)
    c = customer_side(customers, *customer_extra)
    joined = t.join(q, PRICE_KEYS, "inner").join(c, t["cliente_id"] == c["customer_id"], "inner")
    return with_values(joined, fee_rate, stamp, *customer_extra, *trade_extra)


def with_values(joined: DataFrame, fee_rate: float = FEE_RATE, stamp: Column | None = None, *extra: str) -> DataFrame:
    """Trades joined with their quotes and customer rows, in the revenue columns."""
    g = gross_value(F.col("quantidade"), F.col("preco_cotacao"))
    stamp = F.current_timestamp() if stamp is None else stamp
    return joined.select(
        "customer_sk", "cliente_id", "transaction_id", "data_hora", "data_hora_aproximada",
        "asset_symbol", "quantidade", "tipo_operacao", "moeda", "canal", "mercado",
        "preco_cotacao", "timestamp_cotacao",
        g.alias("gross_value"),
        signed_value(F.col("tipo_operacao"), g).alias("gross_value_sinal"),
        fee_revenue(g, fee_rate).alias("fee_revenue"),
        stamp.alias("processed_at"),
        *extra,
    )


def silver_revenue(trades: DataFrame, quotes: DataFrame, customers: DataFrame,
                   fee_rate: float = FEE_RATE, stamp: Column | None = None,
                   customer_extra: tuple[str, ...] = (),
                   trade_extra: tuple[str, ...] = ()) -> DataFrame:
    """The priced-trade fact: the combinations that pass the four revenue rules.

    ``customer_extra`` carries further columns of the customer row that formed each revenue
    row (for attributions by segment, country or state), ``trade_extra`` those of its trade.
    """
    return quality.revenue_rules().keep(
        combinations(trades, quotes, customers, fee_rate, stamp, customer_extra, trade_extra))
