"""Silver conforming: normalise, stack and validate the bronze feeds.

Each function takes the feed DataFrames (batch or streaming, with or without ``ingested_at``)
and returns the silver columns in published order.  Nothing here aggregates or shuffles:
projections and unions are narrow, and the rule filter is pushed into the Parquet scan where
the predicate allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hash_document, hour_bucket, parse_timestamp, surrogate_key
from ..functions.symbols import btc_feed_symbol, commodity_symbol, futures_symbol, unified_symbol
from . import quality

# Time against which quotes dated in the future are rejected, unless the caller passes one.
DEFAULT_AS_OF = "2025-01-01 00:00:00+00:00"

TRADE_COLUMNS = [
    "transaction_id", "data_hora", "data_hora_aproximada", "quantidade", "tipo_operacao", "moeda",
    "cliente_id", "canal", "mercado", "asset_symbol", "unidade", "commodity_code_original",
    "ativo_original", "arquivo_origem", "importado_em", "processed_at",
]
QUOTE_COLUMNS = [
    "horario_coleta", "data_hora_aproximada", "preco", "moeda", "asset_symbol", "ativo_original",
    "processed_at",
]
CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "customer_name", "documento_hash", "segmento", "pais", "estado",
    "cidade", "created_at", "processed_at",
]


def as_of_column(as_of: str | Column | None = None) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")


def _stamp(stamp: Column | None) -> Column:
    return F.current_timestamp() if stamp is None else stamp


def _null_string() -> Column:
    return F.lit(None).cast("string")


# ---------------------------------------------------------------- trades

def _trade_projection(df: DataFrame, symbol: Column, unidade: Column, commodity_code: Column,
                      ativo: Column, stamp: Column | None) -> DataFrame:
    data_hora = parse_timestamp("data_hora")
    return df.select(
        "transaction_id",
        data_hora.alias("data_hora"),
        hour_bucket(data_hora).alias("data_hora_aproximada"),
        "quantidade", "tipo_operacao", "moeda", "cliente_id", "canal", "mercado",
        symbol.alias("asset_symbol"),
        unidade.alias("unidade"),
        commodity_code.alias("commodity_code_original"),
        ativo.alias("ativo_original"),
        "arquivo_origem", "importado_em",
        _stamp(stamp).alias("processed_at"),
    )


def btc_trades(df: DataFrame, stamp: Column | None = None, unified: bool = False) -> DataFrame:
    """Bitcoin trade feed in silver shape (before the rules)."""
    symbol = unified_symbol(F.col("ativo")) if unified else btc_feed_symbol(F.col("ativo"))
    return _trade_projection(df, symbol, _null_string(), _null_string(), F.col("ativo"), stamp)


def commodity_trades(df: DataFrame, stamp: Column | None = None, unified: bool = False) -> DataFrame:
    """Commodity trade feed in silver shape (before the rules)."""
    code = F.col("commodity_code")
    symbol = unified_symbol(code) if unified else commodity_symbol(code)
    return _trade_projection(df, symbol, F.col("unidade"), code, _null_string(), stamp)


def unified_trades(btc: DataFrame, commodities: DataFrame, stamp: Column | None = None,
                   unified: bool = False) -> DataFrame:
    """Both trade feeds stacked (duplicates kept), before the rules."""
    return btc_trades(btc, stamp, unified).unionByName(commodity_trades(commodities, stamp, unified))


def silver_trades(btc: DataFrame, commodities: DataFrame, stamp: Column | None = None,
                  unified: bool = False) -> DataFrame:
    """The validated trade fact: both feeds, standard symbol, hour bucket, four rules applied.

    ``unified=True`` applies the documented single symbol mapping to both feeds instead of
    the per-feed mappings.
    """
    return quality.trade_rules().keep(unified_trades(btc, commodities, stamp, unified))


# ---------------------------------------------------------------- quotes

def _quote_projection(df: DataFrame, symbol: Column, stamp: Column | None) -> DataFrame:
    ts = parse_timestamp("horario_coleta")
    return df.select(
        ts.alias("horario_coleta"),
        hour_bucket(ts).alias("data_hora_aproximada"),
        "preco", "moeda",
        symbol.alias("asset_symbol"),
        F.col("ativo").alias("ativo_original"),
        _stamp(stamp).alias("processed_at"),
    )


def btc_quotes(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    return _quote_projection(df, btc_feed_symbol(F.col("ativo")), stamp)


def futures_quotes(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    return _quote_projection(df, futures_symbol(F.col("ativo")), stamp)


def unified_quotes(btc: DataFrame, futures: DataFrame, stamp: Column | None = None) -> DataFrame:
    return btc_quotes(btc, stamp).unionByName(futures_quotes(futures, stamp))


def silver_quotes(btc: DataFrame, futures: DataFrame, as_of: str | Column | None = None,
                  stamp: Column | None = None) -> DataFrame:
    """The validated hourly price fact of both quote feeds."""
    return quality.quote_rules(as_of_column(as_of)).keep(unified_quotes(btc, futures, stamp))


# ---------------------------------------------------------------- customers

def customer_dimension(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Customer rows keyed and pseudonymised (before the rules); the clear tax id is dropped."""
    return df.select(
        surrogate_key(F.col("customer_id")).alias("customer_sk"),
        "customer_id", "customer_name",
        hash_document(F.col("documento")).alias("documento_hash"),
        "segmento", "pais", "estado", "cidade",
        parse_timestamp("created_at").alias("created_at"),
        _stamp(stamp).alias("processed_at"),
    )


def silver_customers(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    """The validated customer dimension; repeated customer rows stay separate rows."""
    return quality.customer_rules().keep(customer_dimension(df, stamp))
