"""Declared schemas of the five landing feeds, the state list and the settled trades.

Feeds are read with these schemas instead of inference so that a file can never change the
meaning of a column.  Times stay text in bronze; silver parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", _S), ("customer_name", _S), ("documento", _S), ("segmento", _S),
    ("pais", _S), ("estado", _S), ("cidade", _S), ("created_at", _S),
)

TRANSACTION_BTC = _struct(
    ("transaction_id", _S), ("data_hora", _S), ("ativo", _S), ("quantidade", _D),
    ("tipo_operacao", _S), ("moeda", _S), ("cliente_id", _S), ("canal", _S), ("mercado", _S),
    ("arquivo_origem", _S), ("importado_em", _TS),
)

TRANSACTION_COMMODITIES = _struct(
    ("transaction_id", _S), ("data_hora", _S), ("commodity_code", _S), ("quantidade", _D),
    ("tipo_operacao", _S), ("unidade", _S), ("moeda", _S), ("cliente_id", _S), ("canal", _S),
    ("mercado", _S), ("arquivo_origem", _S), ("importado_em", _TS),
)

QUOTATION = _struct(("ativo", _S), ("preco", _D), ("moeda", _S), ("horario_coleta", _S))

STATE_CODES = _struct(("pais", _S), ("estado", _S))

# Settled trades of accounts served through brokers.
TRADE_HISTORY = _struct(
    ("trade_id", T.LongType()), ("data_hora", _TS), ("cliente_id", _S), ("asset_symbol", _S),
    ("tipo_operacao", _S), ("quantidade", _D), ("preco", _D),
)

# Landing table name -> declared schema.  The source table of bronze.customers is customer_feed.
FEEDS: dict[str, T.StructType] = {
    "customer_feed": CUSTOMERS,
    "transaction_btc": TRANSACTION_BTC,
    "transaction_commodities": TRANSACTION_COMMODITIES,
    "quotation_btc": QUOTATION,
    "quotation_yfinance": QUOTATION,
}

# Tables that reports read as they are; they have no bronze table.
REFERENCE_TABLES: dict[str, T.StructType] = {"state_codes": STATE_CODES, "trade_history": TRADE_HISTORY}

# Landing feed -> bronze table name.
BRONZE_TABLES: dict[str, str] = {
    "customer_feed": "customers",
    "transaction_btc": "transaction_btc",
    "transaction_commodities": "transaction_commodities",
    "quotation_btc": "quotation_btc",
    "quotation_yfinance": "quotation_yfinance",
}

TRADE_FEEDS = ("transaction_btc", "transaction_commodities")
QUOTE_FEEDS = ("quotation_btc", "quotation_yfinance")
