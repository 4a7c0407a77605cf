"""Asset code to standard symbol mappings.

Each feed has its own mapping (the one the flow applies); the documented single mapping over
both trade feeds is offered as an alternative.  Matching upper-cases the code but never trims it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard asset symbols a valid trade may carry.
VALID_SYMBOLS = ("BTC", "GOLD", "OIL", "SILVER")

# The Bitcoin feeds hold nothing else, whatever their code column says.
BTC_FEED_SYMBOL = "BTC"

# Commodity trade codes (upper-cased) and their symbols.
COMMODITY_CODES = {"GOLD": "GOLD", "OIL": "OIL", "SILVER": "SILVER"}

# Futures tickers of the commodity quote feed (upper-cased) and their symbols.
FUTURES_TICKERS = {"GC=F": "GOLD", "CL=F": "OIL", "SI=F": "SILVER"}

# Documented single mapping applied to the first non-NULL of ativo and commodity_code.
UNIFIED_ALIASES = {
    "BTC": "BTC", "BTC-USD": "BTC",
    "GOLD": "GOLD", "GC=F": "GOLD",
    "OIL": "OIL", "CL=F": "OIL",
    "SILVER": "SILVER", "SI=F": "SILVER",
}

UNKNOWN = "UNKNOWN"


def map_symbol(code: Column, aliases: dict[str, str], default: str = UNKNOWN) -> Column:
    """Upper-case ``code`` and look it up in ``aliases``; anything else (NULL included) is
    ``default``.  Built from ``CASE WHEN`` branches so it stays inside generated code."""
    upper = F.upper(code)
    expr = None
    for alias, symbol in aliases.items():
        expr = (F.when(upper == F.lit(alias), F.lit(symbol)) if expr is None
                else expr.when(upper == F.lit(alias), F.lit(symbol)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def btc_feed_symbol(code: Column) -> Column:
    return F.lit(BTC_FEED_SYMBOL)


def commodity_symbol(code: Column) -> Column:
    return map_symbol(code, COMMODITY_CODES)


def futures_symbol(code: Column) -> Column:
    return map_symbol(code, FUTURES_TICKERS)


def unified_symbol(*codes: Column) -> Column:
    return map_symbol(F.coalesce(*codes), UNIFIED_ALIASES)
