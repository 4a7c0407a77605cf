"""Column builders shared by every layer: times, symbols, keys and money."""

from .keys import hash_document, surrogate_key
from .money import fee_revenue, gross_value, money_sum, signed_value
from .symbols import (
    BTC_FEED_SYMBOL,
    COMMODITY_CODES,
    FUTURES_TICKERS,
    UNIFIED_ALIASES,
    VALID_SYMBOLS,
    map_symbol,
)
from .timeparse import hour_bucket, lookback_cutoff, parse_timestamp, utc_date, utc_month

__all__ = [
    "BTC_FEED_SYMBOL", "COMMODITY_CODES", "FUTURES_TICKERS", "UNIFIED_ALIASES", "VALID_SYMBOLS",
    "fee_revenue", "gross_value", "hash_document", "hour_bucket", "lookback_cutoff", "map_symbol",
    "money_sum", "parse_timestamp", "signed_value", "surrogate_key", "utc_date", "utc_month",
]
