"""Repair of rejected trades and customers whose text is right but for spaces, case or accents.

Only text is repaired. A repaired row must then pass every rule like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import BTC_FEED_SYMBOL, COMMODITY_CODES, FUTURES_TICKERS, map_symbol
from . import quality

_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Compares letters only: neither case nor accents count, composed or not.
_LETTERS_ONLY = "UNICODE_CI_AI"


def plain_code(text: Column) -> Column:
    """Text without outer spaces and with a to z in upper case."""
    return F.translate(F.trim(text), _LOWER, _LOWER.upper())


def commodity_code(code: Column) -> Column:
    """The symbol of a repaired commodity code; tickers of futures name their commodity."""
    return map_symbol(plain_code(code), {**COMMODITY_CODES, **FUTURES_TICKERS})


def valid_name(text: Column, valid: tuple[str, ...]) -> Column:
    """The valid value that a text equals but for case, accents and outer spaces, or the text itself."""
    letters = F.collate(F.trim(text), _LETTERS_ONLY)
    found = [F.when(letters == F.collate(F.lit(v), _LETTERS_ONLY), F.lit(v)) for v in valid]
    return F.coalesce(*found, text)


def trades(shaped: DataFrame, customers: DataFrame) -> DataFrame:
    """Repaired trades that now pass every rule: those that broke one, and those whose ``cliente_id`` is no
    ``customer_id`` of the customer feed."""
    rules = quality.trade_rules()
    known = customers.select(F.col("customer_id").alias("cliente_id")).distinct()
    broken = shaped.where(~rules.passes()).unionByName(
        rules.keep(shaped).join(known, "cliente_id", "left_anti").select(*shaped.columns))
    symbol = F.when(F.col("asset_symbol") == BTC_FEED_SYMBOL, F.col("asset_symbol")).otherwise(
        commodity_code(F.col("commodity_code_original")))
    return rules.keep(broken.withColumns({
        "asset_symbol": symbol, "tipo_operacao": plain_code(F.col("tipo_operacao")),
        "cliente_id": plain_code(F.col("cliente_id"))}))


def customer_names(shaped: DataFrame) -> DataFrame:
    """Customer rows with repaired segment and country."""
    return shaped.withColumns({"segmento": valid_name(F.col("segmento"), quality.VALID_SEGMENTS),
                               "pais": valid_name(F.col("pais"), quality.VALID_COUNTRIES)})


def customers(shaped: DataFrame) -> DataFrame:
    """Customer rows that broke a rule and pass every rule once repaired."""
    rules = quality.customer_rules()
    return rules.keep(customer_names(shaped.where(~rules.passes())))


def still_broken(quarantined: DataFrame, rules: quality.RuleSet, repaired: dict[str, Column]) -> DataFrame:
    """Quarantined rows, as they are, that break a rule even with the ``repaired`` values."""
    tried = quarantined.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in repaired.items()])
    return tried.where(~rules.passes()).select("row.*")
