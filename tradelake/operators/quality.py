"""Named data-quality rules.

A rule is a name and a boolean column; a row passes only when the predicate is TRUE (a NULL
result fails).  A ``RuleSet`` keeps passing rows, lists the broken rules of rejected rows
(quarantine) and counts passes and failures per rule in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.symbols import VALID_SYMBOLS

# Trade sides accepted exactly as written.
VALID_SIDES = ("COMPRA", "VENDA")
# Customer segments accepted exactly as written (precomposed ú).
VALID_SEGMENTS = ("Financeiro", "Indústria", "Varejo", "Tecnologia")
# Customer countries accepted exactly as written.
VALID_COUNTRIES = ("Brasil", "Alemanha", "Estados Unidos")
# The one currency quotes may carry.
QUOTE_CURRENCY = "USD"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column

    def holds(self) -> Column:
        """TRUE when the row passes; NULL counts as a failure."""
        return F.coalesce(self.predicate, F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    table: str
    rules: tuple[Rule, ...]

    @property
    def names(self) -> list[str]:
        return [r.name for r in self.rules]

    def passes(self) -> Column:
        """TRUE when every rule passes, FALSE otherwise (never NULL)."""
        return reduce(lambda a, b: a & b, [r.holds() for r in self.rules])

    def keep(self, df: DataFrame) -> DataFrame:
        """Rows passing every rule.

        A filter already drops rows whose condition is NULL, so the raw predicates are used
        here: that keeps them simple enough to be pushed into the Parquet scan.
        """
        return df.filter(reduce(lambda a, b: a & b, [r.predicate for r in self.rules]))

    def failed_rules(self) -> Column:
        """Names of the broken rules, in rule order."""
        flagged = F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in self.rules])
        return F.filter(flagged, lambda x: x.isNotNull())

    def reject(self, df: DataFrame, column: str = "failed_rules") -> DataFrame:
        """Rows failing at least one rule, with the names of the rules they broke."""
        return df.filter(~self.passes()).withColumn(column, self.failed_rules())

    def counts(self, df: DataFrame) -> DataFrame:
        """``(table_name, rule, passed, failed)``, each rule counted on its own over all rows.

        One pass: every rule becomes a ``count_if`` in a single partial/final aggregation.
        """
        aggs = []
        for r in self.rules:
            aggs.append(F.count_if(r.holds()).alias(f"{r.name}__passed"))
            aggs.append(F.count_if(~r.holds()).alias(f"{r.name}__failed"))
        wide = df.agg(*aggs)
        stacked = [F.struct(F.lit(r.name).alias("rule"),
                            F.col(f"{r.name}__passed").cast("long").alias("passed"),
                            F.col(f"{r.name}__failed").cast("long").alias("failed"))
                   for r in self.rules]
        return (wide.select(F.explode(F.array(*stacked)).alias("m"))
                .select(F.lit(self.table).alias("table_name"), "m.rule", "m.passed", "m.failed"))

    def observe(self, df: DataFrame, name: str | Observation) -> DataFrame:
        """Attach per-rule pass/fail counters to a DataFrame without changing it."""
        metrics = []
        for r in self.rules:
            metrics.append(F.count_if(r.holds()).alias(f"{r.name}__passed"))
            metrics.append(F.count_if(~r.holds()).alias(f"{r.name}__failed"))
        return df.observe(name, *metrics)


def trade_rules() -> RuleSet:
    c = F.col
    return RuleSet("fact_transaction_assets", (
        Rule("quantidade_positiva", c("quantidade") > 0),
        Rule("data_hora_not_null", c("data_hora").isNotNull()),
        Rule("tipo_operacao_valido", c("tipo_operacao").isin(*VALID_SIDES)),
        Rule("asset_symbol_valido", c("asset_symbol").isin(*VALID_SYMBOLS)),
    ))


def quote_rules(now: Column) -> RuleSet:
    c = F.col
    return RuleSet("fact_quotation_assets", (
        Rule("preco_positivo", c("preco") > 0),
        Rule("horario_coleta_valido", c("horario_coleta") <= now),
        Rule("ativo_not_null", c("ativo_original").isNotNull() & (c("ativo_original") != F.lit(""))),
        Rule("moeda_usd", c("moeda") == F.lit(QUOTE_CURRENCY)),
    ))


def customer_rules() -> RuleSet:
    c = F.col
    return RuleSet("dim_clientes", (
        Rule("customer_id_not_null", c("customer_id").isNotNull()),
        Rule("segmento_valido", c("segmento").isin(*VALID_SEGMENTS)),
        Rule("pais_valido", c("pais").isin(*VALID_COUNTRIES)),
    ))


def revenue_rules() -> RuleSet:
    c = F.col
    return RuleSet("fact_transaction_revenue", (
        Rule("gross_value_positivo", c("gross_value") > 0),
        Rule("fee_revenue_positivo", c("fee_revenue") > 0),
        Rule("customer_sk_not_null", c("customer_sk").isNotNull()),
        Rule("cotacao_valida", (c("preco_cotacao") > 0) & (c("timestamp_cotacao") <= c("data_hora"))),
    ))
