"""Gold: per-customer revenue summary, activity rank and tier label, plus top/bottom lists.

All measures come from one ``groupBy`` over the revenue fact, so a very large customer is
pre-aggregated on the map side before the shuffle.  The 30-day window is anchored on the
latest trade time of the whole revenue input (a scalar subquery), not on the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lookback_cutoff, money_sum
from .ranking import frequency_rank

# Recency window of the ranking, in days.
RECENT_DAYS = 30
# Ranks 1..LABELLED_RANKS get a "Top n" label; the others are "Outros".
LABELLED_RANKS = 3
OTHERS_LABEL = "Outros"

GOLD_COLUMNS = [
    "customer_sk", "cliente_id", "total_transacoes", "valor_total", "ticket_medio",
    "primeira_transacao", "ultima_transacao", "transacoes_ultimos_30_dias", "comissao_total",
    "ranking_por_transacoes", "classificacao_cliente", "calculated_at",
]


def latest_trade_time(revenue: DataFrame) -> Column:
    """Latest ``data_hora`` of the whole revenue input, as a scalar subquery column."""
    return revenue.select(F.max("data_hora")).scalar()


def tier_label(rank: Column, labelled_ranks: int = LABELLED_RANKS) -> Column:
    return (F.when(rank <= labelled_ranks, F.concat(F.lit("Top "), rank.cast("string")))
            .otherwise(F.lit(OTHERS_LABEL)))


def customer_summary(revenue: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per customer with the seven measures of the ranking (no rank yet)."""
    cutoff = lookback_cutoff(latest_trade_time(revenue), recent_days)
    summary = revenue.groupBy("customer_sk", "cliente_id").agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        money_sum(F.col("gross_value")).alias("valor_total"),
        F.min("data_hora").alias("primeira_transacao"),
        F.max("data_hora").alias("ultima_transacao"),
        F.count_if(F.col("data_hora") >= cutoff).cast("long").alias("transacoes_ultimos_30_dias"),
        money_sum(F.col("fee_revenue")).alias("comissao_total"),
    )
    return summary.withColumn("ticket_medio", F.col("valor_total") / F.col("total_transacoes"))


def customer_ranking(revenue: DataFrame, recent_days: int = RECENT_DAYS,
                     labelled_ranks: int = LABELLED_RANKS, stamp: Column | None = None,
                     sort: bool = True) -> DataFrame:
    """The gold ranking: summary, competition rank by trade count, tier label, stamp."""
    return ranked_summary(customer_summary(revenue, recent_days), labelled_ranks, stamp, sort)


def ranked_summary(summary: DataFrame, labelled_ranks: int = LABELLED_RANKS, stamp: Column | None = None,
                   sort: bool = True) -> DataFrame:
    """Customer summaries ranked, labelled and stamped."""
    ranked = frequency_rank(summary, "total_transacoes", "ranking_por_transacoes", descending=True)
    stamp = F.current_timestamp() if stamp is None else stamp
    gold = ranked.select(
        *[c for c in GOLD_COLUMNS if c not in ("classificacao_cliente", "calculated_at")],
        tier_label(F.col("ranking_por_transacoes"), labelled_ranks).alias("classificacao_cliente"),
        stamp.alias("calculated_at"),
    )
    if sort:
        gold = gold.orderBy(F.desc("total_transacoes"), F.asc("cliente_id"))
    return gold


def top_n(table: DataFrame, n: int, metric: str, largest: bool = True,
          tie_break: str = "cliente_id") -> DataFrame:
    """The ``n`` rows with the largest (or smallest) ``metric``, ties by ``tie_break``, with a
    1-based ``position``.  Runs as a distributed top-k; the numbering window sees ``n`` rows."""
    order = [F.desc(metric) if largest else F.asc(metric), F.asc(tie_break)]
    top = table.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
