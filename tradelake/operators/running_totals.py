"""Customer totals that grow with new revenue rows, so that the ranking never reads old ones again.

A customer has one row for all trades before the ranking's recent days, and one for each moment since then
at which it traded. The recent days only move forward, so a row that falls out of them joins the first
one for good. Sums are exact decimals: totals merged in many steps equal those of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lookback_cutoff
from ..functions.money import SUM_SCALE
from .segmentation import RECENT_DAYS

CUSTOMER = ["customer_sk", "cliente_id"]
# The columns of revenue rows that the totals are made from.
REVENUE_COLUMNS = [*CUSTOMER, "data_hora", "gross_value", "fee_revenue"]
_MONEY = f"decimal(38,{SUM_SCALE})"


def merge(totals: DataFrame | None, revenue: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """The totals with new revenue rows added; ``totals`` is None before the first ones."""
    rows = revenue.select(
        *CUSTOMER, F.col("data_hora").alias("first_time"), F.col("data_hora").alias("last_time"),
        F.lit(1).cast("long").alias("trades"), F.col("gross_value").cast(_MONEY).alias("gross"),
        F.col("fee_revenue").cast(_MONEY).alias("fees"))
    if totals is not None:
        rows = totals.select(rows.columns).unionByName(rows)
    cutoff = lookback_cutoff(rows.select(F.max("last_time")).scalar(), recent_days)
    moment = F.when(F.col("last_time") >= cutoff, F.col("last_time")).alias("recent_time")
    return rows.groupBy(*CUSTOMER, moment).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("trades").alias("trades"), F.sum("gross").cast(_MONEY).alias("gross"), F.sum("fees").cast(_MONEY).alias("fees"))


def customer_summary(totals: DataFrame) -> DataFrame:
    """One row per customer with the measures that ``segmentation.customer_summary`` takes from all revenue rows."""
    summary = totals.groupBy(*CUSTOMER).agg(
        F.sum("trades").alias("total_transacoes"), F.sum("gross").cast("double").alias("valor_total"),
        F.min("first_time").alias("primeira_transacao"), F.max("last_time").alias("ultima_transacao"),
        F.sum(F.when(F.col("recent_time").isNotNull(), F.col("trades")).otherwise(0)).alias("transacoes_ultimos_30_dias"),
        F.sum("fees").cast("double").alias("comissao_total"))
    return summary.withColumn("ticket_medio", F.col("valor_total") / F.col("total_transacoes"))
