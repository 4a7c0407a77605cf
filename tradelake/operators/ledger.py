"""Entries of an append-only fee ledger.

A trade can be delivered several times with other values. Each version that changes the trade's time,
customer, asset or fee reverses what was booked for the version before and books its own fee, at its import
time. The ledger itself tells what is booked for a trade, so no other state is kept: versions not newer than
the trade's last entry are skipped, and one that changes nothing books nothing. Loading deliveries again
therefore adds no rows. Deliveries must come oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fee_revenue, gross_value, hour_bucket, parse_timestamp, utc_month
from ..functions.money import FEE_RATE
from ..functions.symbols import btc_feed_symbol, commodity_symbol
from . import quality
from .latest import KEY

COLUMNS = [*KEY, "booked_at", "entry", "cliente_id", "asset_symbol", "fee_month", "fee"]
# The trade's time is kept beside the published columns: a version that changes only the time books again.
SCHEMA = ("source_feed string, transaction_id string, booked_at timestamp, entry string, cliente_id string, "
          "asset_symbol string, fee_month date, fee double, data_hora timestamp")
_STATE = ["data_hora", "cliente_id", "asset_symbol", "fee"]


def trade_versions(deliveries: DataFrame, quotes: DataFrame, customers: DataFrame,
                   fee_rate: float = FEE_RATE) -> DataFrame:
    """Delivered trades with the fee they bring: 0 if they break a rule, have no valid customer, or no quote
    of their asset precedes them in their clock hour."""
    time = parse_timestamp("data_hora")
    rows = deliveries.select(
        *KEY, F.col("importado_em").alias("booked_at"), "cliente_id", "quantidade", "tipo_operacao",
        time.alias("data_hora"), hour_bucket(time).alias("data_hora_aproximada"),
        F.when(F.col("source_feed") == "transaction_btc", btc_feed_symbol(F.col("asset_code")))
        .otherwise(commodity_symbol(F.col("asset_code"))).alias("asset_symbol"))
    hours = quotes.groupBy("asset_symbol", "data_hora_aproximada").agg(
        F.collect_set(F.struct(F.col("horario_coleta").alias("t"), F.col("preco").alias("p"))).alias("quotes"))
    known = customers.select(F.col("customer_id").alias("cliente_id")).distinct().withColumn("known", F.lit(True))
    price = F.array_max(F.filter("quotes", lambda q: q["t"] <= F.col("data_hora")))["p"]
    earns = quality.trade_rules().passes() & F.coalesce("known", F.lit(False))
    fee = F.when(earns, fee_revenue(gross_value(F.col("quantidade"), price), fee_rate))
    return (rows.join(hours, ["asset_symbol", "data_hora_aproximada"], "left").join(known, "cliente_id", "left")
            .withColumn("fee", F.coalesce(fee, F.lit(0.0))).select(*KEY, "booked_at", *_STATE))


def _last_entries(ledger: DataFrame) -> DataFrame:
    """What stands booked for each trade since its last entry; a reversal leaves a fee of 0."""
    is_open = F.col("entry") == "booking"
    last = ledger.groupBy(*KEY).agg(F.max(F.struct("booked_at", is_open.alias("open"), *_STATE)).alias("last"))
    return last.select(*KEY, "last.*").withColumn("fee", F.when(F.col("open"), F.col("fee")).otherwise(0.0))


def entries(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows that ``versions`` add to ``ledger``. All rows of one trade come from one task, so a file
    holds them all or none."""
    booked = _last_entries(ledger.join(versions.select(*KEY).distinct(), KEY, "left_semi"))
    columns = [*KEY, "booked_at", F.struct(*_STATE).alias("state")]
    own = Window.partitionBy(*KEY)
    both = versions.select(*columns, F.lit(False).alias("kept")).unionByName(
        booked.select(*columns, F.lit(True).alias("kept")))
    last_booked = F.max(F.when(F.col("kept"), F.col("booked_at"))).over(own)
    new = both.withColumn("last_booked", last_booked).where(
        "kept or last_booked is null or booked_at > last_booked").withColumn(
        "before", F.lag("state").over(own.orderBy("booked_at")))

    def entry(kind: str, state: str, sign: int):
        values = F.struct(F.lit(kind).alias("entry"), f"{state}.cliente_id", f"{state}.asset_symbol",
                          utc_month(f"{state}.data_hora").alias("fee_month"),
                          (sign * F.col(f"{state}.fee")).alias("fee"), f"{state}.data_hora")
        return F.when(F.col(f"{state}.fee") != 0, values)

    changed = new.where(~F.col("kept") & ~F.col("state").eqNullSafe(F.col("before")))
    return (changed.withColumn("e", F.explode(F.array(entry("reversal", "before", -1), entry("booking", "state", 1))))
            .where("e is not null").select(*KEY, "booked_at", "e.*"))
