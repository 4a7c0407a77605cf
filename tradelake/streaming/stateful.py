"""Stateful streaming operators beyond the layer tables.

* ``hourly_fee_totals``: running totals per (asset, clock hour), emitted in update mode and
  merged into a versioned table after every micro-batch.
* ``first_deliveries``: per (feed, trade id) only the first delivery passes; the set of ids
  already seen is kept as stream state and survives restarts through the checkpoint.
* ``latest_versions``: new deliveries merged into the table of each trade id's latest version.
* ``watermarked_price_join``: the trade-quote join with a lateness bound on the hour bucket. New rows
  meet earlier ones only in hours within the bound, so what a refresh reads again stays bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import latest, pricing
from ..sources import storage
from ..sources.feeds import read_feed_stream
from . import batches, versioned
from .flow import SILVER_QUOTES, SILVER_TRADES, StreamingFlow
from .pricing import HOUR

HOURLY_KEYS = ["asset_symbol", "data_hora_aproximada"]


def hourly_fee_totals(flow: StreamingFlow) -> str:
    """Refresh the per (asset, hour) fee totals from the revenue stream; returns the table root."""
    revenue = flow._stream_of("silver", "fact_transaction_revenue", flow.revenue_schema())
    totals = revenue.groupBy(*HOURLY_KEYS).agg(
        F.count(F.lit(1)).alias("revenue_rows"),
        F.sum(F.col("gross_value").cast("decimal(38,18)")).alias("gross_dec"),
        F.sum(F.col("fee_revenue").cast("decimal(38,18)")).alias("fee_dec"))
    root = flow.layout.table("streams", "hourly_fees")
    with flow.lock():
        _run_hourly(flow, totals, root)
    return root


def _run_hourly(flow: StreamingFlow, totals: DataFrame, root: str) -> None:
    base = versioned.next_version(flow.spark, root)

    def merge(changed: DataFrame, batch_id: int) -> None:
        # Update mode emits the full current totals of every group that changed in this batch.
        changed = changed.select(*HOURLY_KEYS, "revenue_rows",
                                 F.col("gross_dec").cast("double").alias("gross_value_total"),
                                 F.col("fee_dec").cast("double").alias("fee_total"))
        previous = versioned.read_latest(flow.spark, root)
        merged = changed if previous is None else previous.join(changed, HOURLY_KEYS, "left_anti").unionByName(changed)
        versioned.write_version(merged, root, base + batch_id)

    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", flow.layout.checkpoint("streams", "hourly_fees"))
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()


def _delivery_streams(flow: StreamingFlow) -> DataFrame:
    return latest.delivery_rows(*[
        read_feed_stream(flow.spark, flow.source_dir, feed, flow.max_files_per_trigger)
        for feed in schemas.TRADE_FEEDS])


def first_deliveries(flow: StreamingFlow) -> DataFrame:
    """Refresh the first-delivery table of both raw trade feeds and return its rows.

    State holds, per trade id, its earliest delivery in the first batch that had the id, and the
    time of the last batch that had it. Where both batches are the same one, the id is new.
    """
    root = flow.layout.table("streams", "trade_first_deliveries")
    storage.mkdirs(flow.spark, root)
    rows = _delivery_streams(flow)
    columns = rows.columns
    # In a stream, the current time is the start of the micro-batch, also when the batch is retried.
    seen = rows.withColumn("batch_time", F.current_timestamp()).groupBy(*latest.KEY).agg(
        F.min(F.struct("batch_time", *latest.VALUE_COLUMNS)).alias("first"),
        F.max("batch_time").alias("last_batch_time"))
    new = seen.filter(F.col("first.batch_time") == F.col("last_batch_time")).select(*latest.KEY, "first.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch: a retried batch replaces what its first attempt wrote.
        batch.select(columns).write.mode("overwrite").parquet(storage.join(root, f"batch={batch_id}"))

    with flow.lock(), flow.taking(*schemas.TRADE_FEEDS, reader="first_deliveries"):
        (new.writeStream.outputMode("update")
         .option("checkpointLocation", flow.layout.checkpoint("streams", "trade_first_deliveries"))
         .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())
    return flow.spark.read.schema(rows.schema).parquet(root).select(columns)


def latest_versions(flow: StreamingFlow) -> DataFrame:
    """Merge trade deliveries not seen before into the keyed latest-version table and return its
    state. A refresh without new deliveries rewrites nothing."""
    root = flow.layout.table("silver", "trades_latest_version")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = latest.merge(versioned.read_latest(flow.spark, root), batch)
        versioned.write_version(merged, root, versioned.next_version(flow.spark, root))

    with flow.lock(), flow.taking(*schemas.TRADE_FEEDS, reader="latest_versions"):
        (_delivery_streams(flow).writeStream
         .option("checkpointLocation", flow.layout.checkpoint("silver", "trades_latest_version"))
         .foreachBatch(merge).trigger(availableNow=True).start().awaitTermination())
    return versioned.read_latest(flow.spark, root)


def watermarked_price_join(flow: StreamingFlow, lateness: str = "48 hours") -> DataFrame:
    """Refresh trades priced with the quotes of their hour, with a bound of ``lateness`` on the hour bucket.

    The watermark lies ``lateness`` before the latest hour that earlier micro-batches had of both trades and
    quotes. Rows of earlier hours are not matched any more. The rows that may still meet later ones are read from
    the silver tables, by their hour, instead of being copied into join state.
    """
    name = "priced_trades_watermarked"
    latest_hours = flow.layout.table("streams", f"{name}_hours")

    def price(arrived: DataFrame, batch_id: int) -> None:
        newest = arrived.groupBy("side").agg(F.max(batches.BATCH).alias("batch"), F.max(HOUR).alias("hour")).persist()
        found = {r["side"]: r["batch"] for r in newest.collect()}
        trades, quotes = (flow.arrivals(side, batch_id, found.get(side), name) for side in (SILVER_TRADES, SILVER_QUOTES))
        seen = batches.read(flow.spark, latest_hours, T.StructType([newest.schema["side"], newest.schema["hour"]]),
                            upto=batch_id - 1).groupBy("side").agg(F.max("hour").alias("hour"))
        # Without earlier rows on both sides there is no watermark yet.
        [(sides, watermark)] = seen.agg(F.count("hour"), (F.min("hour") - F.expr(f"interval {lateness}")).cast("string")).collect()
        in_time = F.col(HOUR) > F.lit(watermark).cast("timestamp") if sides == 2 else F.lit(True)
        parts = [(trades.new, quotes.all())]
        if trades.any_before and quotes.any_new:
            parts.append((trades.before, quotes.new))
        batches.write(reduce(DataFrame.unionByName, [_priced(flow, t.where(in_time), q.where(in_time)) for t, q in parts]),
                      flow.layout.table("streams", name), batch_id)
        batches.write(newest.select("side", "hour").coalesce(1), latest_hours, batch_id)
        newest.unpersist()

    flow.run(flow.arrived(SILVER_TRADES, SILVER_QUOTES, columns=(HOUR,)), "streams", name, price)
    schema = _priced(flow, *[batches.read(flow.spark, flow.layout.table("silver", side), flow.schema("silver", side))
                             for side in (SILVER_TRADES, SILVER_QUOTES)]).schema
    return batches.read(flow.spark, flow.layout.table("streams", name), schema)


def _priced(flow: StreamingFlow, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades with each earlier quote of their hour."""
    joined = pricing.trade_side(trades).join(pricing.quote_side(quotes), pricing.PRICE_KEYS, "inner").filter(
        F.col("timestamp_cotacao") <= F.col("data_hora"))
    gross = F.col("quantidade") * F.col("preco_cotacao")
    return joined.select("*", gross.alias("gross_value"), (gross * F.lit(flow.fee_rate)).alias("fee_revenue"))
