"""The layer jobs as they run in production: incremental, checkpointed, table-writing.

Each job refreshes what it depends on (a rerun with no new input adds nothing) and returns
the table it maintains.  Tables and checkpoints live under the lakehouse root derived from
the landing location (see ``sources.lakehouse``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import fee_revenue, gross_value, parse_timestamp
from ..operators import asof, latest, ledger, pricing, quality, repair, sound_quotes
from ..sources import storage
from ..sources.lakehouse import TABLE_COMMENTS, root_for_source
from ..streaming import fee_ledger as ledger_stream, stateful, versioned
from ..streaming.flow import (GOLD_RANKING, SILVER_CUSTOMERS, SILVER_QUOTES, SILVER_REVENUE, SILVER_TRADES,
                              StreamingFlow)
from . import history_reports, models, quality_reports
from .flow import Flow


def _bronze(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    flow = StreamingFlow(spark, data_dir)
    flow.bronze(feed)
    return flow.read("bronze", schemas.BRONZE_TABLES[feed])


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw customer feed unchanged, stamped with its ingestion time."""
    return _bronze(spark, data_dir, "customer_feed")


def bronze_transaction_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw Bitcoin trade feed unchanged, stamped with its ingestion time."""
    return _bronze(spark, data_dir, "transaction_btc")


def bronze_transaction_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw commodity trade feed unchanged, stamped with its ingestion time."""
    return _bronze(spark, data_dir, "transaction_commodities")


def bronze_quotation_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw Bitcoin quote feed unchanged, stamped with its ingestion time."""
    return _bronze(spark, data_dir, "quotation_btc")


def bronze_quotation_yfinance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw commodity futures quote feed unchanged, stamped with its ingestion time."""
    return _bronze(spark, data_dir, "quotation_yfinance")


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the validated trade fact from the bronze trade streams."""
    flow = StreamingFlow(spark, data_dir)
    flow.bronze(*schemas.TRADE_FEEDS)
    flow.silver_trades()
    return flow.read("silver", SILVER_TRADES)


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the validated quote fact from the bronze quote streams."""
    flow = StreamingFlow(spark, data_dir)
    flow.bronze(*schemas.QUOTE_FEEDS)
    flow.silver_quotes()
    return flow.read("silver", SILVER_QUOTES)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer dimension from the bronze customer stream."""
    flow = StreamingFlow(spark, data_dir)
    flow.bronze("customer_feed")
    flow.silver_customers()
    return flow.read("silver", SILVER_CUSTOMERS)


def silver_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze and silver, then the priced-trade fact by stream-stream joins."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh(with_gold=False)
    return flow.read("silver", SILVER_REVENUE)


def gold_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer ranking from the revenue rows of the landing tables and replace
    the gold table with it."""
    flow = StreamingFlow(spark, data_dir)
    flow.gold(revenue=Flow(spark, data_dir).priced())
    return flow.read("gold", GOLD_RANKING)


def segmentation_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow from the raw feeds to the ranking, publish the ten layer tables and
    return the gold rows.  A second run on unchanged input changes no table."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh()
    flow.publish()
    return flow.read("gold", GOLD_RANKING)


def layered_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flow, publish every table under its layer namespace with a description, and list
    the published tables with their row counts."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh()
    flow.publish()
    counts = [spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                      F.lit(TABLE_COMMENTS[(layer, name)]).alias("comment"), "row_count")
              for layer, name in TABLE_COMMENTS]
    return reduce(DataFrame.unionByName, counts)


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule pass/fail counts recorded by every streaming refresh, summed per table and rule."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh(with_gold=False)
    return (flow.expectation_metrics().groupBy("table_name", "rule")
            .agg(F.sum("passed").cast("long").alias("passed"), F.sum("failed").cast("long").alias("failed")))


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ranking current from the revenue stream, replacing gold after every refresh."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh()
    return flow.read("gold", GOLD_RANKING)


def stream_hourly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fee totals per asset and clock hour, kept as streaming state."""
    flow = StreamingFlow(spark, data_dir)
    flow.refresh(with_gold=False)
    root = stateful.hourly_fee_totals(flow)
    latest = versioned.read_latest(spark, root)
    return latest.select("asset_symbol", "data_hora_aproximada", "revenue_rows", "gross_value_total", "fee_total")


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of every trade id of both raw feeds; later deliveries are dropped."""
    return stateful.first_deliveries(StreamingFlow(spark, data_dir))


def stream_price_join_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced with the quotes of their hour as both stream in; a watermark on the hour bucket
    bounds the earlier rows that new ones can meet."""
    flow = StreamingFlow(spark, data_dir)
    flow.bronze(*schemas.TRADE_FEEDS, *schemas.QUOTE_FEEDS)
    flow.silver_trades()
    flow.silver_quotes()
    return stateful.watermarked_price_join(flow)


def trades_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state trade table, one row per trade id, later deliveries replacing earlier ones.

    New deliveries of both feeds are merged into the keyed table, which is rewritten as a new
    version; merging is order-independent and idempotent (see ``operators.latest``).
    """
    return latest.current_rows(stateful.latest_versions(StreamingFlow(spark, data_dir)))


def _replace(spark: SparkSession, data_dir: str, layer: str, name: str, rows: DataFrame) -> DataFrame:
    """Write rows as the new version of a table beside a layer's own and return the table."""
    flow = StreamingFlow(spark, data_dir)
    root = flow.layout.table(layer, name)
    with flow.lock():
        versioned.write_version(rows, root, versioned.next_version(spark, root))
    return versioned.read_latest(spark, root)


def _quarantine(spark: SparkSession, data_dir: str, name: str, rejected: DataFrame) -> DataFrame:
    """Write rejected rows as a quarantine table beside silver and return the table."""
    return _replace(spark, data_dir, "silver", name, rejected)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected trade row with the rules it broke, kept in silver's quarantine_trades."""
    return _quarantine(spark, data_dir, "quarantine_trades", quality_reports.trade_quarantine(spark, data_dir))


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected quote row with the rules it broke, kept in silver's quarantine_quotes."""
    return _quarantine(spark, data_dir, "quarantine_quotes", quality_reports.quote_quarantine(spark, data_dir))


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected customer row (tax id hashed) with the rules it broke, kept in silver's
    quarantine_customers."""
    return _quarantine(spark, data_dir, "quarantine_customers",
                       quality_reports.customer_quarantine(spark, data_dir))


# Accounts opened before this day stand in for requests to be erased.
ERASED_BEFORE = "2022-07-01"

RECOVERED_COLUMNS = ["transaction_id", "cliente_id", "asset_symbol", "data_hora", "tipo_operacao", "quantidade",
                     "preco_cotacao", "timestamp_cotacao", "gross_value", "fee_revenue", "repaired"]


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, erase the customers whose accounts were opened before July 2022 from every one of them,
    and report what was removed per table. The tables are built apart from those that other jobs keep."""
    root = storage.join(root_for_source(spark, data_dir, "erasure"), uuid.uuid4().hex)
    flow = StreamingFlow(spark, data_dir, root=root)
    flow.refresh()
    opened = parse_timestamp("created_at")
    return flow.erase(flow.read("bronze", "customers").where(opened < F.lit(ERASED_BEFORE).cast("timestamp")))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows for each named rule over the whole input; every run's counts are kept."""
    flow = StreamingFlow(spark, data_dir)
    runs = flow.layout.metrics("whole_input")
    with flow.lock():
        path = versioned.write_version(quality_reports.expectation_metrics(spark, data_dir).coalesce(1), runs,
                                       versioned.next_version(spark, runs))
    return spark.read.parquet(path)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue that repaired trades and customers add to silver, kept in silver's recovered_revenue.

    Repaired trades meet all customers, and valid trades only the repaired customers, so no revenue
    that silver has already is computed again. Rows that no repair helps go to silver's
    unrepaired_trades and unrepaired_customers.
    """
    flow = Flow(spark, data_dir)
    mended = repair.customers(flow.customers_all())
    everyone = flow.customers().withColumn("mended", F.lit(False)).unionByName(
        mended.withColumn("mended", F.lit(True)))
    by_trade = pricing.silver_revenue(
        repair.trades(flow.trades_all(), flow.feed("customer_feed")), flow.quotes(), everyone,
        flow.fee_rate, customer_extra=("mended",)).withColumn(
        "repaired", F.when(F.col("mended"), "both").otherwise("trade"))
    by_customer = pricing.silver_revenue(flow.trades(), flow.quotes(), mended, flow.fee_rate).withColumn(
        "repaired", F.lit("customer"))
    recovered = _replace(spark, data_dir, "silver", "recovered_revenue", by_trade.select(
        *RECOVERED_COLUMNS).unionByName(by_customer.select(*RECOVERED_COLUMNS)))

    code = F.when(F.col("source_feed") == "transaction_btc", "BTC").otherwise(
        repair.commodity_code(F.col("asset_code")))
    _quarantine(spark, data_dir, "unrepaired_trades", repair.still_broken(
        quality_reports.trade_quarantine(spark, data_dir), quality.trade_rules(), {
            "quantidade": F.col("quantidade"), "data_hora": parse_timestamp("data_hora_text"),
            "tipo_operacao": repair.plain_code(F.col("tipo_operacao")), "asset_symbol": code}))
    _quarantine(spark, data_dir, "unrepaired_customers", repair.still_broken(
        quality_reports.customer_quarantine(spark, data_dir), quality.customer_rules(), {
            "customer_id": F.col("customer_id"),
            "segmento": repair.valid_name(F.col("segmento"), quality.VALID_SEGMENTS),
            "pais": repair.valid_name(F.col("pais"), quality.VALID_COUNTRIES)}))
    return recovered


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behavioural cluster of every customer in every month, beside the one of the month before.

    The number of moves per month and pair of clusters is kept in gold's cluster_moves.
    """
    rows = history_reports.earning_rows(Flow(spark, data_dir))
    clustered = _replace(spark, data_dir, "gold", "customer_clusters", models.monthly_clusters(
        models.customer_months(rows)))
    _replace(spark, data_dir, "gold", "cluster_moves", models.cluster_moves(clustered))
    return clustered


def fee_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book the fees of trade deliveries that are new, with reversals for corrected trades, and return the
    append-only ledger."""
    return ledger_stream.refresh(StreamingFlow(spark, data_dir)).select(*ledger.COLUMNS)


def faulty_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue row priced with a faulty quote, beside the fee that the latest sound quote gives.

    The faulty quotes are kept in silver's faulty_quotes.
    """
    flow = Flow(spark, data_dir)
    judged = _replace(spark, data_dir, "silver", "judged_quotes", sound_quotes.judged(flow.quotes()))
    faulty = _replace(spark, data_dir, "silver", "faulty_quotes", judged.where("faulty").drop("faulty"))
    # Few quotes are faulty, so only their own hours are priced, not all revenue.
    distorted = pricing.silver_revenue(flow.trades(), faulty, flow.customers(), flow.fee_rate)
    columns = ["transaction_id", "cliente_id", "asset_symbol", "data_hora", "quantidade", "timestamp_cotacao",
               "preco_cotacao", "fee_revenue"]
    used = distorted.select("data_hora_aproximada", *columns).withColumnsRenamed(
        {"timestamp_cotacao": "used_time", "preco_cotacao": "used_price"})
    sound = asof.latest_quote_within(used, judged.where("not faulty"), keep_unpriced=True)
    return sound.withColumnsRenamed({"timestamp_cotacao": "sound_time", "preco_cotacao": "sound_preco"}).withColumnsRenamed(
        {"used_time": "timestamp_cotacao", "used_price": "preco_cotacao"}).select(
        *columns, "sound_preco",
        fee_revenue(gross_value(F.col("quantidade"), F.col("sound_preco")), flow.fee_rate).alias("sound_fee"))
