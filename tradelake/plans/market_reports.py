"""Trade and quote reports: volumes, positions, price series, coverage and the as-of join.

Quote-side work is bounded by the calendar (symbols x hours); trade-side work is one
aggregation or one equi-join against per-hour quote summaries, never a per-trade search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import money_sum, utc_date
from ..functions.symbols import VALID_SYMBOLS
from ..operators import asof, pricing
from .flow import Flow

_MICROS_PER_HOUR = 3_600_000_000
# Unit each commodity is quoted in.
EXPECTED_UNITS = {"GOLD": "oz", "SILVER": "oz", "OIL": "bbl"}


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_HOUR)


def buy_sell_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance between quantity bought and sold per asset, between -1 and 1."""
    trades = Flow(spark, data_dir).trades()
    side = F.col("tipo_operacao")
    return (trades.groupBy("asset_symbol", utc_date("data_hora").alias("trade_date"))
            .agg(money_sum(F.when(side == "COMPRA", F.col("quantidade")).otherwise(F.lit(0.0))).alias("buy_qty"),
                 money_sum(F.when(side == "VENDA", F.col("quantidade")).otherwise(F.lit(0.0))).alias("sell_qty"),
                 F.count(F.lit(1)).alias("trade_rows"))
            .select("asset_symbol", "trade_date", "buy_qty", "sell_qty",
                    ((F.col("buy_qty") - F.col("sell_qty")) / (F.col("buy_qty") + F.col("sell_qty"))).alias("imbalance"),
                    "trade_rows"))


def hourly_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and quantity per asset and clock hour, the grain on which trades meet quotes."""
    trades = Flow(spark, data_dir).trades()
    side = F.col("tipo_operacao")
    return (trades.groupBy("asset_symbol", "data_hora_aproximada")
            .agg(F.count(F.lit(1)).alias("trade_rows"),
                 F.count_if(side == "COMPRA").cast("long").alias("buy_rows"),
                 F.count_if(side == "VENDA").cast("long").alias("sell_rows"),
                 money_sum(F.col("quantidade")).alias("quantity_total"),
                 F.countDistinct("cliente_id").alias("distinct_customers")))


def customer_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and asset, quantity bought, sold and held net, from valid trades."""
    trades = Flow(spark, data_dir).trades()
    side = F.col("tipo_operacao")
    return (trades.groupBy("cliente_id", "asset_symbol")
            .agg(money_sum(F.when(side == "COMPRA", F.col("quantidade")).otherwise(F.lit(0.0))).alias("bought_qty"),
                 money_sum(F.when(side == "VENDA", F.col("quantidade")).otherwise(F.lit(0.0))).alias("sold_qty"),
                 F.sum(F.when(side == "COMPRA", F.col("quantidade")).otherwise(-F.col("quantidade"))
                       .cast("decimal(38,18)")).cast("double").alias("net_qty"),
                 F.count(F.lit(1)).alias("trade_rows"),
                 F.max("data_hora").alias("last_trade"))
            .select("cliente_id", "asset_symbol", "bought_qty", "sold_qty", "net_qty", "trade_rows", "last_trade"))


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether valid commodity trades carry the unit their commodity is quoted in."""
    trades = Flow(spark, data_dir).trades().filter(F.col("asset_symbol") != "BTC")
    expected = F.create_map(*[F.lit(x) for kv in EXPECTED_UNITS.items() for x in kv])[F.col("asset_symbol")]
    return (trades.groupBy("asset_symbol", "unidade")
            .agg(F.count(F.lit(1)).alias("trade_rows"), money_sum(F.col("quantidade")).alias("quantity_total"))
            .select("asset_symbol", "unidade", expected.alias("expected_unit"),
                    F.coalesce(F.col("unidade") == expected, F.lit(False)).alias("consistent"),
                    "trade_rows", "quantity_total"))


def quote_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close per asset from the validated quotes."""
    quotes = Flow(spark, data_dir).quotes()
    return (quotes.groupBy("asset_symbol", utc_date("horario_coleta").alias("quote_date"))
            .agg(F.min(F.struct("horario_coleta", "preco")).alias("first"),
                 F.max("preco").alias("high"), F.min("preco").alias("low"),
                 F.max(F.struct("horario_coleta", "preco")).alias("last"),
                 F.count(F.lit(1)).alias("quote_rows"))
            .select("asset_symbol", "quote_date", F.col("first.preco").alias("open"), "high", "low",
                    F.col("last.preco").alias("close"), "quote_rows"))


def quote_fanout_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-hours with more than one valid quote, which multiply revenue rows."""
    quotes = Flow(spark, data_dir).quotes()
    return (quotes.groupBy("asset_symbol", "data_hora_aproximada")
            .agg(F.count(F.lit(1)).alias("quote_rows"),
                 F.countDistinct("horario_coleta").alias("distinct_times"),
                 F.min("preco").alias("min_preco"), F.max("preco").alias("max_preco"),
                 F.countDistinct("horario_coleta", "preco", "moeda", "ativo_original").alias("distinct_rows"))
            .filter(F.col("quote_rows") > 1)
            .select("asset_symbol", "data_hora_aproximada", "quote_rows", "distinct_times", "min_preco",
                    "max_preco", (F.col("quote_rows") - F.col("distinct_rows")).alias("exact_repeats")))


def _hourly_close(quotes: DataFrame) -> DataFrame:
    """Per traded symbol and hour: the latest quote time in the hour and the highest price at it."""
    return (quotes.filter(F.col("asset_symbol").isin(*VALID_SYMBOLS))
            .groupBy("asset_symbol", "data_hora_aproximada")
            .agg(F.max(F.struct("horario_coleta", "preco")).alias("last")))


def quote_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-to-hour returns per asset.  The window runs over one row per symbol-hour."""
    closes = _hourly_close(Flow(spark, data_dir).quotes()).select(
        "asset_symbol", "data_hora_aproximada", F.col("last.preco").alias("close"))
    w = Window.partitionBy("asset_symbol").orderBy("data_hora_aproximada")
    prev_hour = F.lag("data_hora_aproximada").over(w)
    prev_close = F.lag("close").over(w)
    return closes.select("asset_symbol", "data_hora_aproximada", "close",
                         prev_hour.alias("prev_hour"),
                         _hours_between(F.col("data_hora_aproximada"), prev_hour).cast("long").alias("gap_hours"),
                         (F.col("close") / prev_close - F.lit(1.0)).alias("return"))


def quote_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete hourly price series per asset, carrying the last price into hours without quotes.

    The hour grid spans each symbol's first to last quoted hour; the fill is a running
    ``max`` of (time, price) over that grid, so it runs over one row per symbol-hour.
    """
    closes = _hourly_close(Flow(spark, data_dir).quotes())
    spans = closes.groupBy("asset_symbol").agg(F.min("data_hora_aproximada").alias("lo"),
                                                F.max("data_hora_aproximada").alias("hi"))
    grid = spans.select("asset_symbol", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(closes.withColumnRenamed("data_hora_aproximada", "hour"), ["asset_symbol", "hour"], "left")
    w = Window.partitionBy("asset_symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.max("last").over(w)
    hour_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    return (filled.select("asset_symbol", "hour", F.col("last").isNull().alias("filled"), source.alias("src"))
            .select("asset_symbol", "hour", F.col("src.preco").alias("price"),
                    F.col("src.horario_coleta").alias("source_time"), "filled",
                    _hours_between(hour_end, F.col("src.horario_coleta")).alias("age_hours")))


def _earliest_quote_per_hour(quotes: DataFrame) -> DataFrame:
    return (quotes.groupBy("asset_symbol", "data_hora_aproximada")
            .agg(F.min("horario_coleta").alias("first_quote")))


def unmatched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades no quote can price, and whether their hour had no quote or only later ones."""
    flow = Flow(spark, data_dir)
    first = _earliest_quote_per_hour(flow.quotes())
    joined = flow.trades().join(first, pricing.PRICE_KEYS, "left")
    unmatched = joined.filter(F.col("first_quote").isNull() | (F.col("first_quote") > F.col("data_hora")))
    return unmatched.select("transaction_id", "asset_symbol", "data_hora", "data_hora_aproximada", "cliente_id",
                            F.when(F.col("first_quote").isNull(), F.lit("no_quote_in_hour"))
                            .otherwise(F.lit("only_later_quotes")).alias("reason"))


def quote_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-hours with valid trades but no valid quote at all."""
    flow = Flow(spark, data_dir)
    hours = (flow.trades().groupBy("asset_symbol", "data_hora_aproximada")
             .agg(F.count(F.lit(1)).alias("trade_rows"), F.countDistinct("cliente_id").alias("distinct_customers")))
    quoted = flow.quotes().select(*pricing.PRICE_KEYS).distinct()
    return hours.join(quoted, pricing.PRICE_KEYS, "left_anti")


def orphan_trade_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced trades lost because their customer id is unknown or the customer was rejected."""
    flow = Flow(spark, data_dir)
    first = _earliest_quote_per_hour(flow.quotes())
    priced = (flow.trades().join(first, pricing.PRICE_KEYS, "inner")
              .filter(F.col("first_quote") <= F.col("data_hora")))
    valid_ids = flow.customers().select(F.col("customer_id").alias("cliente_id")).distinct()
    # Counted before the lookup, so that a customer with many trades is one row in it.
    counts = (priced.groupBy("cliente_id").agg(F.count(F.lit(1)).alias("trade_rows"))
              .join(valid_ids, "cliente_id", "left_anti"))
    known = (flow.feed("customer_feed").select(F.col("customer_id").alias("cliente_id"))
             .filter(F.col("cliente_id").isNotNull()).distinct().withColumn("known", F.lit(True)))
    return (counts.join(known, "cliente_id", "left")
            .select("cliente_id",
                    F.when(F.col("known"), F.lit("rejected")).otherwise(F.lit("unknown")).alias("reason"),
                    "trade_rows"))


def asof_price_join(spark: SparkSession, data_dir: str, max_age_hours: int = 24) -> DataFrame:
    """Each valid trade priced once, with the latest earlier quote of its asset within a day."""
    flow = Flow(spark, data_dir)
    priced = asof.latest_quote_within(flow.trades(), flow.quotes(), max_age_hours)
    customers = pricing.customer_side(flow.customers())
    joined = priced.join(customers, priced["cliente_id"] == customers["customer_id"], "inner")
    gross = F.col("quantidade") * F.col("preco_cotacao")
    return joined.select("transaction_id", "cliente_id", "asset_symbol", "data_hora", "preco_cotacao",
                         "timestamp_cotacao", gross.alias("gross_value"),
                         (gross * F.lit(flow.fee_rate)).alias("fee_revenue"))
