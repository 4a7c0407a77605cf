"""Data-quality reports: rule metrics, quarantines of rejected rows, duplicates, audits.

They read the same conformed (pre-rule) frames as silver, so a quarantine and its silver table
partition the input exactly: every row is either kept or quarantined with the rules it broke.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_timestamp
from ..functions.symbols import btc_feed_symbol, commodity_symbol, futures_symbol, unified_symbol
from ..operators import conform, quality
from .flow import Flow

_MICROS_PER_HOUR = 3_600_000_000
# A trade line imported more than this many days after it happened counts as late.
LATE_AFTER_DAYS = 7
# Shapes of a clear tax id: 14 digits, bare or punctuated as NN.NNN.NNN/NNNN-NN.
TAX_ID_SHAPE = r"^([0-9]{14}|[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2})$"


def _with_source(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("source_feed", F.lit(name))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows for each of the fifteen named rules, each counted on its own."""
    flow = Flow(spark, data_dir)
    parts = [
        quality.trade_rules().counts(flow.trades_all()),
        quality.quote_rules(conform.as_of_column(flow.as_of)).counts(flow.quotes_all()),
        quality.customer_rules().counts(flow.customers_all()),
        quality.revenue_rules().counts(flow.combinations()),
    ]
    return reduce(DataFrame.unionByName, parts)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected trade row of either feed with the names of the rules it broke."""
    flow = Flow(spark, data_dir)
    rules = quality.trade_rules()

    def side(feed: str, code: str, shaped: DataFrame) -> DataFrame:
        return rules.reject(shaped.select(
            F.lit(feed).alias("source_feed"), "transaction_id",
            F.col("data_hora").alias("data_hora_text"), F.col(code).alias("asset_code"),
            "quantidade", "tipo_operacao", "cliente_id", "arquivo_origem", "importado_em",
            parse_timestamp("data_hora").alias("data_hora"),
            (btc_feed_symbol(F.col(code)) if feed == "transaction_btc" else commodity_symbol(F.col(code)))
            .alias("asset_symbol")))

    out = side("transaction_btc", "ativo", flow.feed("transaction_btc")).unionByName(
        side("transaction_commodities", "commodity_code", flow.feed("transaction_commodities")))
    return out.select("source_feed", "transaction_id", "data_hora_text", "asset_code", "quantidade",
                      "tipo_operacao", "cliente_id", "arquivo_origem", "importado_em", "failed_rules")


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected quote row with the names of the rules it broke."""
    flow = Flow(spark, data_dir)
    rules = quality.quote_rules(conform.as_of_column(flow.as_of))

    def side(feed: str, symbol) -> DataFrame:
        shaped = flow.feed(feed).select(
            F.lit(feed).alias("source_feed"), "ativo", "preco", "moeda",
            F.col("horario_coleta").alias("horario_coleta_text"),
            parse_timestamp("horario_coleta").alias("horario_coleta"),
            F.col("ativo").alias("ativo_original"), symbol(F.col("ativo")).alias("asset_symbol"))
        return rules.reject(shaped)

    out = side("quotation_btc", btc_feed_symbol).unionByName(side("quotation_yfinance", futures_symbol))
    return out.select("source_feed", "ativo", "preco", "moeda", "horario_coleta_text", "failed_rules")


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected customer row, tax id hashed, with the names of the rules it broke."""
    flow = Flow(spark, data_dir)
    return (quality.customer_rules().reject(flow.customers_all())
            .select("customer_id", "customer_name", "documento_hash", "segmento", "pais", "estado",
                    "failed_rules"))


def revenue_rule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-quote-customer matches dropped by the revenue rules, chiefly quotes after the trade."""
    flow = Flow(spark, data_dir)
    return (quality.revenue_rules().reject(flow.combinations())
            .select("transaction_id", "cliente_id", "asset_symbol", "data_hora", "timestamp_cotacao",
                    "preco_cotacao", "failed_rules"))


def _raw_trades(flow: Flow) -> DataFrame:
    """All raw trade rows of both feeds in one shape, with their feed name."""
    btc = flow.feed("transaction_btc").select(
        F.lit("transaction_btc").alias("source_feed"), "transaction_id", "data_hora",
        F.col("ativo").alias("asset_code"), "quantidade", "tipo_operacao",
        F.lit(None).cast("string").alias("unidade"), "moeda", "cliente_id", "canal", "mercado",
        "arquivo_origem", "importado_em")
    com = flow.feed("transaction_commodities").select(
        F.lit("transaction_commodities").alias("source_feed"), "transaction_id", "data_hora",
        F.col("commodity_code").alias("asset_code"), "quantidade", "tipo_operacao", "unidade", "moeda",
        "cliente_id", "canal", "mercado", "arquivo_origem", "importado_em")
    return btc.unionByName(com)


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids delivered more than once, and whether the copies agree."""
    raw = _raw_trades(Flow(spark, data_dir))
    # Distinct full rows: collapse exact copies first (partial aggregation), then count.
    versions = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")))
    per_id = (versions.groupBy("source_feed", "transaction_id")
              .agg(F.sum("copies").cast("long").alias("row_count"),
                   F.count(F.lit(1)).alias("distinct_versions"),
                   F.min("importado_em").alias("first_importado_em"),
                   F.max("importado_em").alias("last_importado_em")))
    return (per_id.filter(F.col("row_count") > 1)
            .withColumn("differs", F.col("distinct_versions") > 1))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on several feed rows; ``valid_rows`` is the factor each of its trades is
    repeated by in the revenue fact."""
    flow = Flow(spark, data_dir)
    raw = flow.feed("customer_feed").filter(F.col("customer_id").isNotNull())
    valid = quality.customer_rules().passes()
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("copies").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_versions"),
                 F.sum(F.when(valid, F.col("copies")).otherwise(F.lit(0))).cast("long").alias("valid_rows"))
            .filter(F.col("row_count") > 1))


def import_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered trade file, how late its trades arrived after they happened."""
    raw = _raw_trades(Flow(spark, data_dir)).withColumn("t", parse_timestamp("data_hora"))
    lag_hours = (F.unix_micros("importado_em") - F.unix_micros("t")) / F.lit(_MICROS_PER_HOUR)
    late = F.col("importado_em") > F.col("t") + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    return (raw.groupBy("source_feed", "arquivo_origem")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("t").alias("timed_rows"),
                 F.min("t").alias("min_data_hora"),
                 F.max("t").alias("max_data_hora"),
                 F.max(lag_hours).alias("max_lag_hours"),
                 F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("late_rows"),
                 F.min("importado_em").alias("first_import"),
                 F.max("importado_em").alias("last_import")))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered trade file, the share of its rows the trade rules reject."""
    flow = Flow(spark, data_dir)
    rules = quality.trade_rules()
    btc = conform.btc_trades(flow.feed("transaction_btc")).withColumn("source_feed", F.lit("transaction_btc"))
    com = conform.commodity_trades(flow.feed("transaction_commodities")).withColumn(
        "source_feed", F.lit("transaction_commodities"))
    shaped = btc.unionByName(com)
    return (shaped.groupBy("source_feed", "arquivo_origem")
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(rules.passes()).cast("long").alias("valid_rows"))
            .withColumn("rejected_rows", F.col("raw_rows") - F.col("valid_rows"))
            .withColumn("rejected_share", F.col("rejected_rows") / F.col("raw_rows")))


def symbol_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and raw asset code: the per-feed symbol, the documented symbol, and whether they agree."""
    flow = Flow(spark, data_dir)
    mappers = [("transaction_btc", "ativo", btc_feed_symbol),
               ("transaction_commodities", "commodity_code", commodity_symbol),
               ("quotation_btc", "ativo", btc_feed_symbol),
               ("quotation_yfinance", "ativo", futures_symbol)]
    parts = []
    for feed, code, mapper in mappers:
        counts = flow.feed(feed).groupBy(F.col(code).alias("raw_code")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(
            F.lit(feed).alias("source_feed"), "raw_code",
            mapper(F.col("raw_code")).alias("feed_symbol"),
            unified_symbol(F.col("raw_code")).alias("documented_symbol"), "row_count"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("source_feed", "raw_code", "feed_symbol", "documented_symbol",
                      (F.col("feed_symbol") == F.col("documented_symbol")).alias("agree"), "row_count")


def pii_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every string column of the silver and gold outputs: values equal to a clear tax id of
    the customer feed, and values shaped like one.  Both are zero for a correct flow."""
    flow = Flow(spark, data_dir)
    tables = {
        "fact_transaction_assets": flow.trades(),
        "fact_quotation_assets": flow.quotes(),
        "dim_clientes": flow.customers(),
        "fact_transaction_revenue": flow.revenue(),
        "mostvaluableclient": flow.gold(sort=False),
    }
    cells = []
    for name, df in tables.items():
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not strings:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in strings])
        cells.append(df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("cell"))
                     .select("table_name", "cell.column_name", "cell.value"))
    values = reduce(DataFrame.unionByName, cells)
    documents = (flow.feed("customer_feed").select(F.col("documento").alias("value"))
                 .filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
                 .withColumn("is_clear", F.lit(True)))
    # Only values as long as some tax id can equal one. All others fold into one row per column
    # and task before the shuffle.
    lengths = documents.agg(F.collect_set(F.length("value"))).first()[0]
    shaped = F.count_if(F.col("value").rlike(TAX_ID_SHAPE))
    per_value = (values.groupBy("table_name", "column_name",
                                F.when(F.length("value").isin(lengths), F.col("value")).alias("value"))
                 .agg(F.count(F.lit(1)).alias("n"), shaped.alias("shaped")))
    return (per_value.join(documents, "value", "left").groupBy("table_name", "column_name")
            .agg(F.sum(F.when(F.col("is_clear"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("clear_matches"),
                 F.sum("shaped").cast("long").alias("shaped_values")))


def state_country_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid customer row flagged by whether its state belongs to its country."""
    flow = Flow(spark, data_dir)
    pairs = flow.feed("state_codes").select("pais", "estado", F.lit(True).alias("ok")).dropDuplicates(["pais", "estado"])
    return (flow.customers().join(pairs, ["pais", "estado"], "left")
            .select("customer_id", "customer_name", "pais", "estado",
                    F.coalesce("ok", F.lit(False)).alias("estado_valido")))
