"""Customer segmentation reports built on the gold ranking and the revenue fact.

Ranks and scores use the exact distributed rank operators of ``operators.ranking``; per-customer
windows only run over pre-aggregated rows (one per customer and day or month), so their size
is bounded by the calendar, not by how much a customer trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import lookback_cutoff, money_sum, utc_date, utc_month
from ..operators import segmentation
from ..operators.ranking import count_strictly_less, frequency_rank
from ..sources.lakehouse import reliable_checkpoint
from .flow import Flow

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
INACTIVE_LABEL = "Inativo"


def _whole_days(later: Column, earlier: Column) -> Column:
    """Whole days (floored) from ``earlier`` to ``later``."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY)).cast("long")


def top_customers(spark: SparkSession, data_dir: str, n: int = 20, metric: str = "total_transacoes") -> DataFrame:
    """The ``n`` most active customers, for priority service."""
    gold = Flow(spark, data_dir).gold(sort=False)
    return segmentation.top_n(gold, n, metric, largest=True).select(
        "position", "cliente_id", "total_transacoes", "valor_total", "comissao_total",
        "transacoes_ultimos_30_dias", "ranking_por_transacoes", "classificacao_cliente")


def at_risk_customers(spark: SparkSession, data_dir: str, n: int = 50, metric: str = "total_transacoes") -> DataFrame:
    """The ``n`` least active customers that have revenue, as churn risks."""
    gold = Flow(spark, data_dir).gold(sort=False)
    return segmentation.top_n(gold, n, metric, largest=False).select(
        "position", "cliente_id", "total_transacoes", "valor_total", "comissao_total",
        "transacoes_ultimos_30_dias", "ultima_transacao")


def top_customers_by_fees(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` customers that brought the most fee revenue, with their share of all fees."""
    gold = Flow(spark, data_dir).gold(sort=False)
    total = gold.select(money_sum(F.col("comissao_total"))).scalar()
    return (segmentation.top_n(gold, n, "comissao_total", largest=True)
            .withColumn("fee_share", F.col("comissao_total") / total)
            .select("position", "cliente_id", "comissao_total", "fee_share", "valor_total",
                    "total_transacoes", "classificacao_cliente"))


def segment_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, trades and fees per ranking label."""
    gold = Flow(spark, data_dir).gold(sort=False)
    total = gold.select(money_sum(F.col("comissao_total"))).scalar()
    return (gold.groupBy("classificacao_cliente")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_transacoes").cast("long").alias("transactions"),
                 money_sum(F.col("comissao_total")).alias("fee_total"))
            .withColumn("fee_share", F.col("fee_total") / total))


def customer_rfm_scores(spark: SparkSession, data_dir: str, scores: int = 5) -> DataFrame:
    """Recency, frequency and fee-value scores 1..5 per customer, and their three-digit code.

    A score is ``1 + floor(5 * S / N)`` where ``S`` counts customers with a strictly worse
    value, so equal values share a score.
    """
    flow = Flow(spark, data_dir)
    revenue = flow.priced()
    gold = segmentation.customer_summary(revenue)
    anchor = segmentation.latest_trade_time(revenue)
    base = gold.select("cliente_id",
                       _whole_days(anchor, F.col("ultima_transacao")).alias("recency_days"),
                       F.col("total_transacoes").alias("frequency"),
                       F.col("comissao_total").alias("monetary"))
    # One row per customer, read by five later passes: materialise it once.
    base = reliable_checkpoint(base)
    n_customers = base.count()
    # Strictly larger recency: rank ascending by 'recency desc' minus one.
    scored = frequency_rank(base, "recency_days", "__r_rank", descending=True)
    scored = frequency_rank(scored, "frequency", "__f_rank", descending=False)
    scored = count_strictly_less(scored, "monetary", "__m_below")

    def score(below: Column) -> Column:
        return (F.lit(1) + F.floor(F.lit(scores) * below / F.lit(n_customers))).cast("int")

    return scored.select(
        "cliente_id", "recency_days", "frequency", "monetary",
        score(F.col("__r_rank") - 1).alias("r_score"),
        score(F.col("__f_rank") - 1).alias("f_score"),
        score(F.col("__m_below")).alias("m_score"),
    ).withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                      F.col("m_score").cast("string")))


def inactive_customers(spark: SparkSession, data_dir: str, days: int = segmentation.RECENT_DAYS) -> DataFrame:
    """Valid customers with no priced trade in the last ``days`` days, never-traded included."""
    flow = Flow(spark, data_dir)
    revenue = flow.priced()
    anchor = segmentation.latest_trade_time(revenue)
    cutoff = lookback_cutoff(anchor, days)
    activity = (revenue.groupBy("cliente_id")
                .agg(F.max("data_hora").alias("last_trade"), F.count(F.lit(1)).alias("revenue_rows")))
    ids = flow.customers().select("customer_id").distinct()
    joined = ids.join(activity, ids["customer_id"] == activity["cliente_id"], "left")
    return (joined.filter(F.col("last_trade").isNull() | (F.col("last_trade") < cutoff))
            .select("customer_id", "last_trade",
                    F.coalesce("revenue_rows", F.lit(0)).cast("long").alias("revenue_rows"),
                    _whole_days(anchor, F.col("last_trade")).alias("days_since_last")))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per valid customer: its dimension rows, trading summary and tier."""
    flow = Flow(spark, data_dir)
    revenue = flow.priced()
    dims = (flow.customers().groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("customer_rows"),
                 F.array_sort(F.collect_set("segmento")).alias("segmentos"),
                 F.array_sort(F.collect_set("pais")).alias("paises")))
    gold = segmentation.customer_ranking(revenue, sort=False).select(
        "cliente_id", "total_transacoes", "comissao_total", "classificacao_cliente", "ultima_transacao")
    favourite = (revenue.groupBy("cliente_id", "asset_symbol").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("cliente_id")
                 .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("asset_symbol"))).alias("best"))
                 .select(F.col("cliente_id").alias("fav_id"), F.col("best.asset_symbol").alias("favourite_asset")))
    out = (dims.join(gold, dims["customer_id"] == gold["cliente_id"], "left")
           .join(favourite, dims["customer_id"] == favourite["fav_id"], "left"))
    return out.select("customer_id", "customer_rows", "segmentos", "paises",
                      F.coalesce("total_transacoes", F.lit(0)).cast("long").alias("total_transacoes"),
                      F.coalesce("comissao_total", F.lit(0.0)).alias("comissao_total"),
                      "classificacao_cliente", "ultima_transacao", "favourite_asset")


def _monthly_ranking(revenue: DataFrame) -> DataFrame:
    monthly = (revenue.groupBy(utc_month("data_hora").alias("month"), "cliente_id")
               .agg(F.count(F.lit(1)).alias("total_transacoes"),
                    money_sum(F.col("fee_revenue")).alias("comissao_total")))
    ranked = frequency_rank(monthly, "total_transacoes", "ranking_por_transacoes", descending=True,
                            partition_by=("month",))
    return ranked.select("month", "cliente_id", "total_transacoes", "comissao_total",
                         "ranking_por_transacoes",
                         segmentation.tier_label(F.col("ranking_por_transacoes")).alias("classificacao_cliente"))


def monthly_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking and Top 1/2/3 labels computed within each calendar month."""
    return _monthly_ranking(Flow(spark, data_dir).priced())


def tier_changes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month moves of each customer between Top 1/2/3, Outros and inactive."""
    revenue = Flow(spark, data_dir).priced()
    monthly = _monthly_ranking(revenue).select("month", "cliente_id", "classificacao_cliente")
    last_month = revenue.select(F.max(utc_month("data_hora"))).scalar()
    spans = monthly.groupBy("cliente_id").agg(F.min("month").alias("first_month"))
    calendar = spans.select("cliente_id", F.explode(
        F.sequence(F.col("first_month"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    labelled = (calendar.join(monthly, ["cliente_id", "month"], "left")
                .select("cliente_id", "month",
                        F.coalesce("classificacao_cliente", F.lit(INACTIVE_LABEL)).alias("label")))
    prev = F.lag("label").over(Window.partitionBy("cliente_id").orderBy("month"))
    return (labelled.withColumn("previous_label", prev)
            .filter(F.col("previous_label").isNotNull() & (F.col("previous_label") != F.col("label")))
            .select("cliente_id", "month", "previous_label", F.col("label").alias("new_label")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first priced trade."""
    revenue = Flow(spark, data_dir).priced()
    active = revenue.select("cliente_id", utc_month("data_hora").alias("month")).distinct()
    cohorts = active.groupBy("cliente_id").agg(F.min("month").alias("cohort_month"))
    last_month = revenue.select(F.max(utc_month("data_hora"))).scalar()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))).alias("months_since"))
    counts = (active.join(cohorts, "cliente_id")
              .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return (grid.join(counts, ["cohort_month", "months_since"], "left")
            .select("cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                    F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"))
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def customer_trade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, mean and latest pause between a customer's distinct priced-trade times, in hours."""
    return trade_gaps(Flow(spark, data_dir).priced())


def trade_gaps(revenue: DataFrame) -> DataFrame:
    """Per customer: distinct trade times and the longest, mean and latest gap between them.

    Gaps inside a day are found per (customer, day); gaps across days join each day's first
    time to the previous active day's last time.  No step orders all of a customer's trades in
    one task, so a customer holding a third of all trades still splits into per-day groups.
    """
    times = revenue.select("cliente_id", "data_hora").distinct().withColumn("day", utc_date("data_hora"))
    in_day = Window.partitionBy("cliente_id", "day").orderBy("data_hora")
    gaps = times.withColumn("gap", (F.unix_micros("data_hora") - F.unix_micros(F.lag("data_hora").over(in_day)))
                            / F.lit(_MICROS_PER_HOUR))
    days = (gaps.groupBy("cliente_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("data_hora").alias("first_t"),
                 F.max("data_hora").alias("last_t"), F.max("gap").alias("max_in"),
                 F.sum("gap").alias("sum_in"),
                 F.max_by("gap", "data_hora").alias("last_in")))
    across = Window.partitionBy("cliente_id").orderBy("day")
    days = days.withColumn("cross", (F.unix_micros("first_t") - F.unix_micros(F.lag("last_t").over(across)))
                           / F.lit(_MICROS_PER_HOUR))
    # The gap ending at a day's last time: inside the day when it has two times, else across.
    days = days.withColumn("ending_gap", F.when(F.col("n") >= 2, F.col("last_in")).otherwise(F.col("cross")))
    out = (days.groupBy("cliente_id")
           .agg(F.sum("n").cast("long").alias("distinct_times"),
                F.greatest(F.max("max_in"), F.max("cross")).alias("max_gap_hours"),
                (F.coalesce(F.sum("sum_in"), F.lit(0.0)) + F.coalesce(F.sum("cross"), F.lit(0.0))).alias("gap_sum"),
                F.max_by("ending_gap", "day").alias("last_gap_hours")))
    many = F.col("distinct_times") >= 2
    return out.select("cliente_id", "distinct_times",
                      F.when(many, F.col("max_gap_hours")).alias("max_gap_hours"),
                      F.when(many, F.col("gap_sum") / (F.col("distinct_times") - 1)).alias("mean_gap_hours"),
                      F.when(many, F.col("last_gap_hours")).alias("last_gap_hours"))
