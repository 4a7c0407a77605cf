"""As-of join of trades to the latest earlier quote of their asset, within a maximum age.

Spark has no as-of join, so it is composed from an equi-join.  Quotes are summarised per
(symbol, hour): the (time, price) pairs inside the hour and the latest quote before the hour
starts.  A trade joins the summary of its own hour and takes the latest in-hour quote at or
before it, else the carried-over one, if it is recent enough.  A quote is carried over only up to
the next hour with quotes or its maximum age, so the summary is bounded by the quotes; the trade
side is read once and never grouped or searched row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEYS = ["asset_symbol", "data_hora_aproximada"]


def hourly_quote_index(quotes: DataFrame, max_age_hours: int) -> DataFrame:
    """Per (symbol, hour) that a quote can price: ``in_hour`` = sorted (time, price) pairs of the
    hour (NULL when none) and ``before`` = latest (time, highest price) strictly before the hour."""
    pairs = quotes.select(*_KEYS, F.struct(F.col("horario_coleta").alias("t"), F.col("preco").alias("p")).alias("q"))
    by_hour = Window.partitionBy("asset_symbol").orderBy("data_hora_aproximada")
    hour, one = F.col("data_hora_aproximada"), F.expr("INTERVAL 1 HOUR")
    oldest_use = hour + F.make_dt_interval(hours=F.lit(max_age_hours))
    per_hour = (pairs.groupBy(*_KEYS).agg(F.array_sort(F.collect_list("q")).alias("in_hour"), F.max("q").alias("last"))
                .withColumn("earlier", F.lag("last").over(by_hour))
                .withColumn("until", F.least(F.lead(hour).over(by_hour) - one, oldest_use)))
    spread = per_hour.select("asset_symbol", "in_hour", "last", "earlier",
                             F.posexplode(F.sequence(hour, "until", one)).alias("later", "data_hora_aproximada"))
    own = F.col("later") == 0
    return spread.select(*_KEYS, F.when(own, F.col("in_hour")).alias("in_hour"),
                         F.when(own, F.col("earlier")).otherwise(F.col("last")).alias("before"))


def latest_quote_within(trades: DataFrame, quotes: DataFrame, max_age_hours: int = 24,
                        keep_unpriced: bool = False) -> DataFrame:
    """Trades (all columns kept) with ``preco_cotacao`` and ``timestamp_cotacao`` of the latest
    quote at or before ``data_hora`` and at most ``max_age_hours`` older; trades without one
    are dropped, or have NULLs there with ``keep_unpriced``."""
    joined = trades.join(hourly_quote_index(quotes, max_age_hours), _KEYS, "left" if keep_unpriced else "inner")
    eligible = F.filter(F.col("in_hour"), lambda q: q["t"] <= F.col("data_hora"))
    best_in_hour = F.array_max(eligible)
    chosen = F.coalesce(best_in_hour, F.col("before"))
    oldest = F.col("data_hora") - F.make_dt_interval(hours=F.lit(max_age_hours))
    found = joined.withColumn("__q", F.when(chosen["t"] >= oldest, chosen))
    return ((found if keep_unpriced else found.filter(F.col("__q").isNotNull()))
            .withColumn("preco_cotacao", F.col("__q.p"))
            .withColumn("timestamp_cotacao", F.col("__q.t"))
            .drop("__q", "in_hour", "before"))
