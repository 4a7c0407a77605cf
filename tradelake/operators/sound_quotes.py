"""Quotes whose price can't belong to their asset, told by the median price around them.

Quotes are few for each asset and hour but cover years, so an asset's quotes are cut into stretches as
long as the window. Each stretch is judged by itself, together with its two neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR, WINDOW_HOURS = 1.5, 12
_QUOTE = ["asset_symbol", "data_hora_aproximada", "horario_coleta", "preco"]


def judged(quotes: DataFrame, factor: float = FACTOR, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Each quote with ``median_preco`` and ``faulty``.

    The median is that of all quotes of the asset at most ``window_hours`` before or after, repeated rows
    counted each time. A price is faulty if it is more than ``factor`` times the median or less than the
    median divided by ``factor``.
    """
    stretch = F.floor(F.unix_seconds("horario_coleta") / (window_hours * 3600))
    # Repeated rows are counted, not carried: a quote delivered a million times is one row here.
    counted = quotes.groupBy(*_QUOTE).agg(F.count(F.lit(1)).alias("copies")).withColumn("stretch", stretch)
    spread = counted.withColumn("part", F.explode(F.array(*[F.col("stretch") + n for n in (-1, 0, 1)])))
    median = F.expr(f"""percentile(preco, 0.5, copies) OVER (
        PARTITION BY asset_symbol, part ORDER BY horario_coleta
        RANGE BETWEEN INTERVAL '{window_hours}' HOUR PRECEDING AND INTERVAL '{window_hours}' HOUR FOLLOWING)""")
    price = F.col("preco")
    return (spread.withColumn("median_preco", median).where("part = stretch")
            .withColumn("faulty", (price > factor * F.col("median_preco")) | (price < F.col("median_preco") / factor))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*_QUOTE, "median_preco", "faulty"))
