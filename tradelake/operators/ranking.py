"""Exact competition ranks computed without moving a whole table into one task.

``rank = 1 + number of rows with a strictly better value`` only depends on how many rows hold
each value.  So the table is first collapsed to one row per distinct value (partial
aggregation, skew-proof), ranks are computed on that frequency table and joined back.

* ``frequency_rank`` orders the frequency table with one window.  Use it for count-valued
  measures: ``d`` distinct positive counts need at least ``1 + 2 + ... + d`` underlying rows,
  so ``d <= sqrt(2 * rows)`` and the window stays small at any scale (within each partition
  key when one is given).
* ``count_strictly_less`` handles measures with unboundedly many distinct values (money sums):
  Spark deals the distinct values out by ranges, each range is ordered in its own task, and range
  totals (one row per range) supply the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.lakehouse import reliable_checkpoint

_ROWS = "__rows"


def _null_safe_join(df: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    renamed = ranks.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in ranks.columns if c not in keys])
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = part if cond is None else cond & part
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__k_{k}" for k in keys])


def frequency_rank(df: DataFrame, value: str, out: str, descending: bool = True,
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = 1 + rows (within ``partition_by``) whose ``value`` is strictly better
    (larger when ``descending``, smaller otherwise).  Ties share a rank and leave gaps."""
    freq = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias(_ROWS))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(*partition_by, value,
                        (F.coalesce(F.sum(_ROWS).over(before), F.lit(0)) + 1).cast("long").alias(out))
    return _null_safe_join(df, ranks, [*partition_by, value])


def count_strictly_less(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = number of rows whose non-NULL ``value`` is strictly smaller."""
    freq = (df.filter(F.col(value).isNotNull())
            .groupBy(value).agg(F.count(F.lit(1)).alias(_ROWS)))
    # Kept, so that every later step sees the same ranges.
    ranged = reliable_checkpoint(
        freq.repartitionByRange(F.col(value).asc()).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the running total gives each range its offset.
    offsets = ranged.groupBy("__range").agg(F.sum(_ROWS).alias("__range_rows")).select(
        "__range", F.coalesce(F.sum("__range_rows").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__range").orderBy(F.col(value).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (ranged.withColumn("__local", F.coalesce(F.sum(_ROWS).over(within), F.lit(0)))
             .join(offsets, "__range")
             .select(value, (F.col("__offset") + F.col("__local")).cast("long").alias(out)))
    return _null_safe_join(df, ranks, [value])
