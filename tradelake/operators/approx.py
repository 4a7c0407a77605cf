"""Approximate aggregates that stay cheap and mergeable at any scale.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): per-group sketches are small
  and can be unioned later (``hll_union_agg``) to estimate any union of groups.
* Quantiles use ``percentile_approx``, whose answers are input values with a rank error of at
  most ``n / accuracy``.
* Sampling is a Bernoulli draw per row from a seeded hash, so the same seed and input give
  the same sample regardless of partitioning or task retries.  Rows are first collapsed to
  (value, copies); each copy then gets its own hashed draw, which keeps identical rows
  independent as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^12 registers, about 1.6% relative standard error.
HLL_LG_K = 12
# Quantile accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000

_UNIT = float(2 ** 53)


def customer_sketch(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: a mergeable HyperLogLog sketch of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketches: Column) -> Column:
    """Aggregate: the distinct-count estimate of the union of several sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def quantiles(col: Column, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, probs, accuracy)


def _uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from the hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h % F.lit(2 ** 53)).cast("double")) / F.lit(_UNIT)


def bernoulli_sample_counts(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Collapse ``df`` to one row per distinct ``keys`` with ``copies`` and ``sampled``: how many
    of the copies a per-row Bernoulli(fraction) draw keeps."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("copies").cast("int")), F.lit(0).cast("long"),
        lambda acc, i: acc + F.when(_uniform(seed, *[F.col(k) for k in keys], i) < F.lit(fraction), 1).otherwise(0))
    return grouped.withColumn("sampled", draws)
