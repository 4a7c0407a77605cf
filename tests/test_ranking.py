"""Distributed rank operators against a brute-force count, on small generated tables with ties."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tradelake.operators.ranking import count_strictly_less, frequency_rank
from tradelake.operators.segmentation import top_n


def brute_rank(values, descending):
    return [1 + sum((w > v) if descending else (w < v) for w in values) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=6), min_size=1, max_size=30))
def test_frequency_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rank for r in frequency_rank(df, "v", "rank", descending=True).collect()}
    assert [got[i] for i in range(len(values))] == brute_rank(values, True)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=1, max_size=40))
def test_count_strictly_less_with_many_ranges(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.below for r in count_strictly_less(df, "v", "below").collect()}
    assert [got[i] for i in range(len(values))] == [sum(w < v for w in values) for v in values]


def test_top_n_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "cliente_id string, total_transacoes long")
    rows = top_n(df, 3, "total_transacoes").orderBy("position").collect()
    assert [(r.position, r.cliente_id) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]
