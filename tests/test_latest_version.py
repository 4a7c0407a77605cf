"""The keyed latest-version table does not depend on how deliveries are batched or ordered,
and merging the same batch twice changes nothing."""

from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.operators import latest
from tradelake.plans.flow import Flow


def rows_of(df):
    return sorted(tuple(r) for r in latest.current_rows(df).collect())


def test_batches_in_any_order_and_repeats(spark):
    flow = Flow(spark, data_dir("odd"))
    rows = latest.delivery_rows(flow.feed("transaction_btc"), flow.feed("transaction_commodities"))
    month = F.month("importado_em")
    batches = [rows.filter(month <= 4), rows.filter((month > 4) & (month <= 8)), rows.filter(month > 8)]
    one_shot = rows_of(latest.merge(None, rows))

    forward = None
    for batch in batches:
        forward = latest.merge(forward, batch)
    backward = None
    for batch in reversed(batches):
        backward = latest.merge(backward, batch)
    assert rows_of(forward) == one_shot
    assert rows_of(backward) == one_shot
    assert rows_of(latest.merge(forward, batches[1])) == one_shot


def test_later_delivery_wins_and_versions_count(spark):
    flow = Flow(spark, data_dir("odd"))
    rows = latest.delivery_rows(flow.feed("transaction_btc"), flow.feed("transaction_commodities"))
    current = latest.current_rows(latest.merge(None, rows))
    expected = (rows.groupBy("source_feed", "transaction_id")
                .agg(F.max("importado_em").alias("last"), F.countDistinct("importado_em").alias("n")))
    joined = current.join(expected, ["source_feed", "transaction_id"])
    assert joined.count() == current.count() == expected.count()
    assert joined.filter((F.col("importado_em") != F.col("last")) | (F.col("versions") != F.col("n"))).count() == 0
