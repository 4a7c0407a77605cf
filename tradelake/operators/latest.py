"""Current state of each trade id: a later delivery replaces an earlier one.

The keyed table keeps, per (source_feed, transaction_id), the delivery with the latest
``importado_em`` and the sorted set of import times seen (deliveries per id are few, so the
set is small).  Merging is associative, commutative and idempotent — the merge of a batch is
a ``max`` and a set union per key — so batches can arrive in any order, and merging one twice
changes nothing.  Both are one ``groupBy`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["source_feed", "transaction_id"]
VALUE_COLUMNS = ["importado_em", "data_hora", "asset_code", "quantidade", "tipo_operacao", "cliente_id"]


def delivery_rows(btc: DataFrame, commodities: DataFrame) -> DataFrame:
    """Raw trade rows of both feeds in one shape, values as given."""
    def shape(df: DataFrame, feed: str, code: str) -> DataFrame:
        return df.select(F.lit(feed).alias("source_feed"), "transaction_id", "data_hora",
                         F.col(code).alias("asset_code"), "quantidade", "tipo_operacao", "cliente_id",
                         "importado_em")
    return shape(btc, "transaction_btc", "ativo").unionByName(
        shape(commodities, "transaction_commodities", "commodity_code"))


def as_state(rows: DataFrame) -> DataFrame:
    """Delivery rows collapsed to the keyed state."""
    return rows.groupBy(*KEY).agg(
        F.max(F.struct(*VALUE_COLUMNS)).alias("latest"),
        F.array_sort(F.collect_set("importado_em")).alias("import_times"))


def merge(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The state after merging a batch of delivery rows."""
    incoming = as_state(rows)
    if state is None:
        return incoming
    both = state.select(*KEY, "latest", "import_times").unionByName(incoming)
    return both.groupBy(*KEY).agg(
        F.max("latest").alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("import_times")))).alias("import_times"))


def current_rows(state: DataFrame) -> DataFrame:
    return state.select(*KEY, "latest.data_hora", "latest.asset_code", "latest.quantidade",
                        "latest.tipo_operacao", "latest.cliente_id", "latest.importado_em",
                        F.size("import_times").cast("long").alias("versions"))
