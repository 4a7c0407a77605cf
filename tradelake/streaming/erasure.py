"""Customers who asked to be erased.

The lakehouse keeps a checksum of each one's id, not the id itself. Rows that carry such an id are taken out
when the tables are rebuilt, and left out when they are delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import storage

# The columns that name a row's customer.
CUSTOMER_COLUMNS = ("customer_id", "cliente_id")
_ERASED = "_erased_customers"


def _mark(customer: Column) -> Column:
    return F.sha2(F.upper(F.trim(customer)), 256)


def _erased(rows: DataFrame, root: str) -> DataFrame | None:
    spark, path = rows.sparkSession, storage.join(root, _ERASED)
    return spark.read.schema("erased string").parquet(path) if storage.exists(spark, path) else None


def remember(customers: DataFrame, root: str) -> None:
    """Add customers to the list of those erased."""
    marks = customers.where("customer_id is not null").select(_mark(F.col("customer_id")).alias("erased")).distinct()
    known = _erased(customers, root)
    if known is not None:
        marks = marks.join(known, "erased", "left_anti")
    marks.write.mode("append").parquet(storage.join(root, _ERASED))


def without_erased(rows: DataFrame, root: str) -> DataFrame:
    """The rows without those of erased customers; of lines that could not be read, without those that hold
    an erased id as one of their fields."""
    erased = _erased(rows, root)
    if erased is not None and "raw_line" in rows.columns:
        fields = rows.select("raw_line", F.explode(F.split("raw_line", '[,"\\s]+')).alias("field"))
        named = fields.join(erased, _mark(F.col("field")) == erased["erased"], "left_semi").select("raw_line")
        return rows.join(named, "raw_line", "left_anti").select(rows.columns)
    own = [c for c in CUSTOMER_COLUMNS if c in rows.columns]
    return rows.join(erased, _mark(rows[own[0]]) == erased["erased"], "left_anti") if erased is not None and own else rows


def counted(table: DataFrame, root: str) -> tuple[int, int]:
    """All rows of a table, and those of erased customers. Rows are counted for each customer first, so that the
    table is read once and a checksum is made for each id instead of each row."""
    own, erased = [c for c in CUSTOMER_COLUMNS if c in table.columns], _erased(table, root)
    if erased is None or not own:
        return table.count(), 0
    customers = table.groupBy(F.col(own[0]).alias("customer")).agg(F.count(F.lit(1)).alias("rows"))
    found = customers.join(erased.distinct(), _mark(F.col("customer")) == F.col("erased"), "left").agg(
        F.sum("rows"), F.sum(F.when(F.col("erased").isNotNull(), F.col("rows")))).first()
    return found[0] or 0, found[1] or 0
