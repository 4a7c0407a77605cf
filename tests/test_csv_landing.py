"""CSV landing keeps every value: rows below are made up for the test and deliberately awkward
(commas, quotes, line breaks, empty text versus NULL, padding, accents, long text)."""

import datetime as dt
import tempfile

from tradelake import schemas
from tradelake.sources.csv_landing import CSV_OPTIONS, ingest_csv, stored_schema

ROWS = [
    ("T-1", "2024-01-01 10:00:00+00:00", "BTC", 0.12345678, "VENDA", "USD", "C1", "ONLINE", "US",
     'planilha "final", v2.xlsx', dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
    ("T-2", "", None, None, "  COMPRA ", "", "C2", None, "BR", "linha1\nlinha2",
     dt.datetime(2024, 6, 1, 0, 0, 0, 1)),
    ("T-3", None, "btc", 1e-8, "VENDA", "usd", "Cãé", "DISTRIB", "EU", "x" * 5000,
     dt.datetime(2024, 12, 31, 23, 59, 59, 999999)),
]


def test_round_trip_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    source = spark.createDataFrame(ROWS, schemas.TRANSACTION_BTC)
    source.repartition(2).write.options(**CSV_OPTIONS).mode("overwrite").csv(folder + "/in")
    ingest_csv(spark, folder + "/in", folder + "/bronze", folder + "/ck", schemas.TRANSACTION_BTC)
    ingest_csv(spark, folder + "/in", folder + "/bronze", folder + "/ck", schemas.TRANSACTION_BTC)
    bronze = spark.read.parquet(folder + "/bronze").drop("ingested_at")
    assert bronze.count() == len(ROWS)
    assert bronze.exceptAll(source).count() == 0 and source.exceptAll(bronze).count() == 0


def test_inferred_schema_is_stored_and_reused(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    spark.createDataFrame(ROWS, schemas.TRANSACTION_BTC).write.options(**CSV_OPTIONS).csv(folder + "/in")
    first = stored_schema(spark, folder + "/in", folder + "/schema")
    again = stored_schema(spark, folder + "/in", folder + "/schema")
    assert first == again
    types = {f.name: f.dataType.simpleString() for f in first.fields}
    assert types["quantidade"] == "double" and types["importado_em"] == "timestamp"
