"""Tables that grow by one folder for each micro-batch.

A retried micro-batch writes the same folder again, so a stopped refresh neither loses nor repeats rows.
Readers take only folders whose write finished, and can ask for those of certain batches.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources import storage

_BATCH = re.compile(r"/batch=(\d+)/_SUCCESS$")
# The column by which a stream of such a table tells the batches apart.
BATCH = "batch"


def folder(table: str, batch_id: int) -> str:
    return storage.join(table, f"{BATCH}={batch_id}")


def write(df: DataFrame, table: str, batch_id: int) -> None:
    path = folder(table, batch_id)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    storage.remember(path)


def finished(spark: SparkSession, table: str) -> list[int]:
    """The batches of a table whose write finished, in order."""
    found = (_BATCH.search(path) for path in storage.matching(spark, storage.join(table, f"{BATCH}=*", "_SUCCESS")))
    return sorted(int(m.group(1)) for m in found if m)


def read(spark: SparkSession, table: str, schema: T.StructType, after: int = -1, upto: int | None = None) -> DataFrame:
    """The rows of the batches after ``after`` up to ``upto``; an empty table where there are none."""
    wanted = [folder(table, b) for b in finished(spark, table) if b > after and (upto is None or b <= upto)]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def stream(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table as a stream, with the number of each row's batch in the last column."""
    storage.mkdirs(spark, table)
    return spark.readStream.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(table)
