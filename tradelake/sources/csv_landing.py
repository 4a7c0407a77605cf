"""CSV landing folders: incremental ingestion with a declared or inferred schema.

Files must carry a header.  With a declared schema the header is checked against it
(``enforceSchema=false``), so a file whose columns come in another order is rejected instead
of being read by position.  Times are text in the feeds; the one timestamp column
(``importado_em``) is read with microseconds and an offset.  An empty field is NULL and a
quoted empty field is the empty string.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import ensure_utc
from . import storage
from .feeds import MAX_FILE_AGE

# Options shared by the writer of landing files and the reader, so every value round-trips.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On reading, a bare empty field is NULL by itself; comparing fields against a marker that
# never occurs in text keeps a quoted empty field as the empty string.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000")


def read_csv_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    ensure_utc(spark)
    return (spark.readStream.schema(schema).options(**READ_OPTIONS)
            .option("maxFileAge", MAX_FILE_AGE).option("enforceSchema", "false").option("mode", "FAILFAST").csv(folder))


def ingest_csv(spark: SparkSession, folder: str, target: str, checkpoint: str,
               schema: T.StructType) -> None:
    """Append the rows of CSV files not ingested before to the Parquet table ``target``,
    stamped with ``ingested_at``; the checkpoint remembers which files were taken."""
    stream = read_csv_stream(spark, folder, schema).withColumn("ingested_at", F.current_timestamp())
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", target).trigger(availableNow=True).start())
    query.awaitTermination()


def infer_schema(spark: SparkSession, folder: str) -> T.StructType:
    """Column names from the header, types inferred from the data of the files present."""
    return (spark.read.options(**READ_OPTIONS).option("inferSchema", "true")
            .option("timestampFormat", CSV_OPTIONS["timestampFormat"]).csv(folder).schema)


def stored_schema(spark: SparkSession, folder: str, schema_file: str) -> T.StructType:
    """The schema saved beside the checkpoint, inferred and saved on the first refresh, so
    later refreshes read new files with the same types."""
    if storage.exists(spark, schema_file):
        return T.StructType.fromJson(json.loads(storage.read_text(spark, schema_file)))
    schema = infer_schema(spark, folder)
    storage.write_text(spark, schema_file, json.dumps(schema.jsonValue()))
    return schema


def declared_schema(feed: str) -> T.StructType:
    return schemas.FEEDS[feed]
