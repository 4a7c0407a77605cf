"""CSV files whose columns come in any order and whose lines may be broken.

Each file's own header says which columns it has and in which order. Files with the same header are read
together, by Spark's CSV reader with the columns' known types. Columns that a file lacks are NULL, and columns
nobody knows are left out. A line that doesn't fit its header or a column's type stops nothing: it goes
to a table of its own as it stands in the file.
"""

from __future__ import annotations

import csv
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_utc
from . import storage
from .csv_landing import READ_OPTIONS
from .feeds import MAX_FILE_AGE

BROKEN = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("raw_line", T.StringType())])
_BAD = "_broken_line"


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the first lines of files not seen before, with their paths."""
    ensure_utc(spark)
    return (spark.readStream.option("maxFileAge", MAX_FILE_AGE).text(folder)
            # A file may be read in several parts; only the first has its header.
            .where(F.col("_metadata.file_block_start") == 0)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def headers(lines: DataFrame) -> dict[str, list[str]]:
    """The files of each distinct header, from their lines."""
    first = lines.withColumn("place", F.monotonically_increasing_id()).groupBy("path").agg(
        F.min_by("value", "place").alias("header"))
    files = first.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    return {r["header"]: sorted(r["paths"]) for r in files}


def kept_types(spark: SparkSession, folder: str, declared: T.StructType) -> T.StructType:
    """The column types that the first refresh used, kept in ``folder`` for all later ones."""
    if storage.exists(spark, folder):
        return T.StructType.fromJson(json.loads(storage.read_text(spark, folder)))
    storage.write_text(spark, folder, json.dumps(declared.jsonValue()))
    return declared


def read_files(lines: DataFrame, types: T.StructType) -> DataFrame:
    """The rows of new files in the columns of ``types``, and for broken lines only those of ``BROKEN``."""
    spark = lines.sparkSession
    parts = [spark.createDataFrame([], T.StructType([*types.fields, *BROKEN.fields]))]
    for header, paths in headers(lines).items():
        names = next(csv.reader([header.lstrip("﻿")]), [])
        known = {f.name: f for f in types.fields}
        # A name that comes twice is read once; the reader needs a name of its own for the other.
        columns = [known.pop(name, T.StructField(f"_{i}_{name}", T.StringType())) for i, name in enumerate(names)]
        rows = (spark.read.options(**READ_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BAD)
                .schema(T.StructType([*columns, T.StructField(_BAD, T.StringType())])).csv(paths))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in known.values()]
        parts.append(rows.select("*", *missing, F.col("_metadata.file_name").alias("file_name"), F.col(_BAD).alias("raw_line"))
                     .select(*types.names, *BROKEN.names))
    return reduce(DataFrame.unionByName, parts)
