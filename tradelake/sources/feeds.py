"""Read landing feeds in batch or as a stream.

A landing location ``root`` holds one entry per feed: either a folder ``root/<feed>/`` of
delivered files or a single Parquet table ``root/<feed>.parquet``.  Both are read with the
feed's declared schema; batch reads prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import ensure_utc
from . import storage

# A stream skips new files much older than the newest it has seen (a week, unless told otherwise).
# Deliveries may keep old file dates, so no age is too old.
MAX_FILE_AGE = "36500d"


def _is_folder(spark: SparkSession, root: str, feed: str) -> bool:
    return storage.is_dir(spark, storage.join(root, feed))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Batch read of a landing feed or a reference table."""
    ensure_utc(spark)
    schema = schemas.FEEDS.get(feed, schemas.REFERENCE_TABLES.get(feed))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if _is_folder(spark, root, feed):
        return reader.parquet(storage.join(root, feed))
    return reader.parquet(storage.join(root, f"{feed}.parquet"))


def read_feed_stream(spark: SparkSession, root: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing feed: each refresh takes only files not seen before."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schemas.FEEDS[feed]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, root, feed):
        return reader.parquet(storage.join(root, feed))
    # A single table file: a stream takes a file only by a pattern, here one that matches nothing else.
    return reader.parquet(storage.join(root, f"{{{feed}.parquet}}"))


def table_file_stamp(spark: SparkSession, root: str, feed: str) -> str | None:
    """Size and time of a feed's single table file; None where the feed is a folder of deliveries."""
    path = storage.join(root, f"{feed}.parquet")
    if _is_folder(spark, root, feed) or not storage.exists(spark, path):
        return None
    return storage.file_stamp(spark, path)
