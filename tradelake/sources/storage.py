"""Path operations through Hadoop's FileSystem API, so the same code works on local disks,
HDFS and object stores (``s3a://``, ``abfss://``, ``gs://``) named by a URI."""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def has_scheme(path: str) -> bool:
    return bool(urlparse(path).scheme) and len(urlparse(path).scheme) > 1


def join(*parts: str) -> str:
    return posixpath.join(*parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file, as a name."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    return f"{status.getLen()}-{status.getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a pattern with wildcards matches."""
    fs, jpath = _fs(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(jpath) or []]


# Folders that this process has written, the only ones that it may remove.
_OWN: set[str] = set()


def remember(path: str) -> None:
    _OWN.add(path)


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process has written it; else leave it and return False."""
    if path not in _OWN:
        return False
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
    _OWN.discard(path)
    return True


def remove_own_below(spark: SparkSession, folder: str) -> None:
    """Remove all folders inside ``folder`` that this process has written."""
    for path in [p for p in _OWN if p.startswith(folder.rstrip("/") + "/")]:
        remove_own(spark, path)
