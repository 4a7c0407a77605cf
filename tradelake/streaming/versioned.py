"""Tables replaced as a whole on every refresh, without readers ever seeing a mixed state.

Each refresh writes a complete new version folder ``v=<n>``; readers take the highest version
whose write finished (``_SUCCESS`` present). A refresh that is retried after a restart writes one
more version with the same rows.

Replaced versions can expire. A process removes only versions that it wrote itself; ``replaced`` lists all
others that may go, for whoever looks after the storage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..sources import storage

_VERSION = re.compile(r"/v=(\d+)/_SUCCESS$")


def version_path(root: str, version: int) -> str:
    return storage.join(root, f"v={version:020d}")


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    storage.remember(path)
    return path


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("=", 1)[1])


def finished(spark: SparkSession, root: str) -> list[int]:
    """The complete versions of a table, oldest first."""
    found = (_VERSION.search(path) for path in storage.matching(spark, storage.join(root, "v=*", "_SUCCESS")))
    return sorted(int(m.group(1)) for m in found if m)


def latest_version(spark: SparkSession, root: str) -> str | None:
    done = finished(spark, root)
    return version_path(root, done[-1]) if done else None


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The newest complete version below ``version``."""
    done = [v for v in finished(spark, root) if v < version]
    return spark.read.parquet(version_path(root, done[-1])) if done else None


def replaced(spark: SparkSession, root: str, keep: int) -> list[str]:
    """The complete versions older than the newest ``keep``; the current one is never among them."""
    return [version_path(root, v) for v in finished(spark, root)[:-max(1, keep)]]


def expire(spark: SparkSession, root: str, keep: int | None) -> None:
    """Remove replaced versions that this process wrote, but for the newest ``keep``; None keeps all."""
    for path in replaced(spark, root, keep) if keep else ():
        storage.remove_own(spark, path)


def next_version(spark: SparkSession, root: str) -> int:
    current = latest_version(spark, root)
    return 0 if current is None else version_number(current) + 1


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None
