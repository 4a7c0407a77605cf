"""Where the flow keeps its tables and checkpoints, and how it publishes them.

A lakehouse root holds ``<layer>/<table>`` Parquet folders and ``_checkpoints/<layer>/<table>``
stream checkpoints.  The root lives in the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the warehouse folder), so every executor sees it and
a restarted job resumes from the same checkpoints.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from .. import __version__
from . import storage

# Layer of each published table, with its description.
TABLE_COMMENTS = {
    ("bronze", "customers"): "Raw customer feed as delivered, stamped with its ingestion time.",
    ("bronze", "transaction_btc"): "Raw Bitcoin trade feed as delivered, stamped with its ingestion time.",
    ("bronze", "transaction_commodities"): "Raw commodity trade feed as delivered, stamped with its ingestion time.",
    ("bronze", "quotation_btc"): "Raw Bitcoin quote feed as delivered, stamped with its ingestion time.",
    ("bronze", "quotation_yfinance"): "Raw commodity futures quote feed as delivered, stamped with its ingestion time.",
    ("silver", "fact_transaction_assets"): "Validated trades of both feeds with a standard asset symbol and hour bucket.",
    ("silver", "fact_quotation_assets"): "Validated hourly quotes of both feeds with a standard asset symbol.",
    ("silver", "dim_clientes"): "Validated customer dimension with a surrogate key and a hashed tax id.",
    ("silver", "fact_transaction_revenue"): "Trades priced with every earlier quote of their hour, with value and fee.",
    ("gold", "mostvaluableclient"): "Customers summarised, ranked by trade count and labelled Top 1/2/3 or Outros.",
}


LAYER_COMMENTS = {
    "bronze": "Feeds as delivered, stamped with their ingestion time.",
    "silver": "Validated facts and dimensions with standard symbols.",
    "gold": "Customer results for reporting.",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def root_for_source(spark: SparkSession, source_dir: str, name: str = f"tradelake-{__version__}") -> str:
    """A lakehouse root dedicated to one landing location, so reruns over the same input reuse
    their checkpoints and different inputs never mix.  The library version is part of the
    name: a release that changes a streaming plan starts from fresh checkpoints instead of
    resuming state written by an incompatible plan."""
    source = source_dir if storage.has_scheme(source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return storage.join(shared_root(spark), name, digest)


class Layout:
    """The folders of a lakehouse.

    Tables that were rebuilt lie in a folder for that build, with their own checkpoints and rule counts.
    Bronze is rebuilt only when rows must go, so it has a build of its own; what it has taken from the landing
    location is known to all builds. The newest build that was completed counts.
    """

    def __init__(self, root: str, build: int = 0, bronze_build: int = 0):
        self.root, self.build, self.bronze_build = root, build, bronze_build

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Layout:
        found = [tuple(map(int, name.split("-"))) for name in storage.list_names(spark, storage.join(root, "_completed"))]
        return cls(root, *max(found, default=(0, 0)))

    def complete(self, spark: SparkSession) -> None:
        storage.mkdirs(spark, storage.join(self.root, "_completed", f"{self.build}-{self.bronze_build}"))

    def _of(self, build: int) -> str:
        return storage.join(self.root, "_builds", str(build)) if build else self.root

    def table(self, layer: str, name: str) -> str:
        return storage.join(self._of(self.bronze_build if layer == "bronze" else self.build), layer, name)

    def checkpoint(self, layer: str, name: str) -> str:
        lands = layer in ("bronze", "_taken", "_types")
        return storage.join(self.root if lands else self._of(self.build), "_checkpoints", layer, name)

    def metrics(self, name: str) -> str:
        return storage.join(self._of(self.build), "_metrics", name)


def publish(spark: SparkSession, layout: Layout, tables: list[tuple[str, str]] | None = None,
            location_of=None) -> DataFrame:
    """Register each table under its layer namespace with a comment; return what was published.

    Namespaces are created when missing.  A table already registered elsewhere is re-pointed,
    so the catalog always names the current location.
    """
    tables = tables or list(TABLE_COMMENTS)
    location_of = location_of or (lambda layer, name: layout.table(layer, name))
    rows = []
    for layer in sorted({layer for layer, _ in tables}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} COMMENT '{LAYER_COMMENTS[layer]}'")
    for layer, name in tables:
        location = location_of(layer, name)
        comment = TABLE_COMMENTS[(layer, name)].replace("'", "\\'")
        qualified = f"{layer}.{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            # The folders inside a table are its micro-batches, not partitions to query by.
            spark.sql(f"CREATE TABLE {qualified} USING parquet OPTIONS (recursiveFileLookup 'true') "
                      f"LOCATION '{location}' COMMENT '{comment}'")
        rows.append((layer, name, comment, location))
    return spark.createDataFrame(rows, "layer string, table_name string, comment string, location string")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, for a small
    intermediate that several later passes read.  Uses the session's checkpoint folder; only
    when none is set does it name one under the shared root."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage.join(shared_root(df.sparkSession), "_spark_checkpoints"))
    return df.checkpoint(eager=True)
