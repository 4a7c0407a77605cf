"""The incremental flow: bronze, silver and gold as checkpointed streaming refreshes.

Every table is fed by one streaming query with its own checkpoint, run with ``trigger(availableNow=True)``: a
refresh takes everything that arrived since the last one and stops, and a refresh with nothing new adds
nothing. Each micro-batch writes a folder of its own, which a retry replaces (see ``batches``), and
downstream queries read the upstream folders as streams.

* bronze: landing feed -> same rows plus ``ingested_at``.
* silver: trades, quotes and customers conformed and filtered by their named rules. The micro-batch that
  writes the rows also writes how many passed and failed each rule, so the counts are as exact as the rows.
* revenue: new trades, quotes and customers meet all earlier ones (see ``pricing``). A match is written
  whichever side arrives first and however late, and no join state is kept.
* gold: new revenue rows are added to running totals, and the ranking of the totals is replaced as a
  new version.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.money import FEE_RATE
from ..operators import conform, quality, running_totals, segmentation
from ..operators.pricing import silver_revenue
from ..session import ensure_utc, keep_state_on_disk
from ..sources import csv_files
from ..sources.feeds import read_feed_stream, table_file_stamp
from ..sources import storage
from ..sources.lakehouse import TABLE_COMMENTS, Layout, publish, root_for_source
from . import batches, erasure, pricing, versioned

SILVER_TRADES = "fact_transaction_assets"
SILVER_QUOTES = "fact_quotation_assets"
SILVER_CUSTOMERS = "dim_clientes"
SILVER_REVENUE = "fact_transaction_revenue"
GOLD_RANKING = "mostvaluableclient"

# Beside silver: trades whose customer was unknown when they came.
WAITING_TRADES = "waiting_trades"
# Beside gold: what the ranking is computed from.
CUSTOMER_TOTALS = "customer_totals"

METRICS_SCHEMA = "rule string, passed long, failed long, table_name string, batch_id long"

# One lock per lakehouse root: refreshes of the same tables from several threads of one
# process run one after another instead of starting the same checkpointed query twice.
_ROOT_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)


def _with_ingested_at(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("ingested_at", T.TimestampType(), True)])


@dataclass
class StreamingFlow:
    spark: SparkSession
    source_dir: str
    root: str | None = None
    as_of: str | None = None
    fee_rate: float = FEE_RATE
    recent_days: int = segmentation.RECENT_DAYS
    labelled_ranks: int = segmentation.LABELLED_RANKS
    record_metrics: bool = True
    max_files_per_trigger: int | None = None
    # Whether the feeds are folders of CSV files with a header instead of Parquet.
    csv: bool = False
    # Versions of each replaced table that are kept (see ``versioned``); None keeps all.
    keep_versions: int | None = None
    # Whether trades take their symbol from the single mapping of all feeds. A lakehouse that was built
    # with the other one must be rebuilt.
    unified_symbols: bool = False

    def __post_init__(self) -> None:
        ensure_utc(self.spark)
        keep_state_on_disk(self.spark)
        self.layout = Layout.current(self.spark, self.root or root_for_source(self.spark, self.source_dir))

    # ------------------------------------------------------------ plumbing

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _stream_of(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        return batches.stream(self.spark, self.layout.table(layer, name), schema)

    def lock(self) -> threading.RLock:
        """The in-process lock of this lakehouse's tables and checkpoints."""
        return _ROOT_LOCKS[self.layout.root]

    def run(self, df: DataFrame, layer: str, name: str, take: Callable[[DataFrame, int], None] | None = None) -> None:
        """Refresh one table from a stream; by default the stream's rows are the table's."""
        self._run_together([(df, layer, name, take or self._append(layer, name))])

    def _append(self, layer: str, name: str) -> Callable[[DataFrame, int], None]:
        return lambda batch, batch_id: batches.write(batch.drop(batches.BATCH), self.layout.table(layer, name), batch_id)

    def _run_together(self, jobs: list[tuple[DataFrame, str, str, Callable[[DataFrame, int], None]]]) -> None:
        """Start independent refreshes side by side and wait for all of them; each keeps its
        own checkpoint, so one failing leaves the others' progress intact. The first error is raised last."""
        with _ROOT_LOCKS[self.layout.root]:
            started = [df.writeStream.queryName(f"{layer}_{name}_{self.layout.root.rstrip('/').rsplit('/', 1)[-1]}")
                       .option("checkpointLocation", self.layout.checkpoint(layer, name))
                       .foreachBatch(take).trigger(availableNow=True).start() for df, layer, name, take in jobs]
            failures = []
            for query in started:
                try:
                    query.awaitTermination()
                except StreamingQueryException as failure:
                    failures.append(failure)
            if failures:
                raise failures[0]

    def keeping(self, rules: quality.RuleSet, layer: str, name: str) -> Callable[[DataFrame, int], None]:
        """Writes the rows of a micro-batch that pass the rules, and the counts of all its rows by rule.

        Rows are counted while they are written. Both are written before the micro-batch is done, under its
        number: one that is stopped in between is repeated whole and replaces them.
        """
        def take(batch: DataFrame, batch_id: int) -> None:
            batch = batch.drop(batches.BATCH)
            counts = Observation()
            observed = rules.observe(batch, counts) if self.record_metrics else batch
            batches.write(rules.keep(observed), self.layout.table(layer, name), batch_id)
            if self.record_metrics:
                found = counts.get
                rows = [(r, found[f"{r}__passed"], found[f"{r}__failed"]) for r in rules.names]
                batches.write(self.spark.createDataFrame(rows, "rule string, passed long, failed long").coalesce(1),
                              self._rule_counts(rules.table), batch_id)
        return take

    def _rule_counts(self, table_name: str) -> str:
        return storage.join(self.layout.metrics("expectations"), f"table_name={table_name}")

    @contextmanager
    def taking(self, *feeds: str, reader: str) -> Iterator[None]:
        """Guard a refresh that reads feeds delivered as single table files.

        A stream takes each path once, so rows written later into the same file would be missed
        silently. The file's size and time are kept when ``reader`` has taken it; if they differ at
        the next refresh, this raises ``ValueError``.
        """
        stamps = {}
        for feed in feeds if not self.csv else ():
            stamp = table_file_stamp(self.spark, self.source_dir, feed)
            if stamp is None:
                continue
            kept = storage.join(self.layout.checkpoint("_taken", reader), feed)
            taken = storage.list_names(self.spark, kept)
            if taken and stamp not in taken:
                raise ValueError(f"{feed}.parquet was rewritten after it had been taken; deliver new rows as new "
                                 f"files in a folder {feed}/, or start a new lakehouse root")
            stamps[kept] = stamp
        yield
        for kept, stamp in stamps.items():
            storage.mkdirs(self.spark, storage.join(kept, stamp))

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "gold":
            latest = versioned.read_latest(self.spark, self.layout.table(layer, name))
            if latest is None:
                raise FileNotFoundError(f"gold table {name} has not been refreshed yet")
            return latest
        return batches.read(self.spark, self.layout.table(layer, name), self.schema(layer, name))

    def schema(self, layer: str, name: str) -> T.StructType:
        if layer == "bronze":
            return _with_ingested_at(schemas.FEEDS[next(f for f, t in schemas.BRONZE_TABLES.items() if t == name)])
        return self.revenue_schema() if name == SILVER_REVENUE else self._silver_schema(name)

    # ------------------------------------------------------------ bronze

    def _bronze_job(self, feed: str):
        name = schemas.BRONZE_TABLES[feed]
        if self.csv:
            stream = csv_files.new_files(self.spark, storage.join(self.source_dir, feed))
            return stream, "bronze", name, self._land_csv(feed, name)
        stream = read_feed_stream(self.spark, self.source_dir, feed, self.max_files_per_trigger)
        return stream.withColumn("ingested_at", F.current_timestamp()), "bronze", name, self._land(name)

    def _land(self, name: str) -> Callable[[DataFrame, int], None]:
        return lambda rows, batch_id: batches.write(
            erasure.without_erased(rows, self.layout.root), self.layout.table("bronze", name), batch_id)

    def _land_csv(self, feed: str, name: str) -> Callable[[DataFrame, int], None]:
        """Writes the readable rows of new CSV files to bronze and their broken lines to a table beside it."""
        def take(lines: DataFrame, batch_id: int) -> None:
            types = csv_files.kept_types(self.spark, self.layout.checkpoint("_types", name), schemas.FEEDS[feed])
            # Kept on disk, so that the files are parsed once for both tables.
            rows = csv_files.read_files(lines, types).withColumn("ingested_at", F.current_timestamp()).persist(
                StorageLevel.DISK_ONLY)
            for table, part, columns in ((name, F.col("raw_line").isNull(), types.names),
                                         (f"{name}_broken_lines", F.col("raw_line").isNotNull(), csv_files.BROKEN.names)):
                kept = erasure.without_erased(rows.where(part).select(*columns, "ingested_at"), self.layout.root)
                batches.write(kept, self.layout.table("bronze", table), batch_id)
            rows.unpersist()
        return take

    def broken_lines(self, feed: str) -> DataFrame:
        """The lines of a feed's CSV files that could not be read: ``file_name``, ``raw_line``, ``ingested_at``."""
        return batches.read(self.spark, self.layout.table("bronze", f"{schemas.BRONZE_TABLES[feed]}_broken_lines"),
                            _with_ingested_at(csv_files.BROKEN))

    def bronze(self, *feeds: str) -> None:
        """Land feeds: every delivered row unchanged, plus the refresh's ingestion time."""
        with self.taking(*feeds, reader="bronze"):
            self._run_together([self._bronze_job(feed) for feed in feeds])

    def bronze_stream(self, feed: str) -> DataFrame:
        """The rows of a feed's bronze table as a stream."""
        return self._stream_of("bronze", schemas.BRONZE_TABLES[feed], _with_ingested_at(schemas.FEEDS[feed]))

    # ------------------------------------------------------------ silver

    def _silver_trades_job(self):
        shaped = conform.unified_trades(self.bronze_stream("transaction_btc"),
                                        self.bronze_stream("transaction_commodities"), unified=self.unified_symbols)
        return shaped, "silver", SILVER_TRADES, self.keeping(quality.trade_rules(), "silver", SILVER_TRADES)

    def _silver_quotes_job(self):
        shaped = conform.unified_quotes(self.bronze_stream("quotation_btc"),
                                        self.bronze_stream("quotation_yfinance"))
        rules = quality.quote_rules(conform.as_of_column(self.as_of))
        return shaped, "silver", SILVER_QUOTES, self.keeping(rules, "silver", SILVER_QUOTES)

    def _silver_customers_job(self):
        shaped = conform.customer_dimension(self.bronze_stream("customer_feed"))
        return shaped, "silver", SILVER_CUSTOMERS, self.keeping(quality.customer_rules(), "silver", SILVER_CUSTOMERS)

    def silver_trades(self) -> None:
        self._run_together([self._silver_trades_job()])

    def silver_quotes(self) -> None:
        self._run_together([self._silver_quotes_job()])

    def silver_customers(self) -> None:
        self._run_together([self._silver_customers_job()])

    def _silver_schema(self, name: str) -> T.StructType:
        empty = {f: self._empty(_with_ingested_at(s)) for f, s in schemas.FEEDS.items()}
        if name == SILVER_TRADES:
            return conform.unified_trades(empty["transaction_btc"], empty["transaction_commodities"]).schema
        if name == SILVER_QUOTES:
            return conform.unified_quotes(empty["quotation_btc"], empty["quotation_yfinance"]).schema
        if name == SILVER_CUSTOMERS:
            return conform.customer_dimension(empty["customer_feed"]).schema
        raise KeyError(name)

    def silver_stream(self, name: str) -> DataFrame:
        return self._stream_of("silver", name, self._silver_schema(name))

    def silver_revenue(self) -> None:
        """Price what the silver trades, quotes and customers that arrived since the last refresh add."""
        arrived = self.arrived(SILVER_TRADES, SILVER_QUOTES, SILVER_CUSTOMERS)
        self._run_together([(arrived, "silver", SILVER_REVENUE, self._price)])

    def arrived(self, *sides: str, columns: tuple[str, ...] = ()) -> DataFrame:
        """A stream of the rows that arrive in silver tables, with the name of their table as ``side``."""
        return reduce(DataFrame.unionByName, [
            self.silver_stream(name).select(F.lit(name).alias("side"), batches.BATCH, *columns) for name in sides])

    def _price(self, arrived: DataFrame, batch_id: int) -> None:
        newest = dict(arrived.groupBy("side").agg(F.max(batches.BATCH)).collect())
        trades, quotes, customers = (self.arrivals(name, batch_id, newest.get(name))
                                     for name in (SILVER_TRADES, SILVER_QUOTES, SILVER_CUSTOMERS))
        waiting = self.layout.table("silver", WAITING_TRADES)
        waited = batches.read(self.spark, waiting, self._silver_schema(SILVER_TRADES), upto=batch_id - 1)
        # Kept on disk, so that the trades are brought to their customers once for both tables.
        placed = pricing.with_customers(trades, customers).persist(StorageLevel.DISK_ONLY)
        found = pricing.new_combinations(placed, trades, quotes, customers, waited, self.fee_rate)
        self.keeping(quality.revenue_rules(), "silver", SILVER_REVENUE)(found, batch_id)
        batches.write(pricing.waiting(placed), waiting, batch_id)
        placed.unpersist()

    def arrivals(self, name: str, batch_id: int, newest: int | None, reader: str = SILVER_REVENUE) -> pricing.Arrivals:
        """A silver table's rows, split by whether an earlier micro-batch of ``reader`` has priced them.

        How many of the table's batches each one knew is kept as the name of a folder beside its checkpoint.
        """
        taken = self.layout.checkpoint(f"_taken_{reader}", name)
        earlier = [tuple(map(int, n.split("-"))) for n in storage.list_names(self.spark, taken)]
        before = max((t for t in earlier if t[0] < batch_id), default=(0, 0))[1] - 1
        upto = before if newest is None else max(before, newest)
        storage.mkdirs(self.spark, storage.join(taken, f"{batch_id}-{upto + 1}"))
        table, schema = self.layout.table("silver", name), self._silver_schema(name)
        return pricing.Arrivals(batches.read(self.spark, table, schema, after=before, upto=upto),
                                batches.read(self.spark, table, schema, upto=before), upto > before, before >= 0)

    def revenue_schema(self) -> T.StructType:
        trades = self._empty(self._silver_schema(SILVER_TRADES))
        quotes = self._empty(self._silver_schema(SILVER_QUOTES))
        customers = self._empty(self._silver_schema(SILVER_CUSTOMERS))
        return silver_revenue(trades, quotes, customers, self.fee_rate).schema

    # ------------------------------------------------------------ gold

    def gold_from(self, revenue: DataFrame) -> DataFrame:
        return segmentation.customer_ranking(revenue, self.recent_days, self.labelled_ranks, sort=True)

    def next_gold_version(self) -> int:
        return versioned.next_version(self.spark, self.layout.table("gold", GOLD_RANKING))

    def gold(self, version: int | None = None, revenue: DataFrame | None = None) -> None:
        """Recompute the ranking from the whole revenue table and publish it as a new version."""
        with _ROOT_LOCKS[self.layout.root]:
            self._write_gold(version, revenue)

    def _write_gold(self, version: int | None = None, revenue: DataFrame | None = None,
                    ranking: DataFrame | None = None) -> None:
        if ranking is None:
            ranking = self.gold_from(self.read("silver", SILVER_REVENUE) if revenue is None else revenue)
        version = self.next_gold_version() if version is None else version
        root = self.layout.table("gold", GOLD_RANKING)
        self._repoint("gold", GOLD_RANKING, versioned.write_version(ranking, root, version))
        versioned.expire(self.spark, root, self.keep_versions)

    def _repoint(self, layer: str, name: str, path: str) -> None:
        """Switch a published table of this lakehouse to ``path`` (a metadata-only change, so
        catalog readers move from the old complete version to the new one at once)."""
        qualified = f"{layer}.{name}"
        if not self.spark.catalog.tableExists(qualified):
            return
        info = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
        location = (info.get("Location") or "").replace("file:", "")
        if location.startswith(self.layout.table(layer, name)):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")

    def gold_stream(self) -> None:
        """Keep gold current from the revenue stream: each micro-batch of new revenue rows is added to the
        customers' running totals, whose ranking replaces gold. No earlier revenue row is read. A micro-batch
        that is retried starts from the totals before it, so it gives the same table again."""
        totals = self.layout.table("gold", CUSTOMER_TOTALS)

        def refresh(revenue: DataFrame, batch_id: int) -> None:
            merged = running_totals.merge(versioned.read_before(self.spark, totals, batch_id), revenue, self.recent_days)
            versioned.write_version(merged, totals, batch_id)
            found = running_totals.customer_summary(versioned.read_before(self.spark, totals, batch_id + 1))
            self._write_gold(ranking=segmentation.ranked_summary(found, self.labelled_ranks))
            versioned.expire(self.spark, totals, self.keep_versions)

        with self.lock():
            # A micro-batch is read in full each time, so it gets no columns but those of the totals.
            revenue = self._stream_of("silver", SILVER_REVENUE, self.revenue_schema()).select(*running_totals.REVENUE_COLUMNS)
            self.run(revenue, "gold", GOLD_RANKING, refresh)
            if not self.next_gold_version():
                self._write_gold()

    # ------------------------------------------------------------ whole flow

    def refresh_bronze(self) -> None:
        self.bronze(*schemas.FEEDS)

    def refresh_silver(self) -> None:
        self._run_together([self._silver_trades_job(), self._silver_quotes_job(), self._silver_customers_job()])
        self.silver_revenue()

    def refresh(self, with_gold: bool = True) -> None:
        """One incremental refresh of every layer, in dependency order."""
        self.refresh_bronze()
        self.refresh_silver()
        if with_gold:
            self.gold_stream()

    def rebuild(self, without: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compute silver and gold anew from bronze alone, then go on from there.

        ``without`` takes rows out of each bronze feed first; else bronze stays as it is. The new tables replace
        the old ones at once, when all are complete: a rebuild that is stopped has changed nothing. Then the old
        files that this process wrote are removed; others are left to whoever looks after the storage.
        """
        with self.lock():
            old = self.layout
            builds = [int(n) for n in storage.list_names(self.spark, storage.join(old.root, "_builds"))]
            number = max([old.build, *builds]) + 1
            new = Layout(old.root, number, number if without else old.bronze_build)
            tables = {name: self.schema("bronze", name) for name in schemas.BRONZE_TABLES.values()}
            tables |= {f"{name}_broken_lines": _with_ingested_at(csv_files.BROKEN) for name in tables}
            for name, schema in tables.items() if without else ():
                done = batches.finished(self.spark, old.table("bronze", name))
                if done:
                    rows = batches.read(self.spark, old.table("bronze", name), schema)
                    batches.write(without(rows), new.table("bronze", name), done[-1])
            self.layout = new
            try:
                self.refresh_silver()
                self.gold_stream()
            except BaseException:
                self.layout = old
                raise
            new.complete(self.spark)
            if any(self.spark.catalog.tableExists(f"{layer}.{name}") for layer, name in TABLE_COMMENTS):
                self.publish()
            for folder in {old.table(layer, "") for layer in ("bronze", "silver", "gold")} - {new.table("bronze", "")}:
                storage.remove_own_below(self.spark, folder)

    def erase(self, customers: DataFrame) -> DataFrame:
        """Erase customers from every layer and keep them out of later refreshes.

        ``customers`` has the column ``customer_id``; case and outer spaces don't matter. Returns ``layer``,
        ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_after`` for every table.
        """
        with self.lock():
            erasure.remember(customers, self.layout.root)
            before = {t: erasure.counted(self.read(*t), self.layout.root) for t in TABLE_COMMENTS}
            self.rebuild(lambda rows: erasure.without_erased(rows, self.layout.root))
            rows = [(*t, *before[t], self.read(*t).count()) for t in TABLE_COMMENTS]
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, rows_before long, rows_erased long, rows_after long")

    def publish(self) -> DataFrame:
        """Register the ten tables in the bronze, silver and gold namespaces, with comments."""
        def location(layer: str, name: str) -> str:
            if layer == "gold":
                return (versioned.latest_version(self.spark, self.layout.table(layer, name))
                        or self.layout.table(layer, name))
            return self.layout.table(layer, name)
        return publish(self.spark, self.layout, location_of=location)

    def expectation_metrics(self) -> DataFrame:
        """Per micro-batch and rule, the pass/fail counts recorded by the silver streams."""
        tables = [rules.table for rules in (quality.trade_rules(), quality.quote_rules(F.lit(None)),
                                            quality.customer_rules(), quality.revenue_rules())]
        return self.rule_counts(*tables)

    def rule_counts(self, *tables: str) -> DataFrame:
        found = [(batches.folder(self._rule_counts(t), b), t, b) for t in tables
                 for b in batches.finished(self.spark, self._rule_counts(t))]
        if not found:
            return self.spark.createDataFrame([], METRICS_SCHEMA)
        return (self.spark.read.option("basePath", self.layout.metrics("expectations"))
                .schema("rule string, passed long, failed long, table_name string, batch long")
                .parquet(*[path for path, _, _ in found]).withColumnRenamed("batch", "batch_id"))
