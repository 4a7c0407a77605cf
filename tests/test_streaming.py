"""The incremental flow equals the batch definitions, reruns change nothing, and deliveries
split across refreshes (in any arrival order) give the same revenue as a one-shot run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake import schemas
from tradelake.operators import running_totals
from tradelake.plans import lakehouse_jobs, quality_reports
from tradelake.plans.flow import Flow
from tradelake.streaming import versioned
from tradelake.streaming.flow import SILVER_REVENUE, StreamingFlow

RUN_TIME = ("processed_at", "calculated_at", "ingested_at")


def same_rows(left, right):
    cols = [c for c in right.columns if c not in RUN_TIME]
    assert left.select(cols).exceptAll(right.select(cols)).count() == 0
    assert right.select(cols).exceptAll(left.select(cols)).count() == 0


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def refreshed(spark, small):
    flow = StreamingFlow(spark, small, root=tempfile.mkdtemp(prefix="lakehouse-"))
    flow.refresh()
    return flow


def test_layers_equal_batch(spark, small, refreshed):
    batch = Flow(spark, small)
    same_rows(refreshed.read("silver", "fact_transaction_assets"), batch.trades())
    same_rows(refreshed.read("silver", "fact_quotation_assets"), batch.quotes())
    same_rows(refreshed.read("silver", "dim_clientes"), batch.customers())
    same_rows(refreshed.read("silver", SILVER_REVENUE), batch.revenue())
    same_rows(refreshed.read("gold", "mostvaluableclient"), batch.gold())


def test_bronze_keeps_every_row(spark, small, refreshed):
    for feed, table in schemas.BRONZE_TABLES.items():
        bronze = refreshed.read("bronze", table)
        assert "ingested_at" in bronze.columns
        same_rows(bronze.drop("ingested_at"), Flow(spark, small).feed(feed))


def test_rerun_adds_nothing(spark, refreshed):
    before = {t: refreshed.read("bronze", t).count() for t in schemas.BRONZE_TABLES.values()}
    revenue_before = refreshed.read("silver", SILVER_REVENUE).count()
    refreshed.refresh()
    assert {t: refreshed.read("bronze", t).count() for t in before} == before
    assert refreshed.read("silver", SILVER_REVENUE).count() == revenue_before


def test_stream_metrics_equal_batch_metrics(spark, small, refreshed):
    recorded = (refreshed.expectation_metrics().groupBy("table_name", "rule")
                .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed")))
    expected = quality_reports.expectation_metrics(spark, small)
    same_rows(recorded.select("table_name", "rule", F.col("passed").cast("long"), F.col("failed").cast("long")),
              expected)


def _land(df, landing, feed, part):
    df.write.mode("overwrite").parquet(os.path.join(landing, feed, part))


@pytest.mark.parametrize("order", [("trades", "quotes", "customers"), ("customers", "quotes", "trades")])
def test_deliveries_in_any_order_equal_one_shot(spark, small, order):
    """Each group of feeds arrives in its own refresh; matches must survive in join state."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for feed in schemas.FEEDS:
        os.makedirs(os.path.join(landing, feed), exist_ok=True)
    flow = StreamingFlow(spark, landing, root=os.path.join(landing, "_lakehouse"))
    groups = {"trades": schemas.TRADE_FEEDS, "quotes": schemas.QUOTE_FEEDS, "customers": ("customer_feed",)}
    source = Flow(spark, small)
    for step, group in enumerate(order):
        for feed in groups[group]:
            _land(source.feed(feed), landing, feed, f"delivery={step}")
        flow.refresh(with_gold=False)
    flow.refresh(with_gold=False)
    same_rows(flow.read("silver", SILVER_REVENUE), source.revenue())


def test_first_deliveries_keep_earliest(spark, small):
    dedup = lakehouse_jobs.stream_trade_dedup(spark, small)
    assert dedup.groupBy("source_feed", "transaction_id").count().filter("count > 1").count() == 0
    raw = Flow(spark, small)
    earliest = (raw.feed("transaction_btc").groupBy("transaction_id").agg(F.min("importado_em").alias("first"))
                .join(dedup.filter(F.col("source_feed") == "transaction_btc"), "transaction_id"))
    assert earliest.filter(F.col("first") != F.col("importado_em")).count() == 0


def test_dedup_state_survives_restart(spark, small):
    """Deliveries split in two refreshes of separate query runs: ids seen in the first run
    suppress their later deliveries in the second."""
    from tradelake.streaming import stateful

    landing = tempfile.mkdtemp(prefix="landing-")
    source = Flow(spark, small)
    cut = F.lit("2024-07-01").cast("timestamp")
    for feed in schemas.TRADE_FEEDS:
        _land(source.feed(feed).filter(F.col("importado_em") < cut), landing, feed, "part=0")
    flow = StreamingFlow(spark, landing, root=os.path.join(landing, "_lakehouse"))
    stateful.first_deliveries(flow)
    for feed in schemas.TRADE_FEEDS:
        _land(source.feed(feed).filter(F.col("importado_em") >= cut), landing, feed, "part=1")
    restarted = StreamingFlow(spark, landing, root=os.path.join(landing, "_lakehouse"))
    out = stateful.first_deliveries(restarted)
    assert out.groupBy("source_feed", "transaction_id").count().filter("count > 1").count() == 0
    expected = lakehouse_jobs.stream_trade_dedup(spark, small)
    same_rows(out, expected)


def test_stream_state_is_kept_on_disk(spark, tmp_path):
    """Also in a session that was set up with Spark's default, whose state takes an executor's memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    for feed in schemas.TRADE_FEEDS:
        _land(spark.createDataFrame([], schemas.FEEDS[feed]), str(tmp_path), feed, "part=0")
    StreamingFlow(spark, str(tmp_path), root=str(tmp_path / "lake"))
    assert spark.conf.get(name).endswith("RocksDBStateStoreProvider")


def test_price_join_matches_late_rows_within_the_bound(spark, tmp_path):
    """Trades and quotes made up for the test: quotes 40 hours late are matched, those 60 hours late are not."""
    from tradelake.streaming import stateful

    def trade(number, hour):
        return (f"T{number}", f"{hour}:30:00", "BTC", 2.0, "COMPRA", "USD", "C1", "app", "spot", "f.csv", None)

    def quote(hour):
        return ("BTC-USD", 100.0, "USD", f"{hour}:10:00+00:00")

    trades = [[trade(1, "2024-03-01 12"), trade(2, "2024-03-02 08"), trade(3, "2024-03-04 00")], [trade(4, "2024-03-04 00")], []]
    quotes = [[quote("2024-03-04 00")], [quote("2024-03-02 08"), quote("2024-03-01 12")], []]
    expected = [{"T3"}, {"T2", "T3", "T4"}, {"T2", "T3", "T4"}]
    flow = StreamingFlow(spark, str(tmp_path), root=str(tmp_path / "lake"), as_of="2025-01-01 00:00:00")
    for step, (some_trades, some_quotes) in enumerate(zip(trades, quotes)):
        for feed in (*schemas.TRADE_FEEDS, *schemas.QUOTE_FEEDS):
            rows = {"transaction_btc": some_trades, "quotation_btc": some_quotes}.get(feed, [])
            _land(spark.createDataFrame(rows, schemas.FEEDS[feed]), str(tmp_path), feed, f"part={step}")
        flow.bronze(*schemas.TRADE_FEEDS, *schemas.QUOTE_FEEDS)
        flow.silver_trades()
        flow.silver_quotes()
        found = [r.transaction_id for r in stateful.watermarked_price_join(flow).collect()]
        assert sorted(found) == sorted(expected[step])
    # Trades wait in silver for late quotes, not in a second copy.
    assert not os.path.exists(os.path.join(flow.layout.checkpoint("streams", "priced_trades_watermarked"), "state"))


def test_files_with_old_dates_are_ingested(spark, tmp_path):
    """Rows made up for the test land in two files, the second dated a month before the first."""
    import os
    import time

    from tradelake import schemas
    from tradelake.sources.csv_landing import CSV_OPTIONS
    from tradelake.streaming.flow import StreamingFlow

    schema = schemas.FEEDS["quotation_btc"]
    for kind in ("parquet", "csv"):
        feed = tmp_path / kind / "quotation_btc"
        flow = StreamingFlow(spark, str(tmp_path / kind), root=str(tmp_path / f"{kind}-lake"), csv=kind == "csv")
        for step, age_days in enumerate((0, 30)):
            rows = spark.createDataFrame([("BTC-USD", 40000.0 + step, "USD", "2024-01-01 12:00:00+00:00")], schema)
            part = tmp_path / f"{kind}-{step}"
            writer = rows.coalesce(1).write
            writer.options(**CSV_OPTIONS).csv(str(part)) if kind == "csv" else writer.parquet(str(part))
            feed.mkdir(parents=True, exist_ok=True)
            [made] = part.glob(f"part-*.{kind}")
            landed = feed / f"{step}.{kind}"
            landed.write_bytes(made.read_bytes())
            then = time.time() - age_days * 86400
            os.utime(landed, (then, then))
            flow.bronze("quotation_btc")
        assert flow.read("bronze", schemas.BRONZE_TABLES["quotation_btc"]).count() == 2


def test_table_file_rewritten_in_place_is_refused(spark, tmp_path):
    """Rows made up for the test replace a table file that a refresh has taken."""
    flow = StreamingFlow(spark, str(tmp_path), root=str(tmp_path / "lake"))
    for step in (1, 2):
        rows = spark.createDataFrame([("BTC-USD", 40000.0, "USD", "2024-01-01 12:00:00+00:00")] * step,
                                     schemas.FEEDS["quotation_btc"])
        rows.coalesce(1).write.parquet(str(tmp_path / f"made-{step}"))
        [made] = (tmp_path / f"made-{step}").glob("part-*.parquet")
        (tmp_path / "quotation_btc.parquet").write_bytes(made.read_bytes())
        if step == 1:
            flow.bronze("quotation_btc")
            flow.bronze("quotation_btc")
        else:
            with pytest.raises(ValueError, match="rewritten"):
                flow.bronze("quotation_btc")
    assert flow.read("bronze", schemas.BRONZE_TABLES["quotation_btc"]).count() == 1


def test_rule_counts_of_finished_batches_survive_a_failure(spark, tmp_path):
    """The second of two files is deliberately broken; the first one's counts are kept."""
    from pyspark.errors import StreamingQueryException
    from tradelake.operators import quality

    landing = tmp_path / "feed"
    spark.range(10).coalesce(1).write.parquet(str(landing / "part=0"))
    broken = landing / "part=1" / "broken.parquet"
    broken.parent.mkdir()
    broken.write_bytes(b"not a table")
    later = os.path.getmtime(broken) + 60
    os.utime(broken, (later, later))
    rules = quality.RuleSet("numbers", (quality.Rule("above_three", F.col("id") > 3),))
    rows = (spark.readStream.schema("id long, part int").option("maxFilesPerTrigger", 1).parquet(str(landing)))
    flow = StreamingFlow(spark, str(tmp_path), root=str(tmp_path / "lake"))
    with pytest.raises(StreamingQueryException):
        flow.run(rows, "silver", "numbers", flow.keeping(rules, "silver", "numbers"))
    [kept] = flow.rule_counts("numbers").collect()
    assert (kept.rule, kept.passed, kept.failed) == ("above_three", 6, 4)


class Stopped(Exception):
    """Stands for the end of the process."""


@pytest.mark.parametrize("writes", range(4))
def test_stopped_refresh_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, writes):
    """Numbers made up for the test arrive in two refreshes; the second is stopped before or after one of its
    writes (rows, then counts) and repeated."""
    from pyspark.errors import StreamingQueryException
    from tradelake.operators import quality
    from tradelake.streaming import batches

    rules = quality.RuleSet("numbers", (quality.Rule("above_three", F.col("id") > 3),))
    flow = StreamingFlow(spark, str(tmp_path), root=str(tmp_path / "lake"))

    def refresh():
        rows = spark.readStream.schema("id long, part int").parquet(str(tmp_path / "feed"))
        flow.run(rows, "silver", "numbers", flow.keeping(rules, "silver", "numbers"))

    spark.range(10).write.parquet(str(tmp_path / "feed" / "part=0"))
    refresh()
    spark.range(5).write.parquet(str(tmp_path / "feed" / "part=1"))
    write, done = batches.write, []

    def stopping(*args):
        if len(done) == writes // 2 and writes % 2 == 0:
            raise Stopped
        write(*args)
        done.append(args)
        if len(done) == writes // 2 + 1 and writes % 2:
            raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(batches, "write", stopping)
        with pytest.raises(StreamingQueryException):
            refresh()
    refresh()
    refresh()
    kept = batches.read(spark, flow.layout.table("silver", "numbers"), spark.range(0).schema)
    assert sorted(r.id for r in kept.collect()) == [4, 4, 5, 6, 7, 8, 9]
    counts = flow.rule_counts("numbers").collect()
    assert [(r.batch_id, r.passed, r.failed) for r in sorted(counts, key=lambda r: r.batch_id)] == [(0, 6, 4), (1, 1, 4)]


def test_revenue_and_gold_in_many_refreshes_equal_one_shot(spark, small):
    """Quotes of all ages, repeated customer rows and trades arrive mixed over four refreshes. The revenue and
    the ranking kept by running totals equal those of one pass, and a retried batch changes nothing."""
    landing = tempfile.mkdtemp(prefix="landing-")
    flow = StreamingFlow(spark, landing, root=os.path.join(landing, "_lakehouse"), keep_versions=2)
    source = Flow(spark, small)
    for step in range(4):
        for feed in schemas.FEEDS:
            rows = source.feed(feed)
            _land(rows.where(F.pmod(F.hash(*rows.columns), F.lit(4)) == step), landing, feed, f"delivery={step}")
        flow.refresh()
    same_rows(flow.read("silver", SILVER_REVENUE), source.revenue())
    same_rows(flow.read("gold", "mostvaluableclient"), source.gold())
    counted = flow.expectation_metrics().groupBy("table_name", "rule").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    same_rows(counted, quality_reports.expectation_metrics(spark, small))
    # The versions between were removed, the current one and the one before it stay.
    assert len(versioned.finished(spark, flow.layout.table("gold", "mostvaluableclient"))) == 2


def test_new_trades_meet_their_customers_once(spark, small, monkeypatch):
    """Revenue and the waiting trades come from one join of the new trades with the customers."""
    from tradelake.streaming import batches

    write, plans = batches.write, {}

    def noting(df, table, batch_id):
        plans[os.path.basename(table)] = df._jdf.queryExecution().withCachedData().toString()
        write(df, table, batch_id)

    monkeypatch.setattr(batches, "write", noting)
    flow = StreamingFlow(spark, small, root=tempfile.mkdtemp(prefix="lakehouse-"))
    flow.refresh(with_gold=False)
    # What stands above the kept rows is done for each table.
    joins = {name: plans[name].split("InMemoryRelation")[0].count("Join ") for name in (SILVER_REVENUE, "waiting_trades")}
    assert joins == {SILVER_REVENUE: 1, "waiting_trades": 0}
    assert all("InMemoryRelation" in plans[name] for name in joins)


def test_gold_reads_no_earlier_revenue(spark, small, refreshed, monkeypatch):
    from tradelake.operators import running_totals

    read = []
    merge = running_totals.merge
    monkeypatch.setattr(running_totals, "merge", lambda totals, revenue, days: read.append(revenue.count()) or merge(
        totals, revenue, days))
    before = refreshed.read("gold", "mostvaluableclient")
    refreshed.gold_stream()
    assert read == []
    same_rows(refreshed.read("gold", "mostvaluableclient"), before)


def test_gold_takes_only_the_columns_of_its_totals(spark, small, monkeypatch):
    taken, merge = [], running_totals.merge
    monkeypatch.setattr(running_totals, "merge", lambda totals, revenue, days: taken.append(revenue.columns) or merge(
        totals, revenue, days))
    StreamingFlow(spark, small, root=tempfile.mkdtemp(prefix="lakehouse-")).refresh()
    assert taken == [running_totals.REVENUE_COLUMNS]


def test_only_own_versions_expire(spark, tmp_path):
    root = str(tmp_path / "table")
    for n in range(4):
        spark.range(n).write.parquet(versioned.version_path(root, n))  # As by an earlier process.
    versioned.write_version(spark.range(9), root, 4)
    versioned.write_version(spark.range(7), root, 5)
    versioned.expire(spark, root, 1)
    assert versioned.finished(spark, root) == [0, 1, 2, 3, 5]
    assert versioned.replaced(spark, root, 2) == [versioned.version_path(root, n) for n in range(3)]
    assert versioned.read_latest(spark, root).count() == 7


def test_latest_versions_merge_only_new_deliveries(spark, small):
    from tradelake.operators import latest
    from tradelake.streaming import stateful

    landing = tempfile.mkdtemp(prefix="landing-")
    source = Flow(spark, small)
    flow = StreamingFlow(spark, landing, root=os.path.join(landing, "_lakehouse"))
    table = flow.layout.table("silver", "trades_latest_version")
    early = F.col("importado_em") < F.lit("2024-07-01").cast("timestamp")
    for step, part in enumerate((~early, early)):
        for feed in schemas.TRADE_FEEDS:
            _land(source.feed(feed).filter(part), landing, feed, f"part={step}")
        merged = stateful.latest_versions(flow)
    newest = versioned.latest_version(spark, table)
    stateful.latest_versions(flow)
    assert versioned.latest_version(spark, table) == newest
    rows = latest.delivery_rows(*[source.feed(feed) for feed in schemas.TRADE_FEEDS])
    same_rows(latest.current_rows(merged), latest.current_rows(latest.merge(None, rows)))
