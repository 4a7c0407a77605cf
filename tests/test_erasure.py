"""Erased customers leave every table and stay out. Rows are made up for the test."""

import glob

from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.sources.csv_landing import CSV_OPTIONS
from tradelake.streaming import erasure
from tradelake.streaming.flow import StreamingFlow


def deliver(spark, landing, step):
    """Two customers, a trade of each, and a line of each that holds text as its quantity."""
    customers = [(f"C{n}", "x", None, "Varejo", "Brasil", "SP", None, "2023-01-01 00:00:00+00:00") for n in (1, 2)]
    trades = [(f"T{step}{n}{q}", "2024-01-01 10:30:00+00:00", "BTC", q, "VENDA", "USD", f"C{n}", "ONLINE", "US", "f",
               "2024-01-02 00:00:00.000000Z") for n in (1, 2) for q in ("1.0", "much")]
    quotes = [("BTC-USD", 40000.0, "USD", "2024-01-01 10:00:00+00:00")] if not step else []
    for feed, rows in {"customer_feed": customers, "transaction_btc": trades, "quotation_btc": quotes,
                       "transaction_commodities": [], "quotation_yfinance": []}.items():
        names = schemas.FEEDS[feed].names
        table = spark.createDataFrame(rows, ", ".join(
            f"{n} {'double' if n == 'preco' else 'string'}" for n in names)).coalesce(1)
        table.write.options(**CSV_OPTIONS).mode("append").csv(f"{landing}/{feed}")


def test_erased_customers_stay_out(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "lake")
    flow = StreamingFlow(spark, landing, root=root, csv=True)
    deliver(spark, landing, 0)
    flow.refresh()
    assert flow.read("silver", "fact_transaction_revenue").count() == 2
    report = {r.table_name: tuple(r)[2:] for r in flow.erase(spark.createDataFrame([(" c1 ",)], "customer_id string")).collect()}
    assert report["customers"] == report["transaction_btc"] == report["mostvaluableclient"] == (2, 1, 1)
    assert report["quotation_btc"] == (1, 0, 1) and report["quotation_yfinance"] == (0, 0, 0)
    for step in (1, 2):
        # Delivered again, and to a flow that is started anew.
        deliver(spark, landing, step)
        flow = StreamingFlow(spark, landing, root=root, csv=True)
        flow.refresh()
    assert {r.cliente_id for r in flow.read("gold", "mostvaluableclient").collect()} == {"C2"}
    assert flow.read("bronze", "transaction_btc").where("cliente_id = 'C1'").isEmpty()
    assert flow.broken_lines("transaction_btc").count() == 3
    # No file below the lakehouse holds the id any more.
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        table = spark.read.parquet(path)
        for column in (c for c, kind in table.dtypes if kind == "string"):
            assert table.where(F.col(column).contains("C1")).isEmpty(), path


def test_stopped_rebuild_changes_nothing(spark, tmp_path, monkeypatch):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "lake")
    flow = StreamingFlow(spark, landing, root=root, csv=True)
    deliver(spark, landing, 0)
    flow.refresh()
    with monkeypatch.context() as patched:
        patched.setattr(StreamingFlow, "gold_stream", lambda self: 1 / 0)
        try:
            flow.rebuild()
        except ZeroDivisionError:
            pass
    assert StreamingFlow(spark, landing, root=root).layout.build == flow.layout.build == 0
    flow.rebuild()
    assert StreamingFlow(spark, landing, root=root).layout.build == 2
    assert flow.read("gold", "mostvaluableclient").count() == 2


def test_counting_reads_a_table_once(spark, tmp_path):
    root, read = str(tmp_path), spark.sparkContext.accumulator(0)
    erasure.remember(spark.createDataFrame([("C1",), ("c2 ",)], "customer_id string"), root)

    def passed_on(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    rows = spark.createDataFrame([(" c1",), ("C1",), ("C2",), ("C3",), (None,)], "cliente_id string")
    assert erasure.counted(rows.mapInPandas(passed_on, rows.schema), root) == (5, 3)
    assert read.value == 5
    assert erasure.counted(rows.limit(0), root) == (0, 0)
