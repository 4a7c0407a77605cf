"""The fee ledger, kept up to date from the bronze trades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .. import schemas
from ..operators import latest, ledger
from ..sources import storage
from .flow import SILVER_CUSTOMERS, SILVER_QUOTES, StreamingFlow


def refresh(flow: StreamingFlow) -> DataFrame:
    """Book all trade deliveries that arrived since the last refresh and return the whole ledger.

    Rows are only ever appended. A refresh that is stopped part-way and run again books what is missing.
    Fees follow from the quotes and customers known at the time; later ones change no booked row.
    """
    flow.bronze(*schemas.FEEDS)
    flow.silver_quotes()
    flow.silver_customers()
    root = flow.layout.table("gold", "fee_ledger")
    storage.mkdirs(flow.spark, root)

    def read() -> DataFrame:
        return flow.spark.read.schema(ledger.SCHEMA).parquet(root)

    def book(deliveries: DataFrame, batch_id: int) -> None:
        versions = ledger.trade_versions(deliveries, flow.read("silver", SILVER_QUOTES),
                                         flow.read("silver", SILVER_CUSTOMERS), flow.fee_rate)
        ledger.entries(versions, read()).write.mode("append").parquet(root)

    trades = latest.delivery_rows(*[flow.bronze_stream(feed) for feed in schemas.TRADE_FEEDS])
    with flow.lock():
        (trades.writeStream.option("checkpointLocation", flow.layout.checkpoint("gold", "fee_ledger"))
         .foreachBatch(book).trigger(availableNow=True).start().awaitTermination())
    return read()
