"""Batch derivation of every layer from the landing tables, as one lazily built plan.

``Flow`` hands out the silver and gold DataFrames of a landing location; reports build on
them, so Catalyst sees the whole query (scan, rules, joins, aggregation) and prunes columns
and pushes filters down to the Parquet scans of the feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from ..functions.money import FEE_RATE
from ..operators import conform, pricing, quality, segmentation
from ..session import ensure_utc
from ..sources.feeds import read_feed
from ..sources.lakehouse import reliable_checkpoint


@dataclass
class Flow:
    spark: SparkSession
    data_dir: str
    as_of: str | None = None
    fee_rate: float = FEE_RATE
    recent_days: int = segmentation.RECENT_DAYS
    labelled_ranks: int = segmentation.LABELLED_RANKS
    stamp: Column | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def _memo(self, key: tuple, build) -> DataFrame:
        """Build each DataFrame once per flow.  Only the lazy plan object is kept (nothing is
        cached in memory); reusing it keeps driver-side plan construction short."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def feed(self, name: str) -> DataFrame:
        return self._memo(("feed", name), lambda: read_feed(self.spark, self.data_dir, name))

    def trades_all(self, unified: bool = False) -> DataFrame:
        """Both trade feeds in silver shape, before the rules."""
        return self._memo(("trades_all", unified), lambda: conform.unified_trades(
            self.feed("transaction_btc"), self.feed("transaction_commodities"), self.stamp, unified))

    def trades(self, unified: bool = False) -> DataFrame:
        return self._memo(("trades", unified), lambda: quality.trade_rules().keep(self.trades_all(unified)))

    def quotes_all(self) -> DataFrame:
        return self._memo(("quotes_all",), lambda: conform.unified_quotes(
            self.feed("quotation_btc"), self.feed("quotation_yfinance"), self.stamp))

    def quotes(self) -> DataFrame:
        return self._memo(("quotes",), lambda: quality.quote_rules(conform.as_of_column(self.as_of))
                          .keep(self.quotes_all()))

    def customers_all(self) -> DataFrame:
        return self._memo(("customers_all",), lambda: conform.customer_dimension(
            self.feed("customer_feed"), self.stamp))

    def customers(self) -> DataFrame:
        return self._memo(("customers",), lambda: quality.customer_rules().keep(self.customers_all()))

    def combinations(self, customer_extra: tuple[str, ...] = ()) -> DataFrame:
        return self._memo(("combinations", customer_extra), lambda: pricing.combinations(
            self.trades(), self.quotes(), self.customers(), self.fee_rate, self.stamp, customer_extra))

    def revenue(self, customer_extra: tuple[str, ...] = ()) -> DataFrame:
        return self._memo(("revenue", customer_extra), lambda: quality.revenue_rules().keep(
            self.combinations(customer_extra)))

    def priced(self) -> DataFrame:
        """The revenue rows' customer, asset, time and money, computed once and kept in the shared
        checkpoint folder, for reports that read them several times."""
        return self._memo(("priced",), lambda: reliable_checkpoint(self.revenue().select(
            "customer_sk", "cliente_id", "asset_symbol", "data_hora", "gross_value", "fee_revenue")))

    def gold(self, sort: bool = True) -> DataFrame:
        return self._memo(("gold", sort), lambda: segmentation.customer_ranking(
            self.priced(), self.recent_days, self.labelled_ranks, self.stamp, sort))
