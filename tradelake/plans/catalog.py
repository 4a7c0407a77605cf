"""Every query of the library by name; each is a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from . import customer_reports, estimates, history_reports, lakehouse_jobs, layers, market_reports, quality_reports, revenue_reports

QUERIES = {
    "bronze_customers": lakehouse_jobs.bronze_customers,
    "bronze_transaction_btc": lakehouse_jobs.bronze_transaction_btc,
    "bronze_transaction_commodities": lakehouse_jobs.bronze_transaction_commodities,
    "bronze_quotation_btc": lakehouse_jobs.bronze_quotation_btc,
    "bronze_quotation_yfinance": lakehouse_jobs.bronze_quotation_yfinance,
    "silver_trades": lakehouse_jobs.silver_trades,
    "silver_quotes": lakehouse_jobs.silver_quotes,
    "silver_customers": lakehouse_jobs.silver_customers,
    "silver_revenue": lakehouse_jobs.silver_revenue,
    "gold_customer_ranking": lakehouse_jobs.gold_customer_ranking,
    "segmentation_end_to_end": lakehouse_jobs.segmentation_end_to_end,
    "layered_publish": lakehouse_jobs.layered_publish,
    "stream_expectation_metrics": lakehouse_jobs.stream_expectation_metrics,
    "stream_gold_refresh": lakehouse_jobs.stream_gold_refresh,
    "stream_hourly_fees": lakehouse_jobs.stream_hourly_fees,
    "stream_trade_dedup": lakehouse_jobs.stream_trade_dedup,
    "stream_price_join_watermarked": lakehouse_jobs.stream_price_join_watermarked,
    "trades_latest_version": lakehouse_jobs.trades_latest_version,
    "silver_trades_unified_symbols": layers.silver_trades_unified_symbols,
    "revenue_by_symbol_day": revenue_reports.revenue_by_symbol_day,
    "fees_by_channel_market": revenue_reports.fees_by_channel_market,
    "fees_by_segment_country": revenue_reports.fees_by_segment_country,
    "revenue_rollup_cube": revenue_reports.revenue_rollup_cube,
    "revenue_by_state": revenue_reports.revenue_by_state,
    "currency_mismatch_report": revenue_reports.currency_mismatch_report,
    "customer_net_flow": revenue_reports.customer_net_flow,
    "vwap_by_symbol_day": revenue_reports.vwap_by_symbol_day,
    "monthly_active_customers": revenue_reports.monthly_active_customers,
    "customer_monthly_fees": revenue_reports.customer_monthly_fees,
    "daily_fee_running_total": revenue_reports.daily_fee_running_total,
    "rolling_30d_fees": revenue_reports.rolling_30d_fees,
    "customer_asset_mix": revenue_reports.customer_asset_mix,
    "cross_asset_customers": revenue_reports.cross_asset_customers,
    "fanout_inflation_report": revenue_reports.fanout_inflation_report,
    "late_trade_revenue_impact": revenue_reports.late_trade_revenue_impact,
    "top_customers": customer_reports.top_customers,
    "at_risk_customers": customer_reports.at_risk_customers,
    "top_customers_by_fees": customer_reports.top_customers_by_fees,
    "segment_tier_counts": customer_reports.segment_tier_counts,
    "customer_rfm_scores": customer_reports.customer_rfm_scores,
    "inactive_customers": customer_reports.inactive_customers,
    "customer_360": customer_reports.customer_360,
    "monthly_customer_ranking": customer_reports.monthly_customer_ranking,
    "tier_changes_monthly": customer_reports.tier_changes_monthly,
    "cohort_retention": customer_reports.cohort_retention,
    "customer_trade_gaps": customer_reports.customer_trade_gaps,
    "expectation_metrics": lakehouse_jobs.expectation_metrics,
    "trade_quarantine": lakehouse_jobs.trade_quarantine,
    "quote_quarantine": lakehouse_jobs.quote_quarantine,
    "customer_quarantine": lakehouse_jobs.customer_quarantine,
    "revenue_rule_rejects": quality_reports.revenue_rule_rejects,
    "duplicate_trade_ids": quality_reports.duplicate_trade_ids,
    "duplicate_customer_ids": quality_reports.duplicate_customer_ids,
    "import_lag_report": quality_reports.import_lag_report,
    "source_file_quality": quality_reports.source_file_quality,
    "symbol_mapping_audit": quality_reports.symbol_mapping_audit,
    "pii_leak_check": quality_reports.pii_leak_check,
    "state_country_check": quality_reports.state_country_check,
    "buy_sell_imbalance": market_reports.buy_sell_imbalance,
    "hourly_trade_volume": market_reports.hourly_trade_volume,
    "customer_net_position": market_reports.customer_net_position,
    "unit_consistency_check": market_reports.unit_consistency_check,
    "quote_daily_ohlc": market_reports.quote_daily_ohlc,
    "quote_fanout_hours": market_reports.quote_fanout_hours,
    "quote_hourly_returns": market_reports.quote_hourly_returns,
    "quote_forward_fill": market_reports.quote_forward_fill,
    "unmatched_trades": market_reports.unmatched_trades,
    "quote_coverage_gaps": market_reports.quote_coverage_gaps,
    "orphan_trade_customers": market_reports.orphan_trade_customers,
    "asof_price_join": market_reports.asof_price_join,
    "approx_distinct_customers_daily": estimates.approx_distinct_customers_daily,
    "approx_ticket_quantiles": estimates.approx_ticket_quantiles,
    "sampled_fee_estimate": estimates.sampled_fee_estimate,
    "target_kpis_monthly": history_reports.target_kpis_monthly,
    "fee_forecast_by_asset": history_reports.fee_forecast_by_asset,
    "customer_fifo_gains": history_reports.customer_fifo_gains,
    "customer_segment_migration": lakehouse_jobs.customer_segment_migration,
    "quarantine_replay": lakehouse_jobs.quarantine_replay,
    "customer_erasure": lakehouse_jobs.customer_erasure,
    "customer_activity_shifts": history_reports.customer_activity_shifts,
    "faulty_quote_impact": lakehouse_jobs.faulty_quote_impact,
    "fee_ledger": lakehouse_jobs.fee_ledger,
    "silver_trades_batch": layers.silver_trades_batch,
    "silver_quotes_batch": layers.silver_quotes_batch,
    "silver_customers_batch": layers.silver_customers_batch,
    "silver_revenue_batch": layers.silver_revenue_batch,
    "gold_customer_ranking_batch": layers.gold_customer_ranking_batch,
    "approx_distinct_customers_by_asset": estimates.approx_distinct_customers_by_asset,
}
