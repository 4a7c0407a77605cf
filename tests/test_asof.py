"""As-of pricing on hand-built rows (made up for the test): the latest quote at or before the
trade, at most 24 hours older, highest price on a tie, never a later quote or another symbol."""

import datetime as dt

from tradelake.operators.asof import latest_quote_within

T = dt.datetime


def trades(spark, rows):
    return spark.createDataFrame(
        [(i, s, t, t.replace(minute=0, second=0)) for i, s, t in rows],
        "transaction_id string, asset_symbol string, data_hora timestamp, data_hora_aproximada timestamp")


def quotes(spark, rows):
    return spark.createDataFrame(
        [(s, t, t.replace(minute=0, second=0), p) for s, t, p in rows],
        "asset_symbol string, horario_coleta timestamp, data_hora_aproximada timestamp, preco double")


def priced(spark, trade_rows, quote_rows):
    out = latest_quote_within(trades(spark, trade_rows), quotes(spark, quote_rows), 24)
    return {r.transaction_id: (r.timestamp_cotacao, r.preco_cotacao) for r in out.collect()}


def test_previous_hour_and_same_hour(spark):
    got = priced(spark,
                 [("a", "BTC", T(2024, 1, 2, 10, 15)), ("b", "BTC", T(2024, 1, 2, 10, 45))],
                 [("BTC", T(2024, 1, 2, 9, 50), 1.0), ("BTC", T(2024, 1, 2, 10, 30), 2.0),
                  ("BTC", T(2024, 1, 2, 10, 50), 3.0), ("GOLD", T(2024, 1, 2, 10, 10), 9.0)])
    assert got == {"a": (T(2024, 1, 2, 9, 50), 1.0), "b": (T(2024, 1, 2, 10, 30), 2.0)}


def test_age_limit_is_inclusive(spark):
    got = priced(spark,
                 [("edge", "OIL", T(2024, 1, 3, 12, 0)), ("stale", "OIL", T(2024, 1, 3, 12, 1))],
                 [("OIL", T(2024, 1, 2, 12, 0), 70.0)])
    assert got == {"edge": (T(2024, 1, 2, 12, 0), 70.0)}


def test_tie_takes_highest_price_and_no_quote_drops(spark):
    got = priced(spark,
                 [("tie", "GOLD", T(2024, 1, 5, 8, 30)), ("none", "SILVER", T(2024, 1, 5, 8, 30))],
                 [("GOLD", T(2024, 1, 5, 8, 0), 10.0), ("GOLD", T(2024, 1, 5, 8, 0), 12.0),
                  ("SILVER", T(2024, 1, 5, 9, 0), 1.0)])
    assert got == {"tie": (T(2024, 1, 5, 8, 0), 12.0)}


def test_quote_at_trade_time_counts(spark):
    got = priced(spark, [("same", "BTC", T(2024, 2, 1, 0, 0))], [("BTC", T(2024, 2, 1, 0, 0), 5.0)])
    assert got == {"same": (T(2024, 2, 1, 0, 0), 5.0)}
