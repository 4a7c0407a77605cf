"""Forecasts and monthly clusters keep what they promise, on small series made up for the test."""

import datetime as dt

import pytest

from tradelake.plans.history_reports import forecast


def month(n):
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def forecasts(spark, fees):
    rows = [("feeds", "OIL", month(n), float(fee)) for n, fee in enumerate(fees)]
    out = forecast(spark.createDataFrame(rows, "source string, asset_symbol string, month date, fee double"))
    return {r.month: r for r in out.collect()}


def test_forecast_of_equal_months_is_that_value(spark):
    got = forecasts(spark, [7.1] * 16)
    assert sorted(got) == [month(n) for n in range(1, 17)]
    assert all(r.forecast_fee == pytest.approx(7.1) for r in got.values())
    assert got[month(16)].actual_fee is None


def test_forecast_does_not_look_ahead(spark):
    fees = [3, 9, 4, 0, 12, 5, 8, 1, 9, 9, 2, 7, 6, 11, 5, 4]
    before, after = forecasts(spark, fees), forecasts(spark, fees[:14] + [900, 0])
    assert all(before[month(n)].forecast_fee == after[month(n)].forecast_fee for n in range(1, 15))
