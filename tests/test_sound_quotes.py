"""Faulty quotes are told by the median around them, on quotes made up for the test."""

import datetime as dt
import random
import statistics

from tradelake.operators.sound_quotes import judged

SCHEMA = "asset_symbol string, data_hora_aproximada timestamp, horario_coleta timestamp, preco double"


def quote(asset, minutes, price):
    time = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minutes)
    return asset, time.replace(minute=0), time, price


def test_equals_a_median_of_every_window(spark):
    random.seed(9)
    quotes = [quote(asset, 30 * random.randrange(200), random.choice([base, base * 1.1, base * 1.6, base / 20]))
              for asset, base in (("BTC", 60000.0), ("OIL", 80.0)) for _ in range(150)]
    quotes += [quote("GOLD", 0, 2000.0)] * 3 + [quote("GOLD", 720, 3000.0)] * 2 + [quote("GOLD", 1441, 9.0)]
    expected = []
    for asset, hour, time, price in quotes:
        middle = statistics.median(q[3] for q in quotes if q[0] == asset and abs(q[2] - time) <= dt.timedelta(hours=12))
        expected.append((asset, hour, time, price, middle, price > 1.5 * middle or price < middle / 1.5))
    got = [tuple(r) for r in judged(spark.createDataFrame(quotes, SCHEMA)).collect()]
    assert sorted(got) == sorted(expected)
