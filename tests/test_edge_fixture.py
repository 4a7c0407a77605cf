"""Hand-written feeds that exercise every rule, the fan-out of the hour join, the 30-day edge
and a rank tie; the expected results follow from the flow's definition.  All rows are made up
for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.operators import conform, pricing, quality, segmentation

CUSTOMERS = [
    ("K1", "Um", "abc", "Financeiro", "Brasil", "SP", "Santos", "2023-01-01 00:00:00.000001+00:00"),
    ("K2", "Dois", "00.000.000/0001-02", "Indústria", "Alemanha", "MT", "Ulm", "2023-01-02 00:00:00+00:00"),
    ("K3", "Três", None, "Varejo", "Estados Unidos", "NY", "Albany", "2023-01-03 00:00:00+00:00"),
    ("K4", "Quatro", "00.000.000/0001-04", "Tecnologia", "Brasil", "RJ", "Niterói", "2023-01-04 00:00:00+00:00"),
    ("K5", "Cinco", "00.000.000/0001-05", "Industria", "Brasil", "SP", "Santos", "2023-01-05 00:00:00+00:00"),
    ("K6", "Seis", "00.000.000/0001-06", "Varejo", "Portugal", "LX", "Lisboa", "2023-01-06 00:00:00+00:00"),
    (None, "Sete", "00.000.000/0001-07", "Varejo", "Brasil", "SP", "Santos", "2023-01-07 00:00:00+00:00"),
]
QUOTES_BTC = [
    ("BTC-USD", 100.0, "USD", "2024-01-01 10:00:00+00:00"),
    ("BTC-USD", 110.0, "USD", "2024-01-01 10:30:00+00:00"),
    ("ETH-USD", 200.0, "USD", "2024-03-01 10:00:00+00:00"),
    ("BTC-USD", 0.0, "USD", "2024-01-01 11:00:00+00:00"),
    ("BTC-USD", 100.0, "EUR", "2024-01-01 12:00:00+00:00"),
    (None, 100.0, "USD", "2024-01-01 13:00:00+00:00"),
    ("BTC-USD", 100.0, "USD", "2199-01-01 00:00:00+00:00"),
]
QUOTES_FUT = [
    ("gc=f", 2000.0, "USD", "2024-01-31 10:00:00+00:00"),
    ("CL=F", 80.0, "USD", "2024-01-31 09:00:00+00:00"),
    ("SI=F", 20.0, "USD", "2024-02-15 10:00:00+00:00"),
    ("GOLD", 1.0, "USD", "2024-01-31 10:00:00+00:00"),
]
_IMP = dt.datetime(2024, 6, 1)
TRADES_BTC = [
    ("B1", "2024-01-01 10:15:00+00:00", "BTC", 0.5, "VENDA", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B2", "2024-01-01 10:45:00+00:00", "btc-usd", 2.0, "COMPRA", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B3", "2024-03-01 07:00:00-03:00", "ETH", 1.0, "VENDA", "BRL", "K2", "RETAIL", "BR", "b", _IMP),
    ("B4", "2024-01-01 11:10:00+00:00", "BTC", 1.0, "VENDA", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B5", "2024-01-01 10:15:00+00:00", "BTC", 0.0, "VENDA", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B6", "junk", "BTC", 1.0, "VENDA", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B7", "2024-01-01 10:15:00+00:00", "BTC", 1.0, "venda", "USD", "K1", "ONLINE", "US", "b", _IMP),
    ("B8", "2024-01-01 10:15:00+00:00", "BTC", None, "VENDA", "USD", "K1", "ONLINE", "US", "b", _IMP),
]
TRADES_COM = [
    ("M1", "2024-01-31 10:00:00+00:00", "gold", 1.0, "COMPRA", "oz", "USD", "K3", "RETAIL", "US", "m", _IMP),
    ("M2", "2024-01-31 09:59:59+00:00", "OIL", 10.0, "VENDA", "bbl", "USD", "K3", "RETAIL", "US", "m", _IMP),
    ("M3", "2024-02-15 10:05:00+00:00", "SILVER", 5.0, "VENDA", "oz", "USD", "K2", "DISTRIB", "EU", "m", _IMP),
    ("M4", "2024-02-15 10:06:00+00:00", "SILVER", 1.0, "COMPRA", "oz", "USD", "K4", "ONLINE", "BR", "m", _IMP),
    ("M5", "2024-01-31 10:05:00+00:00", "GC=F", 1.0, "VENDA", "oz", "USD", "K1", "ONLINE", "BR", "m", _IMP),
    ("M6", "2024-02-15 10:07:00+00:00", "SILVER", 1.0, "VENDA", "oz", "USD", "K5", "ONLINE", "BR", "m", _IMP),
]


@pytest.fixture(scope="module")
def layers(spark):
    customers = conform.silver_customers(spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS))
    quotes = conform.silver_quotes(spark.createDataFrame(QUOTES_BTC, schemas.QUOTATION),
                                   spark.createDataFrame(QUOTES_FUT, schemas.QUOTATION))
    trades = conform.silver_trades(spark.createDataFrame(TRADES_BTC, schemas.TRANSACTION_BTC),
                                   spark.createDataFrame(TRADES_COM, schemas.TRANSACTION_COMMODITIES))
    revenue = pricing.silver_revenue(trades, quotes, customers)
    gold = segmentation.customer_ranking(revenue)
    return {"customers": customers, "quotes": quotes, "trades": trades, "revenue": revenue, "gold": gold}


def test_silver_counts(layers):
    assert sorted(r.customer_id for r in layers["customers"].collect()) == ["K1", "K2", "K3", "K4"]
    assert layers["quotes"].count() == 7
    assert sorted(r.transaction_id for r in layers["trades"].collect()) == [
        "B1", "B2", "B3", "B4", "M1", "M2", "M3", "M4", "M6"]


def test_customer_pseudonymisation(layers):
    rows = {r.customer_id: r for r in layers["customers"].collect()}
    assert rows["K3"].documento_hash is None
    assert rows["K1"].documento_hash == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert "documento" not in layers["customers"].columns
    assert len({r.customer_sk for r in rows.values()}) == 4


def test_symbols(layers):
    symbols = {(r.ativo_original, r.asset_symbol) for r in layers["quotes"].collect()}
    assert ("ETH-USD", "BTC") in symbols and ("GOLD", "UNKNOWN") in symbols and ("gc=f", "GOLD") in symbols


def test_revenue_rows(layers):
    got = sorted((r.transaction_id, r.cliente_id, r.preco_cotacao, r.gross_value, r.gross_value_sinal, r.fee_revenue)
                 for r in layers["revenue"].collect())
    expected = sorted([
        ("B1", "K1", 100.0, 50.0, 50.0, 0.125), ("B2", "K1", 100.0, 200.0, -200.0, 0.5),
        ("B2", "K1", 110.0, 220.0, -220.0, 0.55), ("B3", "K2", 200.0, 200.0, 200.0, 0.5),
        ("M1", "K3", 2000.0, 2000.0, -2000.0, 5.0), ("M2", "K3", 80.0, 800.0, 800.0, 2.0),
        ("M3", "K2", 20.0, 100.0, 100.0, 0.25), ("M4", "K4", 20.0, 20.0, -20.0, 0.05)])
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])


def test_gold(layers):
    rows = {r.cliente_id: r for r in layers["gold"].collect()}
    assert set(rows) == {"K1", "K2", "K3", "K4"}
    k1, k2, k3, k4 = (rows[k] for k in ("K1", "K2", "K3", "K4"))
    assert (k1.total_transacoes, k1.ranking_por_transacoes, k1.classificacao_cliente) == (3, 1, "Top 1")
    assert (k2.ranking_por_transacoes, k2.classificacao_cliente) == (2, "Top 2")
    assert (k3.ranking_por_transacoes, k3.classificacao_cliente) == (2, "Top 2")
    assert (k4.ranking_por_transacoes, k4.classificacao_cliente) == (4, "Outros")
    assert k1.valor_total == pytest.approx(470.0) and k1.ticket_medio == pytest.approx(470.0 / 3)
    assert k1.comissao_total == pytest.approx(1.175)
    assert k3.valor_total == pytest.approx(2800.0) and k3.comissao_total == pytest.approx(7.0)
    # The cutoff is 2024-01-31 10:00: M1 sits exactly on it, M2 one second before.
    assert (k1.transacoes_ultimos_30_dias, k2.transacoes_ultimos_30_dias,
            k3.transacoes_ultimos_30_dias, k4.transacoes_ultimos_30_dias) == (0, 2, 1, 1)
    assert k2.primeira_transacao == dt.datetime(2024, 2, 15, 10, 5)
    assert k2.ultima_transacao == dt.datetime(2024, 3, 1, 10, 0)


def test_gold_is_sorted(layers):
    counts = [r.total_transacoes for r in layers["gold"].collect()]
    assert counts == sorted(counts, reverse=True)


def test_rule_partition(layers, spark):
    """Kept plus quarantined rows equal the input, rule by rule counts add up."""
    shaped = conform.unified_trades(spark.createDataFrame(TRADES_BTC, schemas.TRANSACTION_BTC),
                                    spark.createDataFrame(TRADES_COM, schemas.TRANSACTION_COMMODITIES))
    rules = quality.trade_rules()
    rejected = {r.transaction_id: r.failed_rules for r in rules.reject(shaped).collect()}
    assert rejected == {"B5": ["quantidade_positiva"], "B6": ["data_hora_not_null"],
                        "B7": ["tipo_operacao_valido"], "B8": ["quantidade_positiva"],
                        "M5": ["asset_symbol_valido"]}
    counts = {r.rule: (r.passed, r.failed) for r in rules.counts(shaped).collect()}
    assert all(p + f == 14 for p, f in counts.values())
    assert counts["quantidade_positiva"] == (12, 2)


def test_revenue_rules_reject_later_quote(spark, layers):
    combos = pricing.combinations(layers["trades"], layers["quotes"], layers["customers"])
    rejected = quality.revenue_rules().reject(combos).collect()
    assert [(r.transaction_id, r.failed_rules) for r in rejected] == [("B1", ["cotacao_valida"])]
    assert combos.filter(F.col("transaction_id") == "M6").count() == 0
