"""Every query that has reference SQL returns the same rows as DuckDB running that SQL over
the same landing tables: on the small odd-rows copy (nulls, repeats, repeated keys) and on
the smallest scale."""

import os

import pytest

from tests.support import assert_same_rows, data_root, duck
from tradelake.plans import reference_sql
from tradelake.plans.catalog import QUERIES

# Queries that write and refresh lakehouse tables are checked in test_streaming.py.
STREAMING = {n for n in QUERIES if n.startswith(("bronze_", "stream_")) or n in {
    "silver_trades", "silver_quotes", "silver_customers", "silver_revenue", "segmentation_end_to_end",
    "layered_publish"}}
BATCH = sorted(n for n in reference_sql.available() if n in QUERIES and n not in STREAMING)
SCALES = [s for s in ("odd", "sf0.001") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, scale, name):
    folder, con = scale
    assert_same_rows(QUERIES[name](spark, folder), con.sql(reference_sql.statement(name)))
