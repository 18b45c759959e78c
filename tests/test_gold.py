"""The seven gold marts against plain-Python versions, on the sf0.01 and odd tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import bruteforce
import bruteforce_gold as BG
import bruteforce_silver as BS
from lakeledger.plans.pipeline import lakehouse

AS_OF = dt.date(2026, 1, 1)
KEYS = {"fct_customer_profile": ("customer_id",), "fct_product_summary": ("account_id",),
        "fct_transaction_patterns": ("transaction_id",), "fct_revenue": ("customer_id", "channel"),
        "fct_loan_portfolio": ("loan_id",), "fct_credit_risk": ("customer_id",),
        "fct_digital_engagement": ("customer_id",)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_dir):
    source = f"{data_dir.rstrip('/')}/{request.param}"
    if not os.path.isdir(source):
        pytest.skip(f"{source} is not there")

    def read(name):
        return pq.read_table(f"{source}/{name}.parquet").to_pylist()

    staging = bruteforce.staging_tables(read("landed_records"))
    lookups = BS.Lookups(read("label_map"), read("usd_rates"), read("country_currency"))
    return lakehouse(spark, source, AS_OF).gold(), BG.gold(BS.silver(staging, lookups, AS_OF))


@pytest.mark.parametrize("table", list(KEYS))
def test_gold_table(both, table):
    spark_tables, want_tables = both
    key = KEYS[table]
    got = {tuple(r[k] for k in key): r.asDict() for r in spark_tables[table].collect()}
    want = {tuple(r[k] for k in key): r for r in want_tables[table]}
    assert len(got) == spark_tables[table].count()
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert list(g) == list(w), table
        diffs = {c: (g[c], w[c]) for c in w if g[c] != w[c]}
        assert not diffs, (table, k, diffs)
