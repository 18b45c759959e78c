"""Every report against its SQL statement run by DuckDB over the stored marts."""

import datetime as dt
import math
from decimal import Decimal
from urllib.parse import urlparse

import duckdb
import pytest

from lakeledger import jobs
from lakeledger.plans import reports as R
from lakeledger.plans.gold import GOLD_TABLES
from lakeledger.plans.pipeline import lakehouse

REPORTS = [
    "balance_by_country", "transactions_by_weekday", "product_mix", "customers_by_risk_tier",
    "products_per_customer", "channel_preference_by_age", "transactions_by_channel", "category_spend_ranking",
    "interest_by_loan_type", "revenue_by_segment", "revenue_by_source", "fee_revenue_by_channel",
    "mobile_adoption", "transaction_failure_rate", "credit_bands_by_country", "utilization_vs_delinquency",
    "delinquency_by_segment", "portfolio_by_status", "loan_aging", "new_customers_by_month",
    "customers_by_city", "customer_status_share", "segments_by_age", "kyc_by_country", "customers_by_country",
    "monthly_transaction_volume",
]


@pytest.fixture(scope="module")
def marts(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    lh = lakehouse(spark, source)
    lh.gold()
    con = duckdb.connect()
    for name in GOLD_TABLES:
        files = [urlparse(file).path for file in lh.table("gold", name).inputFiles()]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files!r})")
    return source, con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, marts, name):
    source, con = marts
    df = getattr(jobs, name)(spark, source)
    want = con.execute(getattr(R, name.upper() + "_SQL")).fetchall()
    assert _rows(df.collect()) == _rows(want)
