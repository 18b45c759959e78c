"""Table-level scenarios on small hand-made exports.

All records here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from lakeledger.plans.pipeline import Lakehouse
from made_up_exports import customer, write_source


@pytest.fixture(scope="module")
def lake(spark):
    records = [
        ("f1.json", [
            customer("C1", accounts=[{"account_id": "A1", "currency": "AAD", "balance": "10"},
                                     {"account_id": "AX", "currency": "AAD", "balance": "1"}],
                     loans=[{"loan_id": "L1", "outstanding_balance": "1", "interest_rate": "6", "status": "late"},
                            {"loan_id": "L2", "outstanding_balance": "1", "interest_rate": "6"}],
                     credit_info={}),
            customer("C2", accounts=[{"account_id": "A2", "balance": "5", "currency": "usd"},
                                     {"account_id": "A2", "balance": "7", "currency": "usd"}],
                     transactions=[{"transaction_id": "T1", "account_id": "A2", "amount": "3", "currency": "EUR",
                                    "type": "comision", "status": "completada", "date": "2024-03-04"},
                                   {"transaction_id": "T2", "account_id": "NOPE", "amount": "2", "currency": "USD",
                                    "type": "fee", "status": "Completed", "date": "2024-03-05"}],
                     credit_info={"credit_score": None}),
            '{"customer_id": "C9", "first_name": "trunc',
            {"first_name": "no id", "accounts": []},
            {"first_name": "no id again", "loans": None},
        ]),
        ("f2.json", [
            customer("C1", status="closed", accounts=[{"account_id": "A1", "currency": "AAD", "balance": "20"}],
                     lat=12.50, credit_info={"credit_score": 700, "total_limit": "10", "total_used": "5"}),
            customer("C3", loans=[{"loan_id": "L3", "outstanding_balance": "5"}]),
        ]),
    ]
    return Lakehouse(spark, write_source(records), dt.date(2026, 1, 1))


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_latest_customer_and_surviving_children(lake):
    stg = lake.staging()
    cust = rows(stg["stg_customers"], "customer_id")
    assert cust["C1"]["status"] == "closed"
    assert cust["C1"]["lat"] == "12.5"
    acct = rows(stg["stg_accounts"], "account_id")
    assert acct["A1"]["balance"] == "20"
    assert acct["AX"]["balance"] == "1"          # from a superseded record, still kept
    assert acct["A2"]["balance"] == "7"          # later array position wins
    assert None in cust and cust[None]["first_name"] == "no id again"
    assert "C9" not in cust                      # truncated text is not a record


def test_empty_credit_objects_have_no_profile(lake):
    credit = rows(lake.silver()["dim_credit_info"], "customer_id")
    assert set(credit) == {"C1"}
    assert credit["C1"]["credit_score"] == 700


def test_loans_currency_and_revenue_rounding(lake):
    silver = lake.silver()
    loans = rows(silver["fct_loans"], "loan_id")
    assert loans["L1"]["currency_code"] == "AAD" and loans["L1"]["outstanding_balance_usd"] == Decimal("0.5")
    gold = lake.gold()
    portfolio = rows(gold["fct_loan_portfolio"], "loan_id")
    assert portfolio["L1"]["is_delinquent"] is True
    assert portfolio["L2"]["is_delinquent"] is False
    assert portfolio["L3"]["dpd_bucket"] == "90+ days"
    revenue = {(r["customer_id"], r["channel"]): r for r in gold["fct_revenue"].collect()}
    # two loans of 0.5 USD at 6%: 0.0025 each per month, 0.005 together rounds to 0.01
    assert revenue[("C1", "loan")]["total_revenue_usd"] == Decimal("0.01")
    assert revenue[("C1", "loan")]["transaction_count"] == 2
    assert portfolio["L1"]["monthly_interest_income"] == Decimal("0.00")
    # fees: 3 EUR at 1.1 plus 2 USD; the one on an unknown account counts as revenue
    # but is not a transaction pattern
    assert revenue[("C2", "fee")]["total_revenue_usd"] == Decimal("5.30")
    patterns = rows(gold["fct_transaction_patterns"], "transaction_id")
    assert set(patterns) == {"T1"}
    assert patterns["T1"]["amount_usd"] == Decimal("3.3") and patterns["T1"]["currency"] == "usd"


def test_product_summary_and_credit_risk(lake):
    gold = lake.gold()
    summary = rows(gold["fct_product_summary"], "account_id")
    assert summary["A1"]["account_count"] == 2 and summary["A1"]["loan_count"] == 2
    assert "C3" not in {r["customer_id"] for r in summary.values()}
    risk = rows(gold["fct_credit_risk"], "customer_id")
    assert risk["C1"]["has_delinquent_loan"] is True
