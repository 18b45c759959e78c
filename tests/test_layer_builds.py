"""The layers of a few made-up customers, with every value worked out by hand."""

from decimal import Decimal

import pytest

from lakeledger import jobs
from made_up_exports import customer, write_source


@pytest.fixture(scope="module")
def source():
    return write_source([
        ("f1.json", [customer("C1", accounts=[{"account_id": "A3", "currency": "USD"}]), "no JSON"]),
        ("f2.json", [customer("C2"), customer(
            "C1", status="active", risk_score="60", credit_info={"credit_score": "700"}, digital_engagement={"preferred_channel": "web"},
            accounts=[{"account_id": "A1", "account_type": "credit_card", "currency": "USD", "balance": "100", "interest_rate": "12"},
                      {"account_id": "A2", "currency": "AAD", "balance": "10"}],
            loans=[{"loan_id": "L1", "outstanding_balance": "2400", "interest_rate": "6", "status": "late"}],
            transactions=[{"transaction_id": "T1", "account_id": "A1", "type": "fee", "amount": "3", "currency": "USD", "status": "Completed"},
                          {"transaction_id": "T2", "type": "fee", "amount": "7", "currency": "USD", "status": "Failed"}])])])


def test_consolidated_view(spark, source):
    """Half a dollar buys one AAD; interest is a twelfth of the yearly rate.  Text that is no JSON is a customer without an id."""
    found = {r.customer_id: r.asDict() for r in jobs.customer_360(spark, source).collect()}
    unknown = found.pop(None)
    assert (unknown["country"], unknown["risk_tier"], unknown["account_count"], unknown["total_revenue_usd"]) == (None, "Unknown", 0, 0)
    assert found == {
        "C1": {"customer_id": "C1", "country": "Alphaland", "customer_segment": "retail", "status": "active", "risk_tier": "High", "account_count": 3,
               "loan_count": 1, "total_balance_usd": Decimal(105), "outstanding_loans_usd": Decimal(1200), "transaction_count": 2,
               "credit_score_bucket": "Good", "channel_preference": "digital", "total_revenue_usd": Decimal(1 + 6 + 3), "has_delinquent_loan": True},
        "C2": {"customer_id": "C2", "country": "Alphaland", "customer_segment": "retail", "status": None, "risk_tier": "Unknown",
               "account_count": 0, "loan_count": 0, "total_balance_usd": None, "outstanding_loans_usd": None, "transaction_count": 0,
               "credit_score_bucket": None, "channel_preference": None, "total_revenue_usd": 0, "has_delinquent_loan": False}}


def test_row_counts_of_the_layers(spark, source):
    assert {tuple(r) for r in jobs.staging_build(spark, source).collect()} == {
        ("stg_customers", 3), ("stg_accounts", 3), ("stg_loans", 1), ("stg_transactions", 2)}
    assert {tuple(r) for r in jobs.gold_build(spark, source).collect()} == {
        ("fct_customer_profile", 3), ("fct_product_summary", 3), ("fct_transaction_patterns", 1), ("fct_revenue", 3),
        ("fct_loan_portfolio", 1), ("fct_credit_risk", 1), ("fct_digital_engagement", 1)}
