"""Physical plans of the table jobs: no cartesian or nested-loop joins, no row-at-a-time Python."""

import pytest

from lakeledger import jobs

JOBS = [
    "stage_customers", "stage_accounts", "stage_transactions", "dim_customer", "fct_transactions", "fct_loans",
    "dim_date", "fct_product_summary", "fct_transaction_patterns", "fct_revenue", "fct_credit_risk", "customer_360",
    "balance_by_country", "category_spend_ranking", "portfolio_by_status", "revenue_by_segment",
    "silver_quality_report", "gold_quality_report", "orphan_foreign_keys", "profile_sentinels", "profile_nulls",
    "parse_money_values", "normalize_labels", "customer_version_history", "duplicate_key_report",
    "approx_column_cardinality", "transaction_amount_quantiles",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
