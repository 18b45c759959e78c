"""How the marts are joined; every row here is made up for the test."""

from lakeledger.plans import gold


def test_customers_are_not_gathered_on_the_driver(spark):
    credit = spark.createDataFrame([("c1", 700)], "customer_id string, credit_score int")
    for name in ("credit_score_bucket", "utilization_pct", "utilization_bucket", "total_limit", "total_used", "num_credit_accounts",
                 "oldest_account_age_months", "late_payments_12m", "inquiries_6m", "bankruptcy_flag"):
        credit = credit.selectExpr("*", f"'' as {name}")
    customers = spark.createDataFrame([("c1", "Peru", "retail", 1.0, "Low"), ("c2", "Peru", "retail", 1.0, "Low")],
                                      "customer_id string, country string, customer_segment string, risk_score double, risk_tier string")
    loans = spark.createDataFrame([("c1", "Default"), ("c1", "Active")], "customer_id string, status string")
    mart = gold.fct_credit_risk(credit, customers, loans)
    assert [(r["customer_id"], r["country"], r["has_delinquent_loan"]) for r in mart.collect()] == [("c1", "Peru", True)]
    assert "Broadcast" not in mart._jdf.queryExecution().executedPlan().toString()
