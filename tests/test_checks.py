"""The quality reports: every declared and hand-written check is present, and known faults are counted."""

from lakeledger import jobs
from lakeledger.plans.pipeline import lakehouse


def test_report_sizes_and_known_failures(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    silver = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"]
              for r in jobs.silver_quality_report(spark, source).collect()}
    gold = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"]
            for r in jobs.gold_quality_report(spark, source).collect()}
    assert len(silver) == 124 and len(gold) == 106
    lh = lakehouse(spark, source)
    customers = lh.silver()["dim_customer"]
    assert silver[("dim_customer", "not_null", "customer_id")] == customers.where("customer_id is null").count()
    assert silver[("dim_customer", "not_null", "first_name")] == customers.where("first_name is null").count()
    orphans = {(r["child_table"], r["child_column"]): r["orphans"] for r in jobs.orphan_foreign_keys(spark, source).collect()}
    assert silver[("fct_transactions", "relationships", "account_id")] == orphans[("fct_transactions", "account_id")]
    rules = {(r["table_name"], r["check_name"]): (r["failures"], r["passed"]) for r in jobs.silver_range_checks(spark, source).collect()}
    assert len(rules) == 13
    balance = lh.silver()["fct_account"].where("balance < 0").count()
    assert rules[("fct_account", "balance_non_negative")] == (balance, balance == 0)
    gold_rules = {(r["table_name"], r["check_name"]): r["failures"] for r in jobs.gold_rule_checks(spark, source).collect()}
    assert len(gold_rules) == 7
    assert gold_rules[("fct_loan_portfolio", "dpd_bucket_consistency")] == 0
    assert gold_rules[("fct_loan_portfolio", "loan_delinquency_consistency")] == 0
    assert gold_rules[("fct_revenue", "revenue_grain_unique")] == 0


def test_gate_reported_on_every_row(spark, data_dir):
    rows = jobs.silver_build(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(r["table_name"] for r in rows) == sorted(
        ["dim_customer", "dim_credit_info", "dim_digital_engagement", "fct_account", "fct_transactions",
         "fct_loans", "dim_date"])
    assert len({r["gate_passed"] for r in rows}) == 1


def test_clean_export_passes_every_check(spark, tmp_path):
    """A made-up, fully clean export passes all silver and gold checks; one bad balance then fails."""
    import datetime as dt
    import json
    from decimal import Decimal

    import pyarrow as pa
    import pyarrow.parquet as pq

    record = {
        "customer_id": "CU1", "first_name": "ana", "last_name": "ruiz", "email": "ana@bank.example",
        "phone_number": "+1 202 555 0100", "address": "Calle 1", "city": "Lima", "country": "AA", "lat": "10.5",
        "lon": "-70.25", "gender": "F", "date_of_birth": "1990-05-01", "nationality": "AA",
        "registration_date": "2020-01-15", "status": "activo", "kyc_status": "verified", "risk_score": "30",
        "customer_segment": "retail", "relationship_manager": "Luis",
        "credit_info": {"credit_score": "700", "utilization_pct": "20", "total_limit": "1000", "total_used": "200",
                        "num_credit_accounts": "2", "oldest_account_age_months": "40", "late_payments_12m": "0",
                        "inquiries_6m": "1", "bankruptcy_flag": "no"},
        "digital_engagement": {"mobile_app_registered": "yes", "web_banking_registered": "no",
                               "last_login_date": "2025-12-01", "avg_monthly_logins": "4.5",
                               "preferred_channel": "mobile", "push_notifications": "yes", "paperless_statements": "no"},
        "accounts": [{"account_id": "AC1", "account_type": "credit_card", "currency": "AAD", "balance": "100.00",
                      "credit_limit": "500", "interest_rate": "24", "opened_date": "2021-02-03", "status": "activa",
                      "branch_code": "BR-1"}],
        "loans": [{"loan_id": "LN1", "type": "auto", "principal": "5000", "outstanding_balance": "3000",
                   "interest_rate": "6", "term_months": "36", "monthly_payment": "150", "start_date": "2022-01-01",
                   "end_date": "2025-01-01", "status": "current", "days_past_due": "0", "collateral_type": "car"}],
        "transactions": [{"transaction_id": "TX1", "account_id": "AC1", "date": "2024-03-04", "amount": "25.50",
                          "currency": "AAD", "type": "comision", "category": "fees", "merchant": "Bank",
                          "channel": "mobile", "status": "completada", "description": "monthly fee"}],
    }
    bad = json.loads(json.dumps(record))
    bad["accounts"][0]["balance"] = "-5"
    for case, rec, expect in (("clean", record, True), ("dirty", bad, False)):
        folder = tmp_path / case
        folder.mkdir()
        t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
        pq.write_table(pa.table({"file_name": ["f.json"], "record_pos": pa.array([0], pa.int64()),
                                 "arrived_at": pa.array([t0], pa.timestamp("us", tz="UTC")),
                                 "data": [json.dumps(rec)]}), folder / "landed_records.parquet")
        labels = [("country", "AA", "Alphaland"), ("city", "Lma", "Lima"), ("kyc_status", "verified", "Verified"),
                  ("customer_segment", "retail", "retail"), ("customer_status", "activo", "active"),
                  ("account_status", "activa", "Active"), ("loan_type", "auto", "Auto"),
                  ("loan_status", "current", "Current"), ("transaction_type", "comision", "fee"),
                  ("transaction_status", "completada", "Completed")]
        pq.write_table(pa.table({"lookup_name": [x[0] for x in labels], "seq": pa.array([1] * len(labels), pa.int32()),
                                 "raw_value": [x[1] for x in labels], "normalized_value": [x[2] for x in labels]}),
                       folder / "label_map.parquet")
        pq.write_table(pa.table({"country": ["Alphaland"], "currency_code": ["AAD"]}), folder / "country_currency.parquet")
        pq.write_table(pa.table({"currency_code": ["USD", "AAD"],
                                 "usd_per_unit": pa.array([Decimal("1"), Decimal("0.5")], pa.decimal128(9, 6))}),
                       folder / "usd_rates.parquet")
        silver = jobs.silver_quality_report(spark, str(folder)).where("failures > 0").collect()
        gold = jobs.gold_quality_report(spark, str(folder)).where("failures > 0").collect()
        layers = {r["layer"] for r in jobs.full_refresh_run(spark, str(folder)).collect()}
        assert layers == {"bronze", "staging", "silver"} | ({"gold"} if expect else set())
        if expect:
            assert silver == [] and gold == []
        else:
            assert [(r["table_name"], r["check_name"]) for r in silver] == [("fct_account", "balance_non_negative")]
