"""Statements, the loan forecast and the account of deliveries; all records and amounts are made up."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans.pipeline import lakehouse
from lakeledger.plans.servicing import loan_cash_flow_forecast
from made_up_exports import customer, write_source


def test_statements_of_one_month(spark):
    def paid(name, kind, amount, date="2025-12-31", account="A1", **other):
        return {"transaction_id": name, "account_id": account, "type": kind, "amount": amount, "currency": "AAD", "date": date, "status": "completada"} | other

    source = write_source([("f.json", [
        customer("C1", accounts=[{"account_id": "A1", "currency": "AAD"}, {"account_id": "A2"}], transactions=[
            paid("T1", "payment", "10"), paid("T2", "payment", "4", "2025-12-01"), paid("T3", "comision", "2"), paid("T4", None, "6"),
            paid("T5", "refund", "8", currency="???"), paid("T6", "payment", "99", "2026-01-01"), paid("T7", "payment", "99", status="Failed"),
            paid("T8", "payment", "99", None), paid("T9", "payment", "99", account=None)]),
        customer("C2", transactions=[paid("T10", "deposit", "20")])])])
    found = {r.account_id: r for r in jobs.account_statements(spark, source).collect()}
    assert tuple(found["A1"]) == ("A1", "C1", None, "AAD", 6, Decimal(7), 0, Decimal(10), 0, Decimal(1), 0, Decimal(3), 1)
    assert tuple(found["A2"])[4:] == (0,) * 9
    assert {r.account_id: r.payments_usd for r in jobs.account_statements(spark, source, dt.date(2026, 1, 1)).collect()} == {"A1": Decimal("49.5"), "A2": 0}
    assert spark.table("account_statements_202512").count() == 2  # December's are still there
    plan = lakehouse(spark, source).transactions_of(dt.date(2025, 12, 5))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "= 2025-12-01)]" in plan


def test_loan_forecast(spark):
    rows = [("a", "Active", 1000, 12, 300, "AAD"), ("a", "Active", 100, 0, 500, "USD"), ("b", None, 1000, 120, 50, "USD"), ("b", None, 0, 1, 1, "USD"),
            ("b", None, 10, None, 1, "USD"), ("b", None, 10, 1, 0, "USD"), ("b", None, 10, 1, 5, "???"), ("a", "Late", 505, 12, 510.05, "USD")]
    loans = spark.createDataFrame([tuple(float(x) if type(x) is int else x for x in row) for row in rows], "type string, status string, outstanding_balance_usd double, interest_rate double, monthly_payment double, "
                                        "currency_code string").withColumn("monthly_payment", F.col("monthly_payment").cast("decimal(18,4)"))
    rates = spark.createDataFrame([("USD", 1.0), ("AAD", 0.5)], "currency_code string, usd_per_unit double")
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for kind, status, balance, rate, payment, currency in rows:
        payment *= {"USD": 1, "AAD": 0.5}.get(currency, 0)
        for month in range(1, 13) if rate is not None and payment else ():
            if balance <= 0:
                break
            interest = balance * rate / 1200
            received = min(payment, balance + interest)
            cleared = received == balance + interest
            flow = expected[month, kind, status]
            flow[0] += 1
            flow[1] += min(interest, received)
            flow[2] += received - min(interest, received)
            balance = 0 if cleared else balance + interest - received
            flow[3] += balance
    found = {tuple(r)[:3]: tuple(r)[3:] for r in loan_cash_flow_forecast(loans, rates).collect()}
    assert found.keys() == expected.keys() and len(found) == 20
    assert all(found[key] == pytest.approx(tuple(flow)) for key, flow in expected.items())


def test_every_delivered_element_has_one_fate(spark):
    account = {"account_id": "A1"}
    source = write_source([
        ("f1.json", [customer("C1", accounts=[account, account, {"account_id": None}, {"currency": "USD"}]), customer(None), "no JSON"]),
        ("f2.json", [customer("C1", accounts=[account], transactions=[{"transaction_id": "T1", "account_id": "A1"}, {"transaction_id": "T2", "account_id": "A7"}]),
                     customer(None, loans=[{"loan_id": "L1"}])])])
    found = {(r.file_name, r.entity): tuple(r)[2:] for r in jobs.delivery_reconciliation(spark, source).collect()}
    assert found == {
        ("f1.json", "customer"): (3, 0, 3, 0, 0), ("f1.json", "account"): (4, 2, 2, 0, 0), ("f1.json", "loan"): (0,) * 5, ("f1.json", "transaction"): (0,) * 5,
        ("f2.json", "customer"): (2, 0, 0, 0, 2), ("f2.json", "account"): (1, 0, 0, 0, 1), ("f2.json", "loan"): (1, 0, 0, 1, 0),
        ("f2.json", "transaction"): (2, 0, 0, 1, 1)}


def test_published_elements_add_up_to_the_marts(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    totals = {r.entity: r for r in jobs.delivery_reconciliation(spark, source).groupBy("entity").sum().collect()}
    for entity, (mart, _) in jobs.REC.PUBLISHED.items():
        assert totals[entity]["sum(published)"] == lakehouse(spark, source).gold()[mart].count()
        assert totals[entity]["sum(received)"] == sum(totals[entity][f"sum({c})"] for c in ("no_key", "superseded", "not_in_mart", "published"))
