"""Deliveries over time: stored layers, changes between builds, loan versions, unknown labels, files to marts.

All records and lookups here are made up for the test.
"""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from lakeledger import jobs
from lakeledger.plans import pipeline
from lakeledger.plans.analytics import registration_cohort_activity
from lakeledger.plans.changes import table_changes
from lakeledger.storage import WAREHOUSE_SETTING
from made_up_exports import T0, customer, write_source


def _new_session(monkeypatch):
    """Forget what this process has open, as a new session would."""
    monkeypatch.setattr(pipeline, "_OPEN", {})
    monkeypatch.setattr(pipeline, "_WAREHOUSES", {})


def test_layers_outlive_the_session_until_new_records_arrive(spark, tmp_path, monkeypatch):
    source = write_source([("f1.json", [customer("C1")])])
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    try:
        _new_session(monkeypatch)
        early = jobs.dim_customer(spark, source)
        assert early.count() == 1
        _new_session(monkeypatch)
        with monkeypatch.context() as context:
            context.setattr(pipeline.Lakehouse, "build_silver", lambda self: pytest.fail("built again"))
            assert jobs.dim_customer(spark, source).count() == 1
        landed = f"{source}/landed_records.parquet"
        more = pq.read_table(f"{write_source([('f2.json', [customer('C1'), customer('C2')])])}/landed_records.parquet")
        pq.write_table(more, landed)
        assert jobs.dim_customer(spark, source).count() == 2
        assert early.count() == 1  # read from the earlier build
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)


def test_refresh_counts_what_a_delivery_changed(spark):
    source = write_source([("f1.json", [customer("C1"), customer("C2")]),
                           ("f2.json", [customer("C2", status="closed"), customer("C3")])])
    counts = {r["table_name"]: r for r in jobs.refresh_after_delivery(spark, source, T0 + dt.timedelta(minutes=30)).collect()}
    assert len(counts) == 14
    assert tuple(counts["dim_customer"])[2:] == (2, 3, 1, 0, 1)
    assert tuple(counts["fct_loans"])[2:] == (0, 0, 0, 0, 0)
    assert spark.table("silver_dim_customer").count() == 3


def test_table_changes_match_null_keys(spark):
    before = spark.createDataFrame([(None, 1), ("a", 1), ("b", None), ("d", 4)], "k string, v int")
    after = spark.createDataFrame([(None, 2), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    assert tuple(table_changes(before, after, ["k"]).first()) == (4, 4, 1, 1, 1)


def _joined_columns(df):
    """Names of the columns that the topmost join of a plan gets from its two sides."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while "Join" not in plan.nodeName():
        plan = plan.children().head()
    return {side.output().apply(i).name() for side in (plan.left(), plan.right()) for i in range(side.output().size())}


def test_table_changes_shuffle_keys_and_a_hash(spark):
    before = spark.createDataFrame([(1, None, "a", 1), (2, "a", "b", 1), (3, None, None, 1)], "k int, v string, w string, n int")
    after = spark.createDataFrame([(1, "a", None, 1), (2, "a", "b", 1), (3, None, None, 2)], "k int, v string, w string, n long")
    counts = table_changes(before, after, ["k"])
    assert tuple(counts.first()) == (3, 3, 0, 0, 2)  # 1: a value moved to another column; 2: only a type differs
    assert _joined_columns(counts) == {"k", "n", "digest", "in_new", "old_k", "old_n", "old_digest", "in_old"}


def test_loan_transitions_follow_arrival(spark):
    def loans(*days):
        return customer("C1", loans=[{"loan_id": "L1", "days_past_due": d} for d in days])

    # The second record holds the loan twice: its last element counts.  A NULL falls in the last band.
    source = write_source([("f1.json", [loans("0"), loans("90", "5")]), ("f2.json", [loans("7"), loans(None)])])
    landed = spark.read.parquet(f"{source}/landed_records.parquet")
    landed.unionAll(landed).write.parquet(f"{source}/twice/landed_records.parquet")  # every file delivered again
    for folder in (source, f"{source}/twice"):
        rows = jobs.REC.loan_delinquency_transitions(spark.read.parquet(f"{folder}/landed_records.parquet")).collect()
        assert {tuple(r) for r in rows} == {
            ("current", "1-30 days", 1, 1, 1.0), ("1-30 days", "1-30 days", 1, 1, 0.5), ("1-30 days", "90+ days", 1, 1, 0.5)}


def test_unknown_labels_get_the_closest_value(spark):
    source = write_source([("f.json", [
        customer("C1", country="alphalan", customer_segment="Retail", city="Nowhere", status=" N/A "),
        customer("C2", country=" alphalan ", customer_segment="retial", city=None)])])
    got = {tuple(r) for r in jobs.unmapped_label_suggestions(spark, source).collect()}
    assert got == {("country", "alphalan", 2, "Alphaland", 1), ("customer_segment", "retial", 1, "retail", 2),
                   ("city", "Nowhere", 1, None, None)}


def test_cohort_activity(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    profiles = spark.createDataFrame([("a", jan), ("b", jan), ("c", feb), (None, jan), ("d", None)],
                                     "customer_id string, registration_month date")
    transactions = spark.createDataFrame(
        [("a", dt.date(2024, 1, 9)), ("a", dt.date(2025, 1, 3)), ("a", dt.date(2025, 1, 4)), ("b", dt.date(2025, 1, 5)),
         ("c", dt.date(2024, 1, 31)), ("a", None), ("d", jan), (None, jan)], "customer_id string, date date")
    assert {tuple(r) for r in registration_cohort_activity(profiles, transactions).collect()} == {
        (jan, 0, 2, 1, 0.5), (jan, 12, 2, 2, 1.0)}


def test_delivered_files_to_marts(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "lookups").mkdir()
    loan = {"loan_id": "L1", "outstanding_balance": "2400", "interest_rate": "6"}
    for name, records in {"1.json": [customer("NA", loans=[loan]), "text"],
                          "2.json": [customer("NA", customer_segment=" Big, \"old\" ", loans=[loan])]}.items():
        (tmp_path / "exports" / name).write_text(json.dumps(records))
    lookups = {"country": "raw_value,normalized_value\nAA,Alphaland\n", "country_currency": "country,currency_code\nAlphaland,NA\n",
               "customer_segment": 'raw_value,normalized_value\n"big, ""old""",NA\n',
               "usd_rates": "currency_code,usd_per_unit\nNA,0.5\n"}
    for name, text in lookups.items():
        (tmp_path / "lookups" / f"{name}.csv").write_text(text)
    with pytest.raises(RuntimeError, match="silver checks failed"):
        jobs.export_files_to_marts(spark, str(tmp_path))
    rows = jobs.export_files_to_marts(spark, str(tmp_path), enforce_gate=False).collect()
    assert [(r["customer_id"], r["customer_segment"], r["country"], str(r["total_revenue_usd"])) for r in rows] == [
        ("NA", "NA", "Alphaland", "6.00")]
