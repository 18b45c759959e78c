"""Estimates and groupings checked against exact answers computed from the same marts."""

import collections

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans.analytics import approx_column_cardinality
from lakeledger.plans.pipeline import lakehouse
from lakeledger.schemas import STAGING_COLUMNS


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def test_contact_groups_match_union_find(spark, source):
    customers = lakehouse(spark, source).silver()["dim_customer"].where(F.col("customer_id").isNotNull()).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_contact = collections.defaultdict(list)
    for c in customers:
        if c["is_email_valid"]:
            by_contact[("email", c["email"])].append(c["customer_id"])
        if c["phone_number"] is not None:
            by_contact[("phone", c["phone_number"])].append(c["customer_id"])
    for ids in by_contact.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = collections.defaultdict(list)
    for c in customers:
        groups[find(c["customer_id"])].append(c["customer_id"])
    want = {m: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() if len(g) >= 2 for m in g}
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in jobs.shared_contact_groups(spark, source).collect()}
    assert got == want


def test_distinct_merchant_estimates(spark, source):
    patterns = lakehouse(spark, source).gold()["fct_transaction_patterns"]
    exact = {r["customer_country"]: (r["n"], r["rows"]) for r in patterns.groupBy("customer_country").agg(
        F.count_distinct("merchant").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in jobs.approx_distinct_merchants(spark, source).collect():
        n, rows = exact[r["customer_country"]]
        assert r["transaction_count"] == rows
        assert abs(r["merchants_estimate"] - n) <= 0.05 * n


def test_column_cardinality_estimates(spark, source):
    staging = lakehouse(spark, source).staging()
    for r in jobs.approx_column_cardinality(spark, source).collect():
        df = staging[r["table_name"]]
        exact = df.select(F.count_distinct(r["column_name"])).first()[0]
        assert r["row_count"] == df.count()
        assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact


def test_column_cardinality_lists_the_columns_of_an_empty_table(spark):
    columns = STAGING_COLUMNS["stg_loans"]
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    found = approx_column_cardinality({"stg_loans": empty}).collect()
    assert sorted(map(tuple, found)) == sorted(("stg_loans", c, 0.0, 0) for c in columns)


def test_quantiles_within_two_percent(spark, source):
    txn = lakehouse(spark, source).silver()["fct_transactions"].where(F.col("amount_usd").isNotNull())
    values = collections.defaultdict(list)
    for r in txn.select("type", F.col("amount_usd").cast("double").alias("v")).collect():
        values[r["type"]].append(r["v"])
    for r in jobs.transaction_amount_quantiles(spark, source).collect():
        vs = sorted(values[r["type"]])
        assert r["rows"] == len(vs)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = next(v for i, v in enumerate(vs) if i + 1 >= q * len(vs))
            assert abs(est - exact) <= 0.02 * abs(exact)


def test_delinquency_model_scores_every_loan(spark, source):
    scored = jobs.loan_delinquency_model(spark, source)
    loans = lakehouse(spark, source).gold()["fct_loan_portfolio"]
    rows = scored.collect()
    assert len(rows) == loans.count()
    assert all(0.0 <= r["delinquency_probability"] <= 1.0 for r in rows)
    assert all(r["held_out"] == r["loan_id"].endswith("0") for r in rows)


def test_contact_groups_on_made_up_customers(spark):
    from lakeledger.plans.analytics import shared_contact_groups
    # Made-up customers: A-B share an email, B-C a phone, D-E a phone; F's shared email is not valid.
    rows = [("A", "a@x.co", True, None), ("B", "a@x.co", True, "+100000000001"), ("C", None, False, "+100000000001"),
            ("D", "d@x.co", True, "+100000000002"), ("E", "e@x.co", True, "+100000000002"),
            ("F", "bad", False, None), ("G", "bad", False, None), (None, "a@x.co", True, None), ("H", "h@x.co", True, None)]
    df = spark.createDataFrame(rows, "customer_id string, email string, is_email_valid boolean, phone_number string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in shared_contact_groups(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


def test_clusters_cover_every_customer(spark, source):
    assigned = jobs.customer_behavior_clusters(spark, source).collect()
    customers = lakehouse(spark, source).silver()["dim_customer"].where(F.col("customer_id").isNotNull()).count()
    assert len(assigned) == customers == len({r["customer_id"] for r in assigned})
    assert {r["cluster"] for r in assigned} <= set(range(5))
    metrics = lakehouse(spark, source).warehouse.read("models", "customer_clusters_metrics").collect()
    assert -1.0 <= metrics[0]["value"] <= 1.0
