"""Profiling and value-level jobs against plain-Python versions on the sf0.01 tables."""

import collections
import hashlib
import json
import re

import pyarrow.parquet as pq
import pytest

import bruteforce
import bruteforce_silver as BS
from lakeledger import jobs
from lakeledger.plans.profiling import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PLACEHOLDER_TOKENS


@pytest.fixture(scope="module")
def ctx(data_dir):
    source = f"{data_dir}/sf0.01"

    def read(name):
        return pq.read_table(f"{source}/{name}.parquet").to_pylist()

    staging = bruteforce.staging_tables(read("landed_records"))
    lookups = BS.Lookups(read("label_map"), read("usd_rates"), read("country_currency"))
    return source, staging, lookups


def _collect(df, key_cols, value_cols):
    return {tuple(r[k] for k in key_cols): tuple(r[v] for v in value_cols) for r in df.collect()}


def test_sentinels_and_distinct_values(spark, ctx):
    source, staging, _ = ctx
    want = collections.Counter()
    for table, rows in staging.items():
        for r in rows:
            for c, v in r.items():
                if v is None or v in PLACEHOLDER_TOKENS:
                    want[(table, c, v)] += 1
    got = _collect(jobs.profile_sentinels(spark, source), ["table_name", "column_name", "token"], ["occurrences"])
    assert got == {k: (n,) for k, n in want.items()}
    want = collections.Counter()
    for table, cols in CATEGORICAL_COLUMNS.items():
        for r in staging[table]:
            for c in cols:
                want[(table, c, None if r[c] is None else r[c].strip(" "))] += 1
    got = _collect(jobs.profile_distinct_values(spark, source), ["table_name", "column_name", "value"], ["occurrences"])
    assert got == {k: (n,) for k, n in want.items()}


def test_non_numeric(spark, ctx):
    source, staging, _ = ctx
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    want = collections.Counter()
    for table, cols in NUMERIC_COLUMNS.items():
        for r in staging[table]:
            for c in cols:
                v = r[c]
                if v is None or not number.fullmatch(v.strip()):
                    want[(table, c, v)] += 1
    got = _collect(jobs.profile_non_numeric(spark, source), ["table_name", "column_name", "raw_value"], ["occurrences"])
    assert got == {k: (n,) for k, n in want.items()}


def test_email_domains_and_sample(spark, ctx):
    source, staging, _ = ctx
    want = collections.Counter()
    for r in staging["stg_customers"]:
        e = r["email"]
        want[None if e is None or "@" not in e else e.split("@")[1].lower()] += 1
    got = _collect(jobs.profile_email_domains(spark, source), ["domain"], ["customers"])
    assert got == {(k,): (n,) for k, n in want.items()}
    hits = [r for r in staging["stg_customers"] if r["email"] is not None and r["email"].count("@") >= 2]
    hits.sort(key=lambda r: (r["customer_id"] is None, hashlib.md5((r["customer_id"] or "").encode()).hexdigest()))
    got = [(r["customer_id"], r["email"]) for r in jobs.sample_matching_rows(spark, source).collect()]
    assert sorted(got, key=str) == sorted([(r["customer_id"], r["email"]) for r in hits[:10]], key=str)


def _field_values(sources):
    return {(f, v) for f, rows, c in sources for r in rows if (v := r.get(c)) is not None}


def _objects(staging, column):
    return [json.loads(r[column]) for r in staging["stg_customers"] if r[column] is not None]


def test_value_parses(spark, ctx):
    source, st, _ = ctx
    credit, eng = _objects(st, "credit_info"), _objects(st, "digital_engagement")
    a, ln, t, cu = st["stg_accounts"], st["stg_loans"], st["stg_transactions"], st["stg_customers"]
    money = _field_values([("balance", a, "balance"), ("credit_limit", a, "credit_limit"), ("principal", ln, "principal"),
                           ("outstanding_balance", ln, "outstanding_balance"), ("monthly_payment", ln, "monthly_payment"),
                           ("amount", t, "amount"), ("total_limit", credit, "total_limit"), ("total_used", credit, "total_used")])
    got = _collect(jobs.parse_money_values(spark, source), ["field", "raw_value"], ["value"])
    assert got == {k: (BS.money(k[1]),) for k in money}
    dates = _field_values([("date_of_birth", cu, "date_of_birth"), ("registration_date", cu, "registration_date"),
                           ("last_login_date", eng, "last_login_date"), ("opened_date", a, "opened_date"),
                           ("start_date", ln, "start_date"), ("end_date", ln, "end_date"), ("date", t, "date")])
    got = _collect(jobs.parse_date_values(spark, source), ["field", "raw_value"], ["value"])
    assert got == {k: (BS.date(k[1]),) for k in dates}
    flags = _field_values([("bankruptcy_flag", credit, "bankruptcy_flag")] + [
        (f, eng, f) for f in ["mobile_app_registered", "web_banking_registered", "push_notifications", "paperless_statements"]])
    got = _collect(jobs.parse_boolean_values(spark, source), ["field", "raw_value"], ["value"])
    assert got == {k: (BS.boolean(k[1]),) for k in flags}
    rules = {"lat": ("signed", -90, 90), "lon": ("signed", -180, 180), "risk_score": ("signed", 0, 100),
             "utilization_pct": ("signed", 0, 100), "interest_rate": ("signed", 0, 100),
             "credit_score": ("integer", 350, 850), "term_months": ("integer", None, None),
             "days_past_due": ("integer", None, None), "avg_monthly_logins": ("unsigned", None, None)}
    for f in ["num_credit_accounts", "oldest_account_age_months", "late_payments_12m", "inquiries_6m"]:
        rules[f] = ("integer", None, None)
    nums = _field_values([("lat", cu, "lat"), ("lon", cu, "lon"), ("risk_score", cu, "risk_score"),
                          ("utilization_pct", credit, "utilization_pct"), ("interest_rate", a, "interest_rate"),
                          ("interest_rate", ln, "interest_rate"), ("credit_score", credit, "credit_score"),
                          ("term_months", ln, "term_months"), ("days_past_due", ln, "days_past_due"),
                          ("avg_monthly_logins", eng, "avg_monthly_logins")]
                         + [(f, credit, f) for f in ["num_credit_accounts", "oldest_account_age_months",
                                                     "late_payments_12m", "inquiries_6m"]])
    got = _collect(jobs.parse_number_values(spark, source), ["field", "raw_value"], ["value"])
    assert got == {k: (BS.number(k[1], *rules[k[0]]),) for k in nums}


def test_labels_and_contacts(spark, ctx):
    source, st, lk = ctx
    mapped = {"stg_customers": {"city": "city", "country": "country", "status": "customer_status",
                                "kyc_status": "kyc_status", "customer_segment": "customer_segment"},
              "stg_accounts": {"status": "account_status"}, "stg_loans": {"type": "loan_type", "status": "loan_status"},
              "stg_transactions": {"type": "transaction_type", "status": "transaction_status"}}
    want = {(lookup, r[c]) for table, cols in mapped.items() for c, lookup in cols.items() for r in st[table]
            if r[c] is not None}
    got = _collect(jobs.normalize_labels(spark, source), ["lookup_name", "raw_value"], ["normalized_value"])
    assert got == {k: (lk.label(k[1], k[0]),) for k in want}
    got = _collect(jobs.clean_customer_contacts(spark, source), ["customer_id"],
                   ["first_name", "email", "is_email_valid", "phone_number", "address"])
    want = {(r["customer_id"],): (BS.name(r["first_name"]), BS.email(r["email"]), BS.email_valid(BS.email(r["email"])),
                                  BS.phone(r["phone_number"]), BS.text(r["address"])) for r in st["stg_customers"]}
    assert got == want
