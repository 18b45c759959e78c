"""Raw-record jobs against plain-Python versions on the sf0.01 tables."""

import collections

import pyarrow.parquet as pq
import pytest

import bruteforce
from lakeledger import jobs


@pytest.fixture(scope="module")
def landed(data_dir):
    return pq.read_table(f"{data_dir}/sf0.01/landed_records.parquet").to_pylist()


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def test_duplicate_keys(spark, source, landed):
    cands = bruteforce.key_candidates(landed)
    occ = collections.Counter((e, k) for e, k, _ in cands)
    recs = collections.defaultdict(set)
    for e, k, b in cands:
        recs[(e, k)].add(b)
    want = {(e, k): (n, len(recs[(e, k)])) for (e, k), n in occ.items() if n >= 2}
    got = {(r["entity"], r["key"]): (r["occurrences"], r["records"]) for r in jobs.duplicate_key_report(spark, source).collect()}
    assert got == want
    totals = {r["entity"]: (r["total_rows"], r["distinct_keys"], r["extra_rows"]) for r in jobs.profile_duplicates(spark, source).collect()}
    for entity in ("customer", "account", "loan", "transaction"):
        n = sum(v for (e, _), v in occ.items() if e == entity)
        d = sum(1 for (e, _) in occ if e == entity)
        assert totals[entity] == (n, d, n - d)


def test_version_history(spark, source, landed):
    versions = collections.defaultdict(list)
    for bid, data in bruteforce.bronze_rows(landed):
        kind, rec = bruteforce.parse_kind(data)
        if kind == "object" and rec.get("customer_id") is not None:
            versions[bruteforce.as_text(rec["customer_id"])].append((bid, bruteforce.as_text(rec.get("status"))))
    want = {}
    for cid, rows in versions.items():
        for i, (bid, status) in enumerate(sorted(rows)):
            want[bid] = (cid, i + 1, len(rows), i + 1 == len(rows), status)
    got = {r["bronze_id"]: (r["customer_id"], r["version"], r["versions"], r["is_latest"], r["status"])
           for r in jobs.customer_version_history(spark, source).collect()}
    assert got == want


def test_json_paths(spark, source, landed):
    got = {r["path"]: r["records"] for r in jobs.profile_json_paths(spark, source).collect()}
    assert got == bruteforce.json_paths(landed)


def test_quarantine(spark, source, landed):
    want = set()
    for r in landed:
        kind, rec = bruteforce.parse_kind(r["data"])
        if kind is None:
            reason = "not_json"
        elif kind != "object":
            reason = "not_object"
        elif rec.get("customer_id") is None or (isinstance(rec["customer_id"], str) and rec["customer_id"].strip(" ") == ""):
            reason = "no_customer_id"
        else:
            continue
        want.add((r["file_name"], r["record_pos"], r["arrived_at"].replace(tzinfo=None), reason))
    rows = jobs.record_validation_quarantine(spark, source).collect()
    got = [(r["file_name"], r["record_pos"], r["arrived_at"], r["reason"]) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_valid_rows_pass_on_unchanged(spark, source, landed):
    from lakeledger.plans.records import valid_records
    rows = valid_records(spark.read.parquet(f"{source}/landed_records.parquet")).collect()
    failing = {(r["file_name"], r["record_pos"]) for r in jobs.record_validation_quarantine(spark, source).collect()}
    kept = [r for r in landed if (r["file_name"], r["record_pos"]) not in failing]
    assert sorted(r["data"] for r in rows) == sorted(r["data"] for r in kept)
    assert rows[0].asDict().keys() == landed[0].keys()
