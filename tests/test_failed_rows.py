"""The listed rows account for every failure that the check reports count."""

from collections import Counter

from lakeledger import jobs
from lakeledger.plans.pipeline import lakehouse


def test_rows_match_the_reports(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = jobs.failed_check_rows(spark, source).collect()
    listed = Counter((r["table_name"], r["check_name"]) for r in rows)
    counted = Counter()
    for report in (jobs.silver_range_checks(spark, source), jobs.gold_rule_checks(spark, source)):
        counted.update({(r["table_name"], r["check_name"]): r["failures"] for r in report.collect()})
    counted.update({(r["child_table"], f"orphan_{r['child_column']}"): r["orphans"]
                    for r in jobs.orphan_foreign_keys(spark, source).collect()})
    assert listed == +counted and len(counted) == 32
    negative = {r["account_id"] for r in lakehouse(spark, source).silver()["fct_account"].where("balance < 0").collect()}
    assert {r["row_key"] for r in rows if r["check_name"] == "balance_non_negative"} == negative


def test_declared_rows_match_the_reports(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    jobs.failed_check_rows(spark, source)
    rows = lakehouse(spark, source).warehouse.read("checks", "failed_declared_rows").collect()
    listed = Counter((r["table_name"], r["check_name"], r["column_name"]) for r in rows)
    reports = jobs.silver_quality_report(spark, source).unionByName(jobs.gold_quality_report(spark, source))
    counted = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"] for r in reports.collect()
               if r["check_name"] in ("not_null", "accepted_values", "unique") and r["failures"]}
    assert {k: n for k, n in listed.items() if not k[1].startswith("orphan")} == counted
