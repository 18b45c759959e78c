"""The command-line runner stores a job's result."""

import pytest

from lakeledger.__main__ import main


def test_runner_writes_the_result(spark, data_dir, tmp_path):
    out = tmp_path / "revenue_by_segment"
    main(["revenue_by_segment", f"{data_dir}/sf0.001", "--output", str(out)])
    stored = spark.read.parquet(str(out))
    assert stored.columns == ["customer_segment", "customers", "total_revenue_usd", "revenue_per_customer"]
    assert stored.count() > 0


def test_runner_rejects_unknown_jobs(data_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", f"{data_dir}/sf0.001"])


def test_runner_fails_when_the_silver_checks_fail(data_dir, tmp_path):
    with pytest.raises(SystemExit, match="silver checks failed"):
        main(["full_refresh_run", f"{data_dir}/sf0.001", "--output", str(tmp_path / "tables")])
