"""Loan versions are numbered from stored rows, not from records parsed again for each count."""

from lakeledger.plans import records


def test_records_are_parsed_before_versions_are_numbered(spark, data_dir, monkeypatch):
    plans = []

    def watched(versions, number=records.arrival_ids):
        plans.append(versions._jdf.queryExecution().executedPlan().toString())
        return number(versions)

    monkeypatch.setattr(records, "arrival_ids", watched)
    records.loan_delinquency_transitions(spark.read.parquet(f"{data_dir}/sf0.001/landed_records.parquet"))
    assert len(plans) == 1
    assert "from_json" not in plans[0]
