"""Models read their inputs once computed, however often training passes over them."""

import pytest

from lakeledger import jobs


class Seen(Exception):
    """Carries the features that a model was to be trained on."""


@pytest.mark.parametrize("job, fit", [("customer_behavior_clusters", "fit_clusters"), ("loan_delinquency_model", "fit_loan_model")])
def test_training_does_not_join_the_marts_again(spark, data_dir, monkeypatch, job, fit):
    def stop(features):
        raise Seen(features)

    monkeypatch.setattr(jobs.M, fit, stop)
    with pytest.raises(Seen) as seen:
        getattr(jobs, job)(spark, f"{data_dir}/sf0.001")
    features = seen.value.args[0]
    assert features.count() > 0
    assert "Join" not in features._jdf.queryExecution().executedPlan().toString()
