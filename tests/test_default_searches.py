"""Test that hyperparameter searches with the default full-size models reach the advertised predictive performance."""

import pytest

from claimsieve.jobs import JOBS

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def run(spark, medium_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("defaults"))
    return lambda name: JOBS[name](spark, medium_dir, out_dir=out_dir).toPandas()


def test_exploratory_study_accuracy_is_near_or_above_baseline(run):
    metrics = run("exploratory_study")
    baseline_accuracy = (metrics.tn + metrics.fp) / (
        metrics.tn + metrics.fp + metrics.fn + metrics.tp
    )
    assert len(metrics) == 3 and (metrics.accuracy >= baseline_accuracy - 0.02).all()
