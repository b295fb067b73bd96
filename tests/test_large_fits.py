"""Test that jobs on large tables avoid a separate MLlib fit per candidate and fold."""

import pytest

from claimsieve.jobs import JOBS
from claimsieve.models.classifier import Classifier
from claimsieve.models.shared_trees import grow_together
from tests.quick_settings import QUICK_SETTINGS


@pytest.fixture
def run(spark, medium_dir, large_fits, monkeypatch):
    """Provide a function that runs a job and returns its result and the model types it fitted individually."""
    original_fit, model_types = Classifier.fit, []

    def fit_spy(spec, *args):
        model_types.append(type(spec).__name__)
        return original_fit(spec, *args)

    def run_job(name: str, **options):
        model_types.clear()
        return JOBS[name](
            spark, medium_dir, settings=QUICK_SETTINGS, **options
        ).toPandas(), sorted(model_types)

    monkeypatch.setattr(Classifier, "fit", fit_spy)
    return run_job


@pytest.fixture(scope="module")
def workspace(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("large_fits"))


def test_study_fits_only_compared_models_individually(run):
    metrics, model_types = run("exploratory_study")
    assert model_types == ["Forest", "Logistic", "Tree"] and len(metrics) == 3
