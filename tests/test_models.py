"""Tests for individual models with default settings, evaluated on held-out claims."""

from functools import partial
from threading import Event

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql.functions import count

from claimsieve.jobs import JOBS
from claimsieve.models.classifier import (
    Classifier,
    attempt_each,
    fit_models,
    training_rows,
)
from claimsieve.models.fraud_model import FraudModel
from claimsieve.models.specs import Boosting, Forest, Logistic
from claimsieve.parallel import run_concurrently
from claimsieve.sources.tables import read_table
from tests.comparing import reference_roc_auc
from tests.quick_settings import QUICK_SETTINGS

# Minimum ROC AUC each model must reach on held-out claims.
MIN_ROC_AUC = {
    "decision_tree": 0.65,
    "random_forest": 0.8,
    "gradient_boosting": 0.8,
    "weighted_boosting": 0.8,
}


@pytest.fixture(scope="module")
def fitted(spark, medium_dir, tmp_path_factory) -> tuple[dict[str, pd.DataFrame], str]:
    models_dir = str(tmp_path_factory.mktemp("models"))

    def fit_and_score(name: str) -> pd.DataFrame:
        return (
            JOBS[f"{name}_scores"](spark, medium_dir, out_dir=models_dir)
            .toPandas()
            .set_index("row_id")
        )

    results = run_concurrently(
        spark, [partial(fit_and_score, name) for name in MIN_ROC_AUC]
    )
    return dict(zip(MIN_ROC_AUC, results, strict=True)), models_dir


@pytest.mark.parametrize("name", MIN_ROC_AUC)
def test_model_meets_min_roc_auc_on_holdout(fitted, name):
    scores = fitted[0][name]
    test_scores = scores[scores.split_name == "test"]
    assert scores.index.is_unique and scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert (
        abs(len(test_scores) - (0.3 if name == "decision_tree" else 0.2) * len(scores))
        <= 1
    )
    assert (
        reference_roc_auc(test_scores.fraud, test_scores.probability)
        >= MIN_ROC_AUC[name]
    )


@pytest.mark.parametrize("name", MIN_ROC_AUC)
def test_loaded_model_reproduces_scores_from_raw_claims(
    spark, medium_dir, fitted, name
):
    scores, models_dir = fitted
    model = FraudModel.load(spark, f"{models_dir}/single_models/{name}")
    rescored = (
        model.score(read_table(spark, medium_dir, "warranty"))
        .toPandas()
        .set_index("row_id")
    )
    assert rescored.probability[scores[name].index].equals(scores[name].probability)


def test_tree_probabilities_match_leaf_fraud_rates(fitted):
    scores = fitted[0]["decision_tree"]
    leaves = (
        scores[scores.split_name == "train"]
        .groupby("probability")
        .fraud.agg(["mean", "size"])
    )
    assert (
        scores.probability.nunique() == len(leaves) <= 16 and leaves["size"].min() >= 2
    )
    np.testing.assert_allclose(leaves.index, leaves["mean"])


def test_fraud_class_weight_improves_recall(fitted):
    weighted_recall, unweighted_recall = (
        fitted[0][name].query("split_name == 'test' and fraud == 1").prediction.mean()
        for name in ("weighted_boosting", "gradient_boosting")
    )
    assert weighted_recall >= 0.5 and weighted_recall > unweighted_recall


def test_fit_rejects_single_class_data(spark):
    df = spark.range(20).selectExpr("id", "0 AS fraud", "array(double(id)) AS features")
    with training_rows(df, "id") as train_df, pytest.raises(
        ValueError, match="both classes"
    ):
        Classifier.fit(Logistic(), train_df, seed=1)


@pytest.mark.parametrize("spec", [Logistic(), Forest(tree_count=3)])
def test_models_score_in_session_with_observed_metrics(spark, spec):
    df = spark.range(40).selectExpr(
        "id", "int(id > 19) AS fraud", "array(double(id > 19)) AS features"
    )
    df.observe(Observation(), count("*")).collect()
    with training_rows(df, "id") as train_df:
        scored_df = Classifier.fit(spec, train_df, seed=1).score(df)
    assert scored_df.where("prediction = fraud").count() == 40


@pytest.mark.parametrize(
    "spec", [Forest(tree_count=4, max_depth=6), Boosting(tree_count=3, row_share=0.7)]
)
def test_cache_eviction_during_fit_does_not_change_model(spark, spec):
    df = spark.range(12000).selectExpr(
        "id",
        "int(sin(id) + cos(7 * id) > 1) AS fraud",
        "array(sin(id), cos(3 * id), tan(id)) AS features",
    )
    fit_finished = Event()

    def fit() -> list[float]:
        try:
            with training_rows(df, "id") as train_df:
                return Classifier.fit(spec, train_df, seed=1).importances()
        finally:
            fit_finished.set()

    def evict_caches_until_finished() -> None:
        while not fit_finished.wait(0.1):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist()

    importances_with_eviction, _ = run_concurrently(
        spark, [fit, evict_caches_until_finished]
    )
    assert importances_with_eviction == pytest.approx(fit())


def test_models_are_independent_of_core_count_and_parallel_fits(spark, monkeypatch):
    specs = {
        "forest": Forest(tree_count=5, max_depth=5),
        "boosting": Boosting(tree_count=3, row_share=0.7),
    }

    def fit_and_score(cores: int, parallel_fits: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = spark.range(40_000, numPartitions=cores).selectExpr(
            "id",
            "int(sin(id) + cos(7 * id) > 1) AS fraud",
            "array(sin(id), cos(3 * id), tan(id)) AS features",
        )
        with training_rows(df, "id") as train_df:
            models = fit_models(
                specs,
                train_df,
                QUICK_SETTINGS.updated({"parallel_fits": parallel_fits}),
            )
        return np.array(
            [model.score(df).toPandas().probability for model in models.values()]
        )

    np.testing.assert_allclose(
        fit_and_score(cores=2, parallel_fits=1), fit_and_score(16, 10), rtol=1e-12
    )


def test_attempt_each_skips_failures_but_propagates_cancellation(spark):
    def run_cancelled_job() -> int:
        spark.sparkContext.setJobGroup(
            "called off", "a group that is cancelled from the start"
        )
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("called off")
        return spark.range(5).count()

    assert attempt_each(
        spark, {"works": spark.range(5).count, "fails": lambda: 1 / 0}, 2
    ) == {"works": 5}
    with pytest.raises(Exception, match="cancelled"):
        attempt_each(spark, {"cancelled": run_cancelled_job}, 1)


def test_class_weights_follow_model_spec():
    assert Forest(balanced=True).class_weights({0: 80, 1: 20}) == (0.625, 2.5)
    assert Boosting(fraud_weight=10).class_weights({0: 80, 1: 20}) == (1, 10)
