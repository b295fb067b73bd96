"""Test that boosting on compact, binned rows produces the same models as MLlib."""

from dataclasses import replace

import numpy as np
import pytest

from claimsieve.jobs import JOBS
from claimsieve.models import classifier, large_boosting
from claimsieve.models.classifier import Classifier, training_rows
from claimsieve.models.specs import Boosting
from claimsieve.models.tree_blocks import (
    BINS,
    STEP_ROWS,
    Ensemble,
    bin_count,
    bin_features,
    moment_histograms,
)
from claimsieve.settings import DEFAULTS
from claimsieve.sources.tables import read_table

WEIGHTED_BOOSTING = replace(DEFAULTS.single_models.weighted_boosting, tree_count=3)


def make_labelled_df(spark, row_count: int):
    """Build labelled rows with low- and high-cardinality features, a negated copy of one, and a constant."""
    low_cardinality_sql = ", ".join(
        f"double(pmod(hash(id, {size}), {size}))" for size in (20, 3, 7, 2)
    )
    extra_features_sql = "hash(id, 1) / 1e9, 1 + pmod(hash(id, 5), 5000) / 7, double(-pmod(hash(id, 20), 20)), 1D"
    return (
        spark.range(row_count)
        .selectExpr(
            "id", f"array({low_cardinality_sql}, {extra_features_sql}) AS features"
        )
        .selectExpr(
            "*",
            "int(features[0] + features[1] * features[4] + pmod(hash(id), 9) > 20) AS fraud",
        )
    )


def probabilities(model, df) -> np.ndarray:
    return model.score(df).toPandas().probability.to_numpy()


@pytest.mark.parametrize(
    ("count", "spec", "seed"),
    [
        (40_000, WEIGHTED_BOOSTING, 42),
        (300, replace(WEIGHTED_BOOSTING, tree_count=10), -7),
        (3000, Boosting(tree_count=2, max_depth=7, min_leaf_rows=4, balanced=True), 1),
    ],
    ids=[
        "sampled edges and several partitions",
        "tied splits and pure nodes",
        "deep trees without draws",
    ],
)
def test_large_boosting_matches_mllib(spark, monkeypatch, count, spec, seed):
    with training_rows(make_labelled_df(spark, count), "id") as train_df:
        mllib_fit = Classifier.fit(spec, train_df, seed)
        monkeypatch.setattr(classifier, "LARGE_BOOSTING_ROWS", count)
        large_fit = Classifier.fit(spec, train_df, seed)
    assert isinstance(large_fit.model, Ensemble) and not isinstance(
        mllib_fit.model, Ensemble
    )
    eval_df = make_labelled_df(spark, count + 2000)
    assert (
        abs(probabilities(large_fit, eval_df) - probabilities(mllib_fit, eval_df)).max()
        < 1e-14
    )
    assert large_fit.importances() == pytest.approx(mllib_fit.importances(), abs=1e-12)


@pytest.mark.parametrize(("task_rows", "tasks"), [(40_000, 1), (20_000, 2)])
def test_task_count_scales_with_rows_and_model_matches_mllib(
    spark, monkeypatch, task_rows, tasks
):
    original_tallies = large_boosting._tallies
    task_counts = set()

    def tallies_spy(residuals, *args):
        task_counts.add(residuals.getNumPartitions())
        return original_tallies(residuals, *args)

    with training_rows(make_labelled_df(spark, 40_000), "id") as train_df:
        expected = probabilities(
            Classifier.fit(WEIGHTED_BOOSTING, train_df, 42), train_df
        )
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
        monkeypatch.setattr(classifier, "LARGE_BOOSTING_ROWS", 0)
        monkeypatch.setattr(large_boosting, "TASK_ROWS", task_rows)
        monkeypatch.setattr(large_boosting, "_tallies", tallies_spy)
        assert (
            abs(
                probabilities(Classifier.fit(WEIGHTED_BOOSTING, train_df, 42), train_df)
                - expected
            ).max()
            < 1e-14
        )
    assert task_counts == {tasks}


def test_java_exp_fallback_matches_mllib(spark, monkeypatch):
    with training_rows(make_labelled_df(spark, 300), "id") as train_df:
        expected = probabilities(
            Classifier.fit(WEIGHTED_BOOSTING, train_df, 1), train_df
        )
        monkeypatch.setattr(classifier, "LARGE_BOOSTING_ROWS", 0)
        monkeypatch.setattr(
            large_boosting, "_exp_sql", lambda _: large_boosting.JAVA_EXP
        )
        assert (
            abs(
                probabilities(Classifier.fit(WEIGHTED_BOOSTING, train_df, 1), train_df)
                - expected
            ).max()
            < 1e-14
        )


def test_single_leaf_trees_on_constant_features_match_mllib(spark, monkeypatch):
    constant_df = spark.range(50).selectExpr(
        "id", "array(0D, 3D) AS features", "int(id % 7 = 0) AS fraud"
    )
    with training_rows(constant_df, "id") as train_df:
        expected = probabilities(
            Classifier.fit(WEIGHTED_BOOSTING, train_df, 1), train_df
        )
        monkeypatch.setattr(classifier, "LARGE_BOOSTING_ROWS", 0)
        assert (
            abs(
                probabilities(Classifier.fit(WEIGHTED_BOOSTING, train_df, 1), train_df)
                - expected
            ).max()
            < 1e-14
        )


def test_histograms_and_predictions_handle_split_beyond_default_bins():
    edges = [np.arange(BINS + 1) + 0.5]
    matrix = np.arange(BINS + 2.0).repeat(STEP_ROWS // 8)[:, None]
    levels = [np.array([[0], [BINS]], np.int32)]
    above_split = matrix[:, 0] > edges[0][-1]
    weights = np.full(len(matrix), 2.0)
    residuals = np.full(len(matrix), 3.0)
    histograms = moment_histograms(
        bin_features(matrix, edges), weights, residuals, levels, bin_count(edges)
    )
    assert (
        histograms.sum(axis=(1, 2)) == np.outer(np.bincount(above_split), [2, 1, 6, 18])
    ).all()
    assert (
        Ensemble(edges, [(levels, np.array([0.0, 1.0]))], False, [1]).probabilities(
            matrix
        )
        == above_split
    ).all()


def test_excessive_depth_or_tree_count_falls_back_to_mllib():
    assert large_boosting.can_boost(DEFAULTS.single_models.weighted_boosting)
    assert large_boosting.can_boost(DEFAULTS.single_models.gradient_boosting)
    for spec in (
        DEFAULTS.single_models.random_forest,
        Boosting(max_depth=20),
        Boosting(tree_count=5000),
    ):
        assert not large_boosting.can_boost(spec)
