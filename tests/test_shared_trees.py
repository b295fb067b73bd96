"""Compare tree models fitted in shared data passes with individual MLlib fits."""

from functools import partial
from threading import Barrier

import numpy as np
import pytest
from pyspark import SparkContext

from claimsieve.models import shared_trees
from claimsieve.models.classifier import Classifier, fit_models, training_rows
from claimsieve.models.shared_passes import Fit
from claimsieve.models.specs import Boosting, Forest, Tree
from claimsieve.models.tree_blocks import Ensemble, bootstrap_count_table
from claimsieve.operators.balancing import class_sizes
from tests.comparing import reference_roc_auc
from tests.quick_settings import QUICK_SETTINGS, INVALID_TREE_DEPTH

pytestmark = pytest.mark.usefixtures("large_fits")

RANDOMIZED_MODELS = {
    "forest": Forest(tree_count=12, max_depth=8, balanced=True),
    "boosting": Boosting(tree_count=4, max_depth=2, row_share=0.7, feature_share=0.6),
}


@pytest.fixture(scope="module")
def rows(spark):
    features_sql = ", ".join(
        f"double(pmod(hash(id, {cardinality}), {cardinality}))"
        for cardinality in (20, 3, 7, 2)
    )
    labelled_df = (
        spark.range(3000)
        .selectExpr("id", f"array({features_sql}, 1D) AS features")
        .selectExpr(
            "*",
            "int(features[0] + features[1] * features[2] + pmod(hash(id), 25) > 34) AS fraud",
        )
    )
    with training_rows(labelled_df, "id") as train_df:
        yield train_df


def probabilities(classifier, df) -> np.ndarray:
    return classifier.score(df).toPandas().probability.to_numpy()


def test_models_match_mllib_without_random_sampling(rows, monkeypatch):
    monkeypatch.setattr(shared_trees, "LINEAGE_TREES", 2)
    monkeypatch.setattr(shared_trees, "BLOCK_ROWS", 700)
    specs = {
        "tree": Tree(min_leaf_rows=60),
        "boosting": Boosting(tree_count=4, fraud_weight=3.0),
    }
    for name, shared_fit in fit_models(specs, rows, QUICK_SETTINGS).items():
        reference = Classifier.fit(specs[name], rows, QUICK_SETTINGS.seed)
        assert isinstance(shared_fit.model, Ensemble)
        np.testing.assert_allclose(
            probabilities(shared_fit, rows), probabilities(reference, rows), atol=1e-6
        )
        np.testing.assert_allclose(
            shared_fit.importances(), reference.importances(), atol=1e-6
        )


def test_forest_matches_mllib_auc_and_round_trips_through_save_and_load(
    spark, rows, out_dir
):
    shared_fit = fit_models(
        {"forest": RANDOMIZED_MODELS["forest"]}, rows, QUICK_SETTINGS
    )["forest"]
    reference = Classifier.fit(RANDOMIZED_MODELS["forest"], rows, QUICK_SETTINGS.seed)
    labels = rows.select("fraud").toPandas().fraud
    aucs = [
        reference_roc_auc(labels, model.score(rows).toPandas().probability)
        for model in (shared_fit, reference)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.01)
    shared_fit.save(spark, out_dir)
    loaded = Classifier.load(spark, out_dir)
    assert (probabilities(loaded, rows) == probabilities(shared_fit, rows)).all()
    assert (
        loaded.importances() == shared_fit.importances()
        and loaded.importances()[-1] == 0
    )


def test_models_are_independent_of_core_count_and_batch_size(rows, monkeypatch):
    monkeypatch.setattr(shared_trees, "BLOCK_ROWS", 700)
    baseline = fit_models(RANDOMIZED_MODELS, rows, QUICK_SETTINGS)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    for name, limit in {
        "FEW_PARTITIONS": 1,
        "FOREST_NODES": 1000,
        "BOOSTED_NODES": 1,
    }.items():
        monkeypatch.setattr(shared_trees, name, limit)
    for name, refitted in fit_models(RANDOMIZED_MODELS, rows, QUICK_SETTINGS).items():
        assert (
            probabilities(refitted, rows) == probabilities(baseline[name], rows)
        ).all()


def test_shallow_forest_is_unchanged_when_fitted_with_deeper_forest(rows):
    specs = {depth: Forest(tree_count=3, max_depth=depth) for depth in (2, 3)}
    standalone_fit = fit_models({2: specs[2]}, rows, QUICK_SETTINGS)[2]
    shared_fit = fit_models(specs, rows, QUICK_SETTINGS)[2]
    assert (
        probabilities(standalone_fit, rows) == probabilities(shared_fit, rows)
    ).all()


def test_forest_and_boosting_train_concurrently_and_match_standalone_fits(
    rows, monkeypatch
):
    standalone_fits = {
        name: fit_models({name: spec}, rows, QUICK_SETTINGS)[name]
        for name, spec in RANDOMIZED_MODELS.items()
    }
    start_barrier = Barrier(2, timeout=10)

    def train_after_barrier(train_fn, *args):
        start_barrier.wait()
        return train_fn(*args)

    for name in ("_grow_forests", "_boost"):
        monkeypatch.setattr(
            shared_trees,
            name,
            partial(train_after_barrier, getattr(shared_trees, name)),
        )
    for name, concurrent_fit in fit_models(
        RANDOMIZED_MODELS, rows, QUICK_SETTINGS
    ).items():
        assert (
            probabilities(concurrent_fit, rows)
            == probabilities(standalone_fits[name], rows)
        ).all()


def test_boosting_trains_folds_concurrently(rows, monkeypatch):
    fold_class_sizes = {
        predicate: class_sizes(rows.where(predicate))
        for predicate in (f"id % 4 <> {fold}" for fold in range(4))
    }
    specs = RANDOMIZED_MODELS["boosting"], Forest(tree_count=2, max_depth=2)
    tasks = [
        Fit(spec, rows, condition, sizes)
        for spec in specs
        for condition, sizes in fold_class_sizes.items()
    ]
    start_barrier = Barrier(3, timeout=30)
    original_boost = shared_trees._boost

    def boost_after_barrier(*args):
        start_barrier.wait()
        return original_boost(*args)

    with monkeypatch.context() as patch:
        patch.setattr(shared_trees, "_boost", boost_after_barrier)
        concurrent_fits = shared_trees.grow_together(tasks, QUICK_SETTINGS.seed)
    monkeypatch.setattr(shared_trees, "LANES", 1)
    np.testing.assert_equal(
        concurrent_fits, shared_trees.grow_together(tasks, QUICK_SETTINGS.seed)
    )


def test_invalid_specs_fail_without_affecting_valid_specs(rows):
    specs = {
        "deep": Forest(max_depth=INVALID_TREE_DEPTH),
        "tree": Tree(max_depth=1),
        "rate": Boosting(learning_rate=2.0),
    }
    assert list(fit_models(specs, rows, QUICK_SETTINGS, skip_failed=True)) == ["tree"]
    with pytest.raises(Exception, match="maxDepth"):
        fit_models(specs, rows, QUICK_SETTINGS)


@pytest.mark.parametrize("share", [0.5, 1.0])
def test_bootstrap_counts_follow_poisson_distribution(share):
    counts = bootstrap_count_table(share)
    assert (counts.mean(), counts.var()) == pytest.approx((share, share), abs=1e-3)
