"""Classifier training, scoring and persistence.

Feature rows have a ``features`` column (an array of doubles or an MLlib vector) and a ``fraud`` label.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from claimsieve.columns import LABEL
from claimsieve.functions.numbers import double_sql
from claimsieve.functions.risk import predicted_class
from claimsieve.models.large_boosting import fit_boosted_trees, can_boost
from claimsieve.models.shared_logistic import Linear, can_solve, solve_together
from claimsieve.models.shared_passes import Fit, probability
from claimsieve.models.shared_trees import can_grow, grow_together
from claimsieve.models.specs import ModelSpec
from claimsieve.models.tree_blocks import Ensemble
from claimsieve.operators.balancing import class_sizes
from claimsieve.operators.wide_rows import codegen_barrier
from claimsieve.parallel import run_concurrently
from claimsieve.settings import Settings
from claimsieve.sources.storage import (
    checkpoint,
    create_local_df,
    publishing,
    require_manifest,
)

log = logging.getLogger(__name__)

# Training runs hundreds of short stages, so scheduling overhead outweighs the benefit of small partitions.
# With n partitions, each targets at least n * ROWS_PER_STEP rows, capped at MAX_ROWS.
ROWS_PER_STEP = 4_000
MAX_ROWS = 500_000
# Minimum training row count at which a job's models share data passes instead of each copying the rows.
SHARED_FROM_ROWS = 50_000
# Minimum row count at which a single boosted model also trains on compact rows, yielding the same trees as MLlib.
LARGE_BOOSTING_ROWS = 500_000

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        LogisticRegressionModel,
        DecisionTreeRegressionModel,
        DecisionTreeClassificationModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
    )
}


def with_vectors(rows: DataFrame) -> DataFrame:
    if isinstance(rows.schema["features"].dataType, ArrayType):
        return rows.withColumn("features", array_to_vector("features"))
    return rows


def _require_both_classes(sizes: Mapping[int, int]) -> Mapping[int, int]:
    if not all(sizes.values()):
        raise ValueError(
            f"A classifier needs rows of both classes, but their sizes are {sizes}."
        )
    return sizes


@contextmanager
def training_rows(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache feature rows for iterative training and unpersist them on exit.

    MLlib samples by row position within a partition. Partitioning and sorting by the unique ``key``,
    then checkpointing, keeps those positions stable even if an executor is lost. The layout depends
    only on the data, so the model is the same on any number of cores. Arrays are not converted to
    vectors, since shared passes would have to unpack them on every pass.
    """
    row_count = rows.count()
    num_partitions = max(
        1, isqrt(row_count // ROWS_PER_STEP), ceil(row_count / MAX_ROWS)
    )
    sorted_rows = rows.repartition(num_partitions, key).sortWithinPartitions(key)
    cached = checkpoint(sorted_rows).cache()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class Classifier:
    """A common interface for MLlib models and models trained in shared passes."""

    model: Model | Ensemble | Linear

    @classmethod
    def fit(
        cls,
        spec: ModelSpec,
        rows: DataFrame,
        seed: int,
        sizes: Mapping[int, int] | None = None,
    ) -> "Classifier":
        """Fit on the output of ``training_rows``. Supplying the class ``sizes`` saves a pass over the data."""
        sizes = _require_both_classes(sizes or class_sizes(rows))
        if can_boost(spec) and sum(sizes.values()) >= LARGE_BOOSTING_ROWS:
            return cls(fit_boosted_trees(Fit(spec, rows, "true", sizes), seed))
        legitimate_weight, fraud_weight = spec.class_weights(sizes)
        estimator = spec.estimator(
            legitimate_weight * sizes[0] + fraud_weight * sizes[1], seed
        ).setLabelCol(LABEL)
        if (legitimate_weight, fraud_weight) != (1, 1):
            weight_sql = f"IF({LABEL} = 1, {double_sql(fraud_weight)}, {double_sql(legitimate_weight)}) AS weight"
            rows = rows.selectExpr("*", weight_sql)
            estimator.setWeightCol("weight")
        model = estimator.fit(with_vectors(rows))
        if getattr(model, "hasSummary", False):
            # The training summary would capture the session in every scoring task's closure, and a
            # session cannot be serialized once metrics have been observed in it.
            model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
        if isinstance(model, DecisionTreeRegressionModel):
            return cls(model.setPredictionCol("probability"))
        return cls(model.setPredictionCol("").setRawPredictionCol(""))

    @classmethod
    def grow(cls, spec: ModelSpec, rows: DataFrame, seed: int) -> "Classifier":
        """Fit a spec accepted by ``can_grow`` using shared passes. Random sampling differs from ``fit``."""
        return cls(
            *grow_together(
                [Fit(spec, rows, "true", _require_both_classes(class_sizes(rows)))],
                seed,
            )
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with the fraud ``probability`` and the corresponding ``prediction``."""
        if not isinstance(self.model, Model):
            scored = rows.withColumn("probability", probability(self.model, rows)).drop(
                "features"
            )
        else:
            scored = self.model.transform(with_vectors(rows)).drop("features")
            if not isinstance(self.model, DecisionTreeRegressionModel):
                scored = scored.withColumn(
                    "probability", vector_to_array("probability")[1]
                )
        return codegen_barrier(scored).withColumn(
            "prediction", predicted_class("probability")
        )

    def importances(self) -> list[float]:
        """Return feature importances: absolute coefficients (linear) or normalized impurity reduction (trees)."""
        if isinstance(self.model, Ensemble):
            return self.model.importances
        if isinstance(self.model, LogisticRegressionModel):
            return abs(self.model.coefficients.toArray()).tolist()
        return self.model.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        with publishing(spark, folder) as manifest:
            if isinstance(self.model, Ensemble):
                model_json = json.dumps(
                    self.model, default=np.ndarray.tolist, separators=(",", ":")
                )
                manifest.update(type=Ensemble.__name__, model=model_json)
                return
            self.model.write().overwrite().save(f"{folder}/model")
            manifest["type"] = next(
                name
                for name, type_ in _MODEL_TYPES.items()
                if isinstance(self.model, type_)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        manifest = require_manifest(spark, folder)
        if manifest["type"] != Ensemble.__name__:
            return cls(_MODEL_TYPES[manifest["type"]].load(f"{folder}/model"))
        bin_edges, trees, boosted, importances = json.loads(manifest["model"])
        trees = [
            ([np.array(level, np.int32) for level in levels], np.array(values))
            for levels, values in trees
        ]
        return cls(
            Ensemble(
                [np.array(feature_edges) for feature_edges in bin_edges],
                trees,
                boosted,
                importances,
            )
        )


def run_each(
    spark: SparkSession, actions: Mapping[object, Callable], limit: int
) -> dict:
    """Run the actions concurrently and return their results by key. Any failure is raised."""
    return dict(
        zip(actions, run_concurrently(spark, actions.values(), limit), strict=True)
    )


def attempt_each(
    spark: SparkSession, actions: Mapping[object, Callable], limit: int
) -> dict:
    """Run the actions concurrently and return the successful results by key.

    Failures are logged and skipped so that one model failing to fit or score does not discard the
    other results. A cancelled Spark job is not a model failure, so it is re-raised.
    """

    def try_action(key: object):
        try:
            return [(key, actions[key]())]
        except Exception as error:
            if "SPARK_JOB_CANCELLED" in str(error):
                raise
            log.exception("Skipping %s, which failed.", key)
            return []

    results = run_concurrently(
        spark, [partial(try_action, key) for key in actions], limit
    )
    return dict(entry for result in results for entry in result)


def should_share_passes(tasks: Iterable[Fit]) -> bool:
    return any(sum(task.sizes.values()) >= SHARED_FROM_ROWS for task in tasks)


def fit_shared(
    tasks: Mapping[object, Fit], settings: Settings, *, skip_failed: bool = False
) -> dict:
    """Fit the tasks that can share data passes and return their classifiers by key.

    The caller fits the remaining tasks individually. With ``skip_failed``, these include any group that
    failed, so that one failing model does not fail the rest of its group.
    """
    if not should_share_passes(tasks.values()):
        return {}
    spark = next(iter(tasks.values())).rows.sparkSession
    groups = {}
    fit_trees = partial(grow_together, seed=settings.seed)
    for key, task in tasks.items():
        if all(task.sizes.values()) and can_grow(task.spec):
            groups.setdefault((fit_trees, None), []).append(key)
        elif all(task.sizes.values()) and can_solve(task.spec):
            groups.setdefault((solve_together, id(task.rows)), []).append(key)
    fitted = {}
    # Fit trees last, because their cached blocks are distributed evenly only when executors are idle.
    for trainer in (solve_together, fit_trees):
        key_groups = [
            keys
            for (group_trainer, _), keys in groups.items()
            if group_trainer is trainer
        ]
        actions = {
            tuple(keys): partial(trainer, [tasks[key] for key in keys])
            for keys in key_groups
        }
        fitted |= (attempt_each if skip_failed else run_each)(
            spark, actions, settings.parallel_fits
        )
    return {
        key: Classifier(model)
        for keys, models in fitted.items()
        for key, model in zip(keys, models, strict=True)
    }


def fit_models(
    specs: Mapping[str, ModelSpec],
    rows: DataFrame,
    settings: Settings,
    *,
    skip_failed: bool = False,
    ready: Mapping[str, Classifier] | None = None,
) -> dict[str, Classifier]:
    """Fit the named models on the same ``training_rows``. Failures are raised unless ``skip_failed`` is set.

    ``ready`` holds models that a hyperparameter search has already fitted on all of these rows.
    """
    sizes, ready = class_sizes(rows), ready or {}
    tree_tasks = {
        name: Fit(spec, rows, "true", sizes)
        for name, spec in specs.items()
        if can_grow(spec)
    }
    pending_tasks = {
        name: task for name, task in tree_tasks.items() if name not in ready
    }
    prefitted = {
        **ready,
        **fit_shared(pending_tasks, settings, skip_failed=skip_failed),
    }

    def get_or_fit(name: str) -> Classifier:
        return prefitted.get(name) or Classifier.fit(
            specs[name], rows, settings.seed, sizes
        )

    actions = {name: partial(get_or_fit, name) for name in specs}
    fitted = (attempt_each if skip_failed else run_each)(
        rows.sparkSession, actions, settings.parallel_fits
    )
    if not fitted:
        raise RuntimeError(
            f"No model could be fitted on classes of sizes {sizes}; see the log."
        )
    return fitted


def importance_table(
    spark: SparkSession,
    classifiers: Mapping[str, Classifier],
    features: Sequence[str],
    top: int,
) -> DataFrame:
    """Return each model's ``top`` features by importance, breaking ties by name."""
    rows = []
    for name, classifier in classifiers.items():
        pairs = zip(features, classifier.importances(), strict=True)
        ranked = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))[:top]
        rows += [(name, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return create_local_df(
        spark,
        rows,
        "model_name string, feature string, importance double, importance_rank int",
    )
