"""Hyperparameter specs for the four classifier types, and the MLlib estimators built from them."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor

from claimsieve.models.ensembles import BoostingEstimator, ForestEstimator

Grid = Mapping[str, Sequence]


@dataclass(frozen=True, kw_only=True)
class ModelSpec:
    """Base spec with the class weighting options shared by all classifiers.

    ``balanced`` gives both classes the same total weight; ``fraud_weight`` further scales the fraud class.
    """

    balanced: bool = False
    fraud_weight: float = 1.0

    def class_weights(self, class_counts: Mapping[int, int]) -> tuple[float, float]:
        """Return the per-row weights as (legitimate, fraud)."""
        if not self.balanced:
            return 1.0, self.fraud_weight
        weight_per_class = sum(class_counts.values()) / 2
        return (
            weight_per_class / class_counts[0],
            self.fraud_weight * weight_per_class / class_counts[1],
        )

    def estimator(self, total_weight: float, seed: int) -> Estimator:
        raise NotImplementedError

    @property
    def complexity(self) -> tuple:
        """Tie-breaker for equally scoring specs of the same type; the lowest value is preferred."""
        raise NotImplementedError

    def candidates(self, param_grid: Grid) -> list["ModelSpec"]:
        """Return a copy of this spec for each grid combination, with the last parameter varying fastest."""
        combinations = itertools.product(*param_grid.values())
        return [
            replace(self, **dict(zip(param_grid, values, strict=True)))
            for values in combinations
        ]


@dataclass(frozen=True, kw_only=True)
class Logistic(ModelSpec):
    """Logistic regression minimising ``c`` times the summed log loss plus an 'l1', 'l2' or 'elasticnet' penalty."""

    c: float = 1.0
    penalty: str = "l2"
    l1_share: float = 0.5
    max_iterations: int = 1000

    @property
    def complexity(self) -> tuple:
        return self.c, self.penalty

    def estimator(self, total_weight: float, seed: int) -> Estimator:
        # MLlib averages the loss over the rows, so divide the penalty by their total weight.
        return LogisticRegression(
            regParam=1 / (self.c * total_weight),
            elasticNetParam={"l1": 1.0, "l2": 0.0, "elasticnet": self.l1_share}[
                self.penalty
            ],
            maxIter=self.max_iterations,
            standardization=False,
        )


@dataclass(frozen=True, kw_only=True)
class TreeBased(ModelSpec):
    """Base spec with tree size limits. MLlib supports a maximum depth of 30."""

    max_depth: int
    min_leaf_rows: int = 1

    @property
    def complexity(self) -> tuple:
        return (self.max_depth,)


@dataclass(frozen=True, kw_only=True)
class Tree(TreeBased):
    """A single decision tree using the 'gini' or 'entropy' split criterion."""

    max_depth: int = 4
    min_leaf_rows: int = 2
    criterion: str = "gini"

    def estimator(self, total_weight: float, seed: int) -> Estimator:
        tree_params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": seed,
        }
        if self.criterion == "gini":
            # The variance of 0/1 labels is half their Gini impurity, so the regressor finds the same splits.
            # The classifier would merge sibling leaves that predict the same class and lose their fraud probabilities.
            return DecisionTreeRegressor(**tree_params)
        return DecisionTreeClassifier(impurity=self.criterion, **tree_params)


@dataclass(frozen=True, kw_only=True)
class Forest(TreeBased):
    """A random forest trained on bootstrap samples."""

    tree_count: int = 100
    max_depth: int = 10
    criterion: str = "gini"
    row_share: float = 1.0

    def estimator(self, total_weight: float, seed: int) -> Estimator:
        return ForestEstimator(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity=self.criterion,
            subsamplingRate=self.row_share,
            # Cache node IDs only for deep trees, where traversing from the root is expensive.
            cacheNodeIds=self.max_depth > 5,
            seed=seed,
        )


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeBased):
    """Gradient-boosted trees with log loss. Rows are sampled per tree and features per node."""

    tree_count: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0

    def estimator(self, total_weight: float, seed: int) -> Estimator:
        return BoostingEstimator(
            maxIter=self.tree_count,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=seed,
        )
