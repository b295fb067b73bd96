"""Job configuration and default values.

Settings are immutable. ``DEFAULTS.updated({"ledger": {"top_k": 100}})`` returns a copy with the
overrides applied. Configuration files use the same nested keys.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date

from claimsieve.models.specs import Boosting, Forest, Grid, Logistic, ModelSpec, Tree


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum scores for classifying a claim as medium or high risk."""

    medium: float = 0.5
    high: float = 0.7


@dataclass(frozen=True)
class LedgerSettings:
    """Ledger report settings. ``as_of`` sets the end date of the monthly trend's lookback window."""

    early_failure_days: int = 14
    top_k: int = 500
    min_group_claims: int = 10
    as_of: date | None = None
    trend_months: int = 24
    ignore_label_case: bool = False

    def report_day(self) -> date:
        """Return ``as_of``, falling back to ``$CLAIMSIEVE_AS_OF`` (set by a scheduler for backfills), then today."""
        env_as_of = os.environ.get("CLAIMSIEVE_AS_OF")
        return self.as_of or (
            date.fromisoformat(env_as_of) if env_as_of else date.today()
        )


@dataclass(frozen=True)
class Limits:
    """Inclusive bounds for numeric request attributes. Data cleaning clips the first two to their bounds."""

    claim_value: tuple[float, float] = (0, 100000)
    product_age: tuple[int, int] = (0, 3650)
    service_centre: tuple[int, int] = (10, 20)
    call_details: tuple[float, float] = (0, 30)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature preprocessing settings. ``scaling`` is 'standard', 'minmax', 'robust' or 'none'."""

    derived: bool = True
    scaling: str = "standard"
    balance: bool = True
    neighbours: int = 5


@dataclass(frozen=True)
class SplitSettings:
    """Dataset split settings. If ``before_balancing`` is set, training jobs use ``preprocess_split_first``."""

    test_share: float = 0.2
    validation_share: float = 0.2
    holdout_share: float = 0.3
    folds: int = 5
    before_balancing: bool = False


@dataclass(frozen=True)
class Search:
    """A model's default hyperparameters and its search grid."""

    default: ModelSpec
    grid: Grid
    enabled: bool = True

    @property
    def candidates(self) -> list[ModelSpec]:
        return self.default.candidates(self.grid)


class SearchGroup:
    """Base class for settings whose ``Search`` fields are named after their models."""

    @property
    def searches(self) -> dict[str, Search]:
        """Enabled searches keyed by model name, in tie-breaking order."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Search) and value.enabled
        }


@dataclass(frozen=True)
class TrainingSettings(SearchGroup):
    """Candidate models for the training job and the validation metric used to select the best one."""

    logistic_regression: Search = Search(Logistic(), {"c": (0.01, 1.0)})
    random_forest: Search = Search(Forest(balanced=True), {"max_depth": (5, 10)})
    weighted_boosting: Search = Search(
        Boosting(row_share=0.8, feature_share=0.8, fraud_weight=2.0),
        {"max_depth": (3, 5)},
    )
    gradient_boosting: Search = Search(Boosting(), {"max_depth": (3, 5)})
    primary_metric: str = "weighted_f1"


@dataclass(frozen=True)
class EnsembleSearches(SearchGroup):
    """Extended hyperparameter search for tree ensembles only."""

    random_forest: Search = Search(
        Forest(balanced=True), {"tree_count": (50,), "max_depth": (3, 5)}
    )
    gradient_boosting: Search = Search(
        Boosting(learning_rate=0.1, row_share=0.8),
        {"tree_count": (50,), "max_depth": (3, 5)},
    )
    weighted_boosting: Search = Search(
        Boosting(learning_rate=0.1, row_share=0.8, feature_share=0.8, fraud_weight=5.0),
        {"tree_count": (50,), "max_depth": (3, 5)},
    )


@dataclass(frozen=True)
class StudySettings(SearchGroup):
    """Settings for the three models in the exploratory study."""

    decision_tree: Search = Search(
        Tree(), {"max_depth": (4, 6), "criterion": ("gini", "entropy")}
    )
    random_forest: Search = Search(
        Forest(tree_count=100, max_depth=2, min_leaf_rows=2), {"max_depth": (2, 4)}
    )
    logistic_regression: Logistic = Logistic()


@dataclass(frozen=True)
class SingleModels:
    """Models that are fitted once, without hyperparameter tuning.

    ``compact_trees`` trains trees the same way as large searches. This uses far less time and memory on
    large datasets, but samples different rows and features than MLlib, similar to changing the seed.
    """

    logistic_regression: Logistic = Logistic()
    decision_tree: Tree = Tree()
    random_forest: Forest = Forest(balanced=True)
    gradient_boosting: Boosting = Boosting(
        tree_count=50, learning_rate=0.1, row_share=0.8
    )
    weighted_boosting: Boosting = Boosting(
        tree_count=50,
        max_depth=5,
        learning_rate=0.1,
        row_share=0.8,
        feature_share=0.8,
        fraud_weight=10.0,
    )
    compact_trees: bool = False


@dataclass(frozen=True)
class ReportSettings:
    """Report settings. ``detection_rate`` is the assumed fraction of fraud losses that detection prevents.

    An attribute has drifted once its population stability index reaches ``drift_threshold``.
    """

    scatter_fraction: float = 0.1
    detection_rate: float = 0.8
    drift_threshold: float = 0.1
    top_features: int = 20
    learning_curve_model: str = "logistic_regression"
    learning_curve_steps: int = 10


@dataclass(frozen=True)
class StreamSettings:
    """Streams keep running if a trigger ``interval`` (e.g. '30 seconds') is set, otherwise stop once caught up."""

    interval: str = ""
    batch_bytes: int = 64 * 2**30


@dataclass(frozen=True)
class Settings:
    seed: int = 42
    parallel_fits: int = 10
    risk: RiskThresholds = RiskThresholds()
    ledger: LedgerSettings = LedgerSettings()
    limits: Limits = Limits()
    features: FeatureSettings = FeatureSettings()
    splits: SplitSettings = SplitSettings()
    training: TrainingSettings = field(default_factory=TrainingSettings)
    logistic_search: Search = Search(
        Logistic(), {"c": (0.01, 0.1, 1.0, 10.0, 100.0), "penalty": ("l1", "l2")}
    )
    ensemble_search: EnsembleSearches = field(default_factory=EnsembleSearches)
    study: StudySettings = field(default_factory=StudySettings)
    single_models: SingleModels = SingleModels()
    reports: ReportSettings = ReportSettings()
    streams: StreamSettings = StreamSettings()

    def updated(self, overrides: Mapping) -> "Settings":
        """Return a copy with the nested ``overrides`` applied. Grids are replaced, not merged."""
        return _apply_override(self, overrides, "settings")


def _apply_override(current, override, key_path: str):
    if is_dataclass(current) and isinstance(override, Mapping):
        unknown_keys = sorted(override.keys() - {f.name for f in fields(current)})
        if unknown_keys:
            raise ValueError(
                f"{key_path} has no entry named {', '.join(unknown_keys)}."
            )
        values = {
            key: _apply_override(getattr(current, key), value, f"{key_path}.{key}")
            for key, value in override.items()
        }
        return replace(current, **values)
    if isinstance(current, date | None) and isinstance(override, date | str):
        return date.fromisoformat(str(override))
    if (type(override), type(current)) in {(int, float), (list, tuple)}:
        return type(current)(override)
    if type(override) is not type(current):
        raise ValueError(
            f"{key_path} needs a value of type {type(current).__name__}, not {override!r}."
        )
    return override


DEFAULTS = Settings()
