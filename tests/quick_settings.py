"""Small-model settings for tests that check job behaviour rather than predictive performance."""

from claimsieve.settings import DEFAULTS

_SMALL_ENSEMBLE_SEARCH = {
    "default": {"tree_count": 3, "max_depth": 2},
    "grid": {"max_depth": [2, 1]},
}
_ENSEMBLES = dict.fromkeys(
    ["random_forest", "gradient_boosting", "weighted_boosting"], _SMALL_ENSEMBLE_SEARCH
)

QUICK_SETTINGS = DEFAULTS.updated(
    {
        "splits": {"folds": 2},
        "training": _ENSEMBLES,
        "ensemble_search": _ENSEMBLES,
        "study": {"random_forest": _SMALL_ENSEMBLE_SEARCH},
        "logistic_search": {"grid": {"penalty": ["l2", "l1"], "c": [1.0, 0.0001]}},
        "reports": {"learning_curve_steps": 3},
    }
)
# Exceeds MLlib's maximum tree depth.
INVALID_TREE_DEPTH = 31
