"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimsieve.plans import (
    dashboard,
    evaluation,
    features,
    intake,
    ledger,
    quality,
    sampling,
    scoring,
    single_models,
    study,
    training,
    training_sets,
    tuning,
)
from claimsieve.streaming import live_requests, live_scores

_MODULES = (
    ledger,
    quality,
    features,
    sampling,
    training_sets,
    single_models,
    tuning,
    training,
    evaluation,
    dashboard,
    study,
    intake,
    scoring,
    live_requests,
    live_scores,
)


def _is_job(func: Callable) -> bool:
    params = inspect.signature(func).parameters.values()
    required_params = [param.name for param in params if param.default is param.empty]
    return required_params == ["spark", "data_dir"] and not func.__name__.startswith(
        "_"
    )


# A job is any public function in these modules whose required parameters are exactly spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func) and _is_job(func)
}
