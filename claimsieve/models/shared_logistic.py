"""Fit multiple logistic regression models with Newton's method, sharing one data pass per iteration.

Each task computes partial sums of the loss, gradient and Hessian for every model, and Spark aggregates them.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from math import inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import expr

from claimsieve.models.shared_passes import Fit, flagged, unpack_batches
from claimsieve.models.specs import Logistic, ModelSpec

# A fit converges once a step's predicted relative decrease in the objective falls below this value.
TOLERANCE = 1e-9
MAX_SWEEPS = 500


class Linear(NamedTuple):
    """A logistic regression model whose ``terms`` are the feature coefficients followed by the intercept."""

    terms: np.ndarray

    def probabilities(
        self, matrix: np.ndarray, cache: dict | None = None
    ) -> np.ndarray:
        return (1 + np.tanh((matrix @ self.terms[:-1] + self.terms[-1]) / 2)) / 2


def _l1_ratio(spec: Logistic) -> float:
    return {"l1": 1.0, "l2": 0.0, "elasticnet": spec.l1_share}.get(spec.penalty, inf)


def can_solve(spec: ModelSpec) -> bool:
    """Return whether ``spec`` describes a valid regularised logistic regression model."""
    if type(spec) is not Logistic:
        return False
    return (
        0 < spec.c < inf
        and min(spec.fraud_weight, spec.max_iterations) > 0
        and 0 <= _l1_ratio(spec) <= 1
    )


def _compute_loss_derivatives(
    fits: Sequence[Fit], coefs: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per fit with its total loss, gradient and flattened Hessian. All fits must share a DataFrame."""
    flagged_df, flag_indices = flagged(fits[0].rows, [fit.condition for fit in fits])
    class_weights = [np.array(fit.spec.class_weights(fit.sizes)) for fit in fits]
    num_coefs = len(coefs[0])
    shape = len(fits), 1 + num_coefs + num_coefs**2

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for matrix, labels, masks in unpack_batches(batches):
            matrix = np.column_stack([matrix, np.ones(len(matrix))])
            for flag_idx, mask in enumerate(masks):
                x, y = matrix[mask], labels[mask]
                for fit_idx in np.flatnonzero(np.equal(flag_indices, flag_idx)):
                    logit = x @ coefs[fit_idx]
                    weight = class_weights[fit_idx].take(y)
                    prob = (1 + np.tanh(logit / 2)) / 2
                    scaled = x * np.sqrt(weight * prob * (1 - prob))[:, None]
                    sums[fit_idx, 0] += weight @ (
                        np.maximum(logit, 0) + np.log1p(np.exp(-abs(logit))) - y * logit
                    )
                    sums[fit_idx, 1 : 1 + num_coefs] += (weight * (prob - y)) @ x
                    sums[fit_idx, 1 + num_coefs :] += (scaled.T @ scaled).ravel()
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["place", "part"])

    # Add the partial sums in sorted order so floating-point results are identical across runs.
    total_expr = expr(
        "aggregate(sort_array(collect_list(part)), 0D, (so_far, part) -> so_far + part) AS total"
    )
    totals_df = (
        flagged_df.mapInArrow(compute_partial_sums, "place long, part double")
        .groupBy("place")
        .agg(total_expr)
    )
    totals = totals_df.toArrow().sort_by("place")["total"].to_numpy().reshape(shape)
    if not np.isfinite(totals).all():
        raise ValueError("A logistic model needs finite features.")
    return totals


def _newton_step(
    coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation plus the per-coefficient ``l1`` penalty."""
    if not l1.any():
        scale = np.sqrt(np.maximum(hessian.diagonal(), 1e-300))
        return (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
    new_coefs = coefs.copy()
    new_gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        progress = 0.0
        for j in np.flatnonzero(hessian.diagonal() > 0).tolist():
            curvature = hessian[j, j]
            unpenalised = new_coefs[j] - new_gradient[j] / curvature
            threshold = l1[j] / curvature
            delta = (
                unpenalised
                - min(max(unpenalised, -threshold), threshold)
                - new_coefs[j]
            )
            new_coefs[j] += delta
            new_gradient += delta * hessian[j]
            progress += curvature * delta**2
        if progress < 1e-9:
            break
    return new_coefs - coefs


def solve_together(fits: Sequence[Fit]) -> list[Linear]:
    """Train one model per fit. All fits must share a DataFrame and have specs that satisfy ``can_solve``."""
    num_coefs = len(fits[0].rows.select("features").first()[0]) + 1
    penalty_mask = np.arange(num_coefs) < num_coefs - 1
    coefs = np.zeros((len(fits), num_coefs))
    steps = np.zeros((len(fits), num_coefs))
    objectives = [inf] * len(fits)
    for i, fit in enumerate(fits):
        legitimate_weight, fraud_weight = fit.spec.class_weights(fit.sizes)
        coefs[i, -1] = log(
            fraud_weight * fit.sizes[1] / (legitimate_weight * fit.sizes[0])
        )

    def update_fit(i: int, sums: np.ndarray) -> bool:
        """Accept the trial step, or halve it if the objective increased. Return False on convergence."""
        spec = fits[i].spec
        candidate = coefs[i] + steps[i]
        l1, l2 = (
            ratio / spec.c * penalty_mask
            for ratio in (_l1_ratio(spec), 1 - _l1_ratio(spec))
        )
        objective = sums[0] + l1 @ abs(candidate) + l2 @ candidate**2 / 2
        if objective > objectives[i] * (1 + TOLERANCE):
            steps[i] /= 2
            return True
        gradient = sums[1 : 1 + num_coefs] + l2 * candidate
        hessian = sums[1 + num_coefs :].reshape(num_coefs, num_coefs) + np.diag(l2)
        step = _newton_step(candidate, gradient, hessian, l1)
        should_continue = (
            l1 @ (abs(candidate) - abs(candidate + step)) - gradient @ step
            > TOLERANCE * objective
        )
        coefs[i], steps[i], objectives[i] = (
            candidate if should_continue else candidate + step,
            step,
            objective,
        )
        return should_continue

    active, iteration = range(len(fits)), 0
    while active := [i for i in active if iteration <= fits[i].spec.max_iterations]:
        totals = _compute_loss_derivatives(
            [fits[i] for i in active], coefs[active] + steps[active]
        )
        active = [
            i for i, sums in zip(active, totals, strict=True) if update_fit(i, sums)
        ]
        iteration += 1
    return [Linear(model_coefs) for model_coefs in coefs]


# Pickle this module by value so executors can use the models without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
