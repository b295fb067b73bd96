"""Utilities for training and scoring multiple models in shared passes over the data.

MLlib fits one model at a time, each with its own cached copy of the data and its own jobs. A cross-validated
hyperparameter search multiplies both costs. Models trained in shared passes expose a ``probabilities`` method
that scores a feature matrix.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType

from claimsieve.columns import LABEL
from claimsieve.models.specs import ModelSpec
from claimsieve.operators.metrics import CONFUSION_CELLS
from claimsieve.operators.roc_areas import SLICE_ROWS, chunks, sorted_runs
from claimsieve.sources.storage import materialize

# Score about this many rows at a time to amortise the fixed overhead of each tree level.
SCORING_BATCH_ROWS = 65_536


@dataclass(frozen=True)
class Fit:
    """A model to fit on the ``training_rows`` matching ``condition``; ``sizes`` holds their row count per class."""

    spec: ModelSpec
    rows: DataFrame
    condition: str
    sizes: Mapping[int, int]


def feature_array(df: DataFrame) -> Column:
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return (
        col("features").cast("array<double>")
        if is_array
        else vector_to_array("features")
    ).alias("features")


def as_matrix(features: pa.Array) -> np.ndarray:
    matrix = (
        features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
    )
    if np.isnan(matrix).any():
        raise ValueError("Features must not be null or NaN.")
    return matrix


def flagged(df: DataFrame, conditions: Sequence[str]) -> tuple[DataFrame, list[int]]:
    """Select the features, the label and one flag column per distinct condition.

    Return the resulting DataFrame and the flag index for each entry in ``conditions``.
    """
    distinct = list(dict.fromkeys(conditions))
    flags = [
        expr(condition).alias(f"flag_{flag_idx}")
        for flag_idx, condition in enumerate(distinct)
    ]
    return df.select(feature_array(df), LABEL, *flags), [
        distinct.index(condition) for condition in conditions
    ]


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield the feature matrix, labels and condition masks for each non-empty batch of ``flagged`` output."""
    for batch in batches:
        if batch.num_rows:
            labels, *masks = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
            )
            yield as_matrix(batch.column(0)), labels, masks


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, SCORING_BATCH_ROWS):
        yield from chunk.combine_chunks().to_batches()


def probability(model, df: DataFrame) -> Column:
    @arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(as_matrix(features)) if len(features) else [],
            pa.float64(),
        )

    return predict(feature_array(df))


def materialize_prediction_runs(
    df: DataFrame, model_conditions: Sequence[tuple[object, str]]
) -> list[DataFrame]:
    """Return predictions for all rows in ``as_runs`` format, one DataFrame per (model, condition) pair.

    Runs are grouped by ``meets``, which indicates whether the rows match the condition. Each DataFrame
    selects from the same table, which is materialized in a single pass.
    """
    flagged_df, flag_indices = flagged(
        df, [condition for _, condition in model_conditions]
    )
    models = {
        i: model_conditions[i][0]
        for i in sorted(range(len(model_conditions)), key=flag_indices.__getitem__)
    }
    group_keys = [
        (meets, *cell) for meets in (False, True) for cell in CONFUSION_CELLS.values()
    ]

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix, cache = as_matrix(batch.column(0)), {}
        probs = [model.probabilities(matrix, cache) for model in models.values()]
        return pa.record_batch(
            [*batch.columns[1:], *probs], [*batch.column_names[1:], *map(str, models)]
        )

    def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scored in chunks(map(score_batch, _coalesce_batches(batches)), SLICE_ROWS):
            columns = dict(
                zip(
                    ("meets", "label", "prediction"),
                    zip(*group_keys, strict=True),
                    strict=True,
                )
            )
            for i, flag_idx in enumerate(flag_indices):
                labels, mask, probs = (
                    scored[name].to_numpy()
                    for name in (LABEL, f"flag_{flag_idx}", str(i))
                )
                runs_by_flag = {
                    meets: sorted_runs(labels[mask == meets], probs[mask == meets])
                    for meets in (False, True)
                }
                runs = [
                    runs_by_flag[meets][label, prediction]
                    for meets, label, prediction in group_keys
                ]
                columns[f"cases_{i}"] = [len(run) for run in runs]
                columns[f"probabilities_{i}"] = [run.tobytes() for run in runs]
            yield pa.RecordBatch.from_pydict(columns)

    fields = ", ".join(
        f"cases_{i} long, probabilities_{i} binary"
        for i in range(len(model_conditions))
    )
    runs_df = materialize(
        flagged_df.mapInArrow(
            build_runs, f"meets boolean, label long, prediction long, {fields}"
        )
    )
    return [
        runs_df.filter(f"cases_{i} > 0").selectExpr(
            "meets",
            "label",
            "prediction",
            f"cases_{i} AS cases",
            f"probabilities_{i} AS probabilities",
        )
        for i in range(len(model_conditions))
    ]


def compute_confusion_counts(
    df: DataFrame, model_conditions: Sequence[tuple[object, str]]
) -> DataFrame:
    """Compute a confusion matrix for each (model, row filter) pair in one pass, keyed by ``case_number``."""
    flagged_df, flag_indices = flagged(
        df, [condition for _, condition in model_conditions]
    )
    models = [model for model, _ in model_conditions]

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, len(models)), np.int64)
        for matrix, labels, masks in unpack_batches(_coalesce_batches(batches)):
            for flag_idx, mask in enumerate(masks):
                features = matrix[mask]
                label_offsets = 2 * labels[mask]
                cache = {}
                for i in np.flatnonzero(np.equal(flag_indices, flag_idx)):
                    predictions = models[i].probabilities(features, cache) > 0.5
                    counts[:, i] += np.bincount(
                        label_offsets + predictions, minlength=4
                    )
        yield pa.record_batch(
            [np.arange(len(models)), *counts], ["case_number", "tn", "fp", "fn", "tp"]
        )

    counts_df = flagged_df.mapInArrow(
        compute_partial_counts, "case_number long, tn long, fp long, fn long, tp long"
    )
    return counts_df.groupBy("case_number").agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )


# Pickle this module by value so executors can run its functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
