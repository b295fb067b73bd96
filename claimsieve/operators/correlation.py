"""Pairwise-complete Pearson correlations: each column pair uses the rows where both are non-null.

Twenty columns would need over a thousand SQL aggregates. A few matrix products per Arrow batch
compute the same moments much faster, and each partition emits only one row per column pair.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Entry [a, b] of each matrix is a statistic of column a over the rows where both a and b are non-null.
Moments = dict[str, np.ndarray]

_MOMENTS_SCHEMA = (
    "pair long, rows double, products double, mean_a double, mean_b double, "
    "squares_a double, squares_b double, low_a double, low_b double, high_a double, high_b double"
)


def _batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    # Centre on the median to avoid catastrophic cancellation in the sums of squares.
    medians = np.array(
        [
            [np.median(x[valid]) if valid.any() else 0.0]
            for x, valid in zip(values, not_null)
        ]
    )
    centred = np.where(not_null, values - medians, 0.0)
    mask = not_null.astype(float)
    counts, sums = mask @ mask.T, centred @ mask.T
    means = sums / np.maximum(counts, 1)
    subsets = [values if valid.all() else values[:, valid] for valid in not_null]
    return {
        "rows": counts,
        "products": centred @ centred.T - sums * means.T,
        "mean": means + medians,
        "squares": np.square(centred) @ mask.T - sums * means,
        "low": np.column_stack(
            [np.fmin.reduce(subset, axis=1, initial=np.inf) for subset in subsets]
        ),
        "high": np.column_stack(
            [np.fmax.reduce(subset, axis=1, initial=-np.inf) for subset in subsets]
        ),
    }


def _merge(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    counts = left["rows"] + right["rows"]
    right_fraction = right["rows"] / np.maximum(counts, 1)
    delta = right["mean"] - left["mean"]
    weighted_delta = left["rows"] * right_fraction * delta
    return {
        "rows": counts,
        "products": left["products"] + right["products"] + weighted_delta * delta.T,
        "mean": left["mean"] + right_fraction * delta,
        "squares": left["squares"] + right["squares"] + weighted_delta * delta,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = (_batch_moments(batch) for batch in batches)
    first = next(partial_moments, None)
    if first is None:
        return
    merged = reduce(_merge, partial_moments, first)
    columns = {
        "pair": np.arange(merged["rows"].size),
        "rows": merged["rows"],
        "products": merged["products"],
    }
    for name in ("mean", "squares", "low", "high"):
        columns |= {f"{name}_a": merged[name], f"{name}_b": merged[name].T}
    yield pa.record_batch({name: matrix.ravel() for name, matrix in columns.items()})


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, pair_count, correlation)`` for every ordered pair of numeric columns.

    The correlation is null where either column is constant over the pair's rows.
    """
    partial_moments_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
    all_pairs_df = df.sparkSession.range(len(columns) ** 2, numPartitions=1).toDF(
        "pair"
    )
    deltas_df = partial_moments_df.unionByName(
        all_pairs_df, allowMissingColumns=True
    ).selectExpr(
        "*",
        *(
            f"mean_{side} - try_divide(sum(rows * mean_{side}) OVER (PARTITION BY pair), "
            f"sum(rows) OVER (PARTITION BY pair)) AS gap_{side}"
            for side in "ab"
        ),
    )
    pair_stats_df = deltas_df.groupBy("pair").agg(
        expr("bigint(coalesce(sum(rows), 0)) AS pair_count"),
        expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        expr(
            "try_divide(sum(products + rows * (gap_a * gap_b)), "
            "sqrt(sum(squares_a + rows * gap_a * gap_a)) * sqrt(sum(squares_b + rows * gap_b * gap_b))"
            ") AS coefficient"
        ),
    )
    names_sql = ", ".join(f"'{name}'" for name in columns)
    return pair_stats_df.selectExpr(
        f"array({names_sql})[pair DIV {len(columns)}] AS column_a",
        f"array({names_sql})[pair % {len(columns)}] AS column_b",
        "pair_count",
        "CASE WHEN both_vary THEN IF(column_a = column_b OR abs(coefficient) > 1, "
        "sign(coefficient), coefficient) END AS correlation",
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
