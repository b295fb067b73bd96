"""Train one gradient-boosted model on a large dataset, reproducing MLlib's trees for the same rows and seed.

MLlib keeps several objects per row and iterates over them at every level of every tree. Here each partition
of ``training_rows`` is packed into one columnar block, using one byte per feature and one sampling bit per tree
for each row, and histograms are computed over whole columns.

Unlike ``shared_trees``, this module matches MLlib's sampling for bin edges, rows and features. It also preserves
MLlib's order of floating-point operations, because rounding breaks ties between equally good splits, and a single
different split changes all subsequent trees.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil, fsum, ulp

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr, rand

from claimsieve.columns import LABEL
from claimsieve.models.shared_passes import Fit, as_matrix, feature_array
from claimsieve.models.shared_trees import BLOCK_STORAGE, EDGE_SAMPLE_ROWS, can_grow
from claimsieve.models.specs import Boosting, ModelSpec
from claimsieve.models.tree_blocks import (
    BINS,
    Ensemble,
    bin_count,
    bin_features,
    build_split_bitmaps,
    sum_leaf_values,
    moment_histograms,
)

# Margins are recomputed for each tree rather than stored, which would be too costly for larger ensembles.
MAX_TREES = 500
# Approximate maximum number of rows across the blocks of one Spark task.
TASK_ROWS = 2_000_000
JAVA_EXP = "double(java_method('java.lang.Math', 'exp', x))"


def can_boost(spec: ModelSpec) -> bool:
    return (
        isinstance(spec, Boosting) and can_grow(spec) and spec.tree_count <= MAX_TREES
    )


def _get_rng_class(spark: SparkSession):
    """Return the JVM random number generator class used by both ``rand`` and MLlib's sampling."""
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom


def _compute_feature_edges(
    column: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return one feature's bin edges: midpoints of its distinct values, or weighted quantiles if there are too many.

    Any part of the sample's ``expected_weight`` not covered by nonzero values is assigned to zero.
    """
    values, value_indices = np.unique(column[column != 0], return_inverse=True)
    value_weights = np.bincount(value_indices, weights[column != 0])
    zero_weight = expected_weight - fsum(value_weights)
    if zero_weight > 100 * ulp(1) * len(value_indices):
        zero_idx = values.searchsorted(0)
        values = np.insert(values, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    edges = []
    cum_weights = value_weights.cumsum()
    target = expected_weight / BINS
    for midpoint, weight_before, weight_after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(weight_before - target) < abs(weight_after - target):
            edges.append(midpoint)
            target += expected_weight / BINS
    return np.array(edges)


def _compute_bin_edges(fit: Fit, seed: int) -> list[np.ndarray]:
    spark, sample_df = fit.rows.sparkSession, fit.rows.select(
        feature_array(fit.rows), LABEL
    )
    fraction = min(1.0, EDGE_SAMPLE_ROWS / sum(fit.sizes.values()))
    weights = fit.spec.class_weights(fit.sizes)
    if fraction < 1:
        # Sample the Java RDD to match MLlib; DataFrame and Python RDD sampling would select different rows.
        sample_rdd = sample_df._jdf.javaRDD().sample(
            False, fraction, _get_rng_class(spark)(seed).nextInt()
        )
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    features, labels = (
        column.combine_chunks() for column in sample_df.toArrow().columns
    )
    row_weights = np.where(labels.to_numpy() == 1, weights[1], weights[0])
    expected_weight = fraction * (weights[0] * fit.sizes[0] + weights[1] * fit.sizes[1])
    return [
        _compute_feature_edges(column, row_weights, expected_weight)
        for column in as_matrix(features).T
    ]


def _sample_node_features(
    fit: Fit, num_features: int, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate features for each successive tree node, using reservoir sampling."""
    spark = fit.rows.sparkSession
    subset_size = ceil(fit.spec.feature_share * num_features)
    seed_rng = spark._jvm.java.util.Random(seed)
    rng_class = _get_rng_class(spark)
    while True:
        reservoir = list(range(subset_size))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(subset_size, num_features):
            replace_idx = int(rng.nextDouble() * (feature + 1))
            if replace_idx < subset_size:
                reservoir[replace_idx] = feature
        yield reservoir


def _build_blocks(fit: Fit, edges: Sequence[np.ndarray], seed: int) -> DataFrame:
    """Pack each partition into one row of bins and labels (``cells``) and per-tree sampling masks (``draws``)."""
    input_partitions = fit.rows.rdd.getNumPartitions()
    parallelism = fit.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        input_partitions,
        parallelism * ceil(sum(fit.sizes.values()) / TASK_ROWS / parallelism),
    )
    sample_flags = array(
        *(
            rand(seed + tree_idx + 1) < fit.spec.row_share
            for tree_idx in range(fit.spec.tree_count)
        )
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_batches, packed_masks = [], []
        for batch in filter(len, batches):
            labels = batch[LABEL].to_numpy().astype(np.uint8)
            binned_batches.append(
                np.vstack([bin_features(as_matrix(batch["features"]), edges), labels])
            )
            masks = batch["draws"].flatten().to_numpy(zero_copy_only=False)
            packed_masks.append(
                np.packbits(masks.reshape(len(labels), -1), axis=1, bitorder="little").T
            )
        if binned_batches:
            values = (
                TaskContext.get().partitionId(),
                np.hstack(binned_batches).tobytes(),
                np.hstack(packed_masks).tobytes(),
            )
            yield pa.record_batch(
                [[value] for value in values], ["number", "cells", "draws"]
            )

    train_df = fit.rows.select(
        feature_array(fit.rows), LABEL, sample_flags.alias("draws")
    )
    blocks_df = train_df.mapInArrow(
        pack_partition, "number long, cells binary, draws binary"
    )
    return blocks_df.repartitionById(
        num_partitions, expr(f"int(number % {num_partitions})")
    )


def _exp_sql(spark: SparkSession) -> str:
    """Return a SQL expression for the exponential of ``x`` that matches MLlib's result.

    Spark SQL's ``exp`` is faster, but rounds differently on some processors.
    """
    probe_df = spark.range(-5000, 5000, numPartitions=1).selectExpr("id / 997 AS x")
    return "exp(x)" if probe_df.filter(f"exp(x) != {JAVA_EXP}").isEmpty() else JAVA_EXP


def _compute_residuals(
    blocks_df: DataFrame, edges: Sequence[np.ndarray], trees: tuple, exp_sql: str
) -> RDD:
    """Return (block ID, bins, labels, residuals) per block for the rows sampled for the next tree.

    The first tree fits labels of -1 and 1; subsequent trees fit the negative gradient of the log loss.
    """
    num_columns = len(edges) + 1
    most_bins = bin_count(edges)
    byte_idx, bit_idx = divmod(len(trees), 8)

    def sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, cells, masks in (
            block for batch in batches for block in zip(*batch.columns, strict=True)
        ):
            data = np.frombuffer(cells.as_buffer(), np.uint8).reshape(num_columns, -1)
            mask = (
                np.frombuffer(masks.as_buffer(), np.uint8).reshape(-1, data.shape[1])[
                    byte_idx
                ]
                >> bit_idx
                & 1
            )
            data = data.compress(mask.view(bool), axis=1)
            margins = sum_leaf_values(
                data[:-1], build_split_bitmaps(data[:-1], most_bins), trees
            )
            exponents = pa.array((4.0 * data[-1] - 2) * margins).dictionary_encode()
            unique_exponents = pa.ListArray.from_arrays(
                [0, len(exponents.dictionary)], exponents.dictionary
            )
            columns = [
                [block_id.as_py()],
                [data.tobytes()],
                [exponents.indices.to_numpy().tobytes()],
                unique_exponents,
            ]
            yield pa.record_batch(columns, ["number", "cells", "places", "exponents"])

    def compute_block_residuals(block: Row) -> tuple:
        data = np.frombuffer(block.cells, np.uint8).reshape(num_columns, -1)
        targets = 2.0 * data[-1] - 1
        exp_values = np.fromiter(block.powers, float)[
            np.frombuffer(block.places, np.int32)
        ]
        return (
            block.number,
            data[:-1],
            data[-1],
            4 * targets / (1 + exp_values) if trees else targets,
        )

    sampled_df = blocks_df.mapInArrow(
        sample_blocks,
        "number long, cells binary, places binary, exponents array<double>",
    )
    return sampled_df.selectExpr(
        "number", "cells", "places", f"transform(exponents, x -> {exp_sql}) AS powers"
    ).rdd.map(compute_block_residuals)


def _tallies(
    residuals: RDD, fit: Fit, levels: tuple, nodes: Sequence[int], most_bins: int
) -> dict[int, np.ndarray]:
    """Aggregate ``moment_histograms`` for ``nodes``, summing in block order regardless of task completion order."""
    weights = np.array(fit.spec.class_weights(fit.sizes), float)

    def compute_histograms(block: tuple) -> list[tuple]:
        block_id, bins, labels, targets = block
        histograms = moment_histograms(
            bins, weights.take(labels), targets, levels, most_bins
        )
        return [(node, (block_id, histograms[node])) for node in nodes]

    partials_by_node = residuals.flatMap(compute_histograms).groupByKey(
        min(len(nodes), residuals.getNumPartitions()), int
    )
    return partials_by_node.mapValues(
        lambda partials: sum(hist for _, hist in sorted(partials))
    ).collectAsMap()


def _variance(moments: np.ndarray) -> np.ndarray:
    weight, _, total, sum_squares = moments.T
    return (sum_squares - total * total / weight) / weight


@np.errstate(divide="ignore", invalid="ignore")
def _compute_split_gains(
    whole: np.ndarray, left: np.ndarray, right: np.ndarray, least_rows: int
) -> np.ndarray:
    """Return each split's reduction in residual variance, or zero if a child has fewer than ``least_rows`` rows."""
    weight = left[:, 0] + right[:, 0]
    gains = (
        _variance(whole)
        - left[:, 0] / weight * _variance(left)
        - right[:, 0] / weight * _variance(right)
    )
    return np.where(np.minimum(left[:, 1], right[:, 1]) < least_rows, 0, gains)


def _fit_next_tree(
    residuals: RDD, fit: Fit, edges: Sequence[np.ndarray], seed: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Fit one tree and return its levels, mean residual per leaf and total gain per feature."""
    most_bins = bin_count(edges)
    feature_subsets = _sample_node_features(fit, len(edges), seed)
    levels, active_nodes, moments, feature_gains = (
        [],
        [0],
        np.zeros((1, 4)),
        np.zeros(len(edges)),
    )
    while active_nodes and len(levels) < fit.spec.max_depth:
        histograms = _tallies(residuals, fit, tuple(levels), active_nodes, most_bins)
        next_nodes = []
        level, moments = np.array([[0], [most_bins]], np.int32).repeat(
            len(moments), axis=1
        ), moments.repeat(2, axis=0)
        for node in active_nodes:
            # If no sampled feature has bin edges, fall back to a single split that sends all rows left.
            candidates = [
                (feature, split_bin)
                for feature in next(feature_subsets)
                for split_bin in range(len(edges[feature]))
            ]
            features, split_bins = np.array(candidates or [(0, most_bins - 1)]).T
            cum_moments = histograms[node].cumsum(axis=1)
            left = cum_moments[features, split_bins]
            right = cum_moments[features, -1] - left
            if not levels:
                moments[:] = left[0] + right[0]
            gains = _compute_split_gains(
                moments[2 * node], left, right, fit.spec.min_leaf_rows
            )
            best, children = gains.argmax(), [2 * node, 2 * node + 1]
            if gains[best] > 0:
                feature_gains[features[best]] += gains[best] * moments[2 * node, 0]
                level[:, node], moments[children] = (
                    features[best],
                    split_bins[best],
                ), (left[best], right[best])
                next_nodes += [
                    child
                    for child in children
                    if abs(_variance(moments[child])) >= ulp(1)
                ]
        levels.append(level)
        # Nodes sample their features in LIFO order, as in MLlib.
        active_nodes = next_nodes[::-1]
    return levels, moments[:, 2] / np.maximum(moments[:, 0], 1e-300), feature_gains


def fit_boosted_trees(fit: Fit, seed: int) -> Ensemble:
    """Train a gradient-boosted ensemble on all of ``fit.rows``. The spec must satisfy ``can_boost``."""
    edges = _compute_bin_edges(fit, seed)
    exp_sql = _exp_sql(fit.rows.sparkSession)
    blocks_df = _build_blocks(fit, edges, seed).cache()
    trees = []
    total_gains = np.zeros(len(edges))
    try:
        for tree_idx in range(fit.spec.tree_count):
            residuals = _compute_residuals(
                blocks_df, edges, tuple(trees), exp_sql
            ).persist(BLOCK_STORAGE)
            try:
                levels, leaf_means, feature_gains = _fit_next_tree(
                    residuals, fit, edges, seed + tree_idx
                )
            finally:
                residuals.unpersist()
            trees.append(
                (levels, leaf_means * (fit.spec.learning_rate if tree_idx else 1))
            )
            total_gains += feature_gains
    finally:
        blocks_df.unpersist()
    return Ensemble(
        edges, trees, True, (total_gains / (total_gains.sum() or 1)).tolist()
    )
