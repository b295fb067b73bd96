"""Train multiple tree models together, sharing a few Spark jobs per tree level.

Each training set is cached once, at one byte per feature value, regardless of the number of models and trees.
Tasks build histograms by node and bin, and Spark aggregates them. Row samples are determined by the seed and
the layout of ``training_rows``, so they are recomputed on demand rather than stored.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from itertools import batched, groupby
from math import ceil, sqrt
from operator import add, attrgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from claimsieve.models.shared_passes import (
    Fit,
    as_matrix,
    feature_array,
    flagged,
    unpack_batches,
)
from claimsieve.models.specs import Boosting, Forest, ModelSpec, Tree
from claimsieve.models.tree_blocks import (
    BINS,
    Block,
    Ensemble,
    Splits,
    find_best_splits,
    bin_features,
    bootstrap_count_table,
    class_histograms,
    build_split_bitmaps,
    sample_features,
    joint_groups,
    residual_tallies,
    with_margins,
)
from claimsieve.parallel import run_concurrently

# Each level allocates space for every possible node, which is wasteful for deeper trees.
MAX_DEPTH = 10
# As in MLlib, bin edges are computed from a sample of about this size. All rows are then binned and counted.
EDGE_SAMPLE_ROWS = 10_000
# Maximum number of training sets binned per pass over a DataFrame, which bounds memory per task.
SETS_PER_PASS = 6
BLOCK_ROWS = 65_536
PARTITION_ROWS = 4_000_000
# Histograms from up to this many partitions are merged on the driver, which avoids a shuffle per level.
FEW_PARTITIONS = 32
# Models are trained in batches of at most this many last-level nodes, which bounds histogram size per task.
FOREST_NODES = 65_536
BOOSTED_NODES = 1_024
# Margins are recomputed from the blocks after this many trees to keep the RDD lineage short.
LINEAGE_TREES = 20
# Each boosting level leaves cores idle while its last task finishes and its splits are selected. Training sets are
# therefore assigned round-robin to independent concurrent groups (lanes), with more tasks in total than cores.
LANES = 3
TASKS_PER_CORE = 1.5
# Blocks are already byte arrays. Serializing them again would cost a copy at every level.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def _tree_count(spec: ModelSpec) -> int:
    return getattr(spec, "tree_count", 1)


def can_grow(spec: ModelSpec) -> bool:
    """Return whether ``spec`` describes a valid tree model no deeper than ``MAX_DEPTH``."""
    if type(spec) not in (Tree, Forest, Boosting):
        return False
    rates = [
        getattr(spec, name, 1)
        for name in ("row_share", "feature_share", "learning_rate")
    ]
    return (
        1 <= spec.max_depth <= MAX_DEPTH
        and min(spec.min_leaf_rows, _tree_count(spec), spec.fraud_weight) > 0
        and all(0 < rate <= 1 for rate in rates)
        and getattr(spec, "criterion", "gini") in ("gini", "entropy")
    )


def _compute_bin_edges(fit: Fit, seed: int) -> list[np.ndarray]:
    """Return each feature's bin edges: midpoints of its distinct sampled values, or quantiles if there are too many."""
    sample_df = fit.rows.filter(fit.condition).sample(
        min(1.0, EDGE_SAMPLE_ROWS / sum(fit.sizes.values())), seed
    )
    edges = []
    for column in as_matrix(
        sample_df.select(feature_array(sample_df))
        .toArrow()["features"]
        .combine_chunks()
    ).T:
        values, counts = np.unique(column, return_counts=True)
        thresholds = (values[:-1] + values[1:]) / 2
        if len(values) > BINS:
            quantile_ranks = np.arange(1, BINS)[:, None] * len(column) / BINS
            thresholds = thresholds[
                np.unique(abs(counts.cumsum()[:-1] - quantile_ranks).argmin(axis=1))
            ]
        edges.append(thresholds)
    return edges


def _pack_training_sets(
    training_sets: Mapping[int, Fit], edges: Sequence[list], slots: Sequence[float]
) -> DataFrame:
    """Bin training sets that share a DataFrame and pack them into one row per block.

    ``slots`` holds the (possibly fractional) number of output partitions each set is evenly distributed over.
    """
    source_df = next(iter(training_sets.values())).rows
    set_ids = list(training_sets)
    flagged_df, _ = flagged(
        source_df, [f"({fit.condition}) IS TRUE" for fit in training_sets.values()]
    )
    num_partitions = source_df.rdd.getNumPartitions()
    column_names = ["slot", "training_set", "number", "size", "cells"]

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_by_set = {}
        partition_id = TaskContext.get().partitionId()
        for matrix, labels, masks in unpack_batches(batches):
            for set_id, mask in zip(set_ids, masks, strict=True):
                if mask.any():
                    binned = np.vstack(
                        [
                            bin_features(matrix[mask], edges[set_id]),
                            labels[mask].astype(np.uint8),
                        ]
                    )
                    batches_by_set.setdefault(set_id, []).append(binned)
        for set_id, binned_batches in batches_by_set.items():
            data = np.hstack(binned_batches)
            blocks = np.array_split(data, ceil(data.shape[1] / BLOCK_ROWS), axis=1)
            for i, block in enumerate(blocks):
                slot = int(
                    sum(slots[:set_id])
                    + slots[set_id]
                    * (partition_id + (i + 0.5) / len(blocks))
                    / num_partitions
                )
                values = (
                    slot,
                    set_id,
                    partition_id + i * num_partitions,
                    block.shape[1],
                    block.tobytes(),
                )
                yield pa.record_batch([[value] for value in values], column_names)

    return flagged_df.mapInArrow(
        pack_partition,
        "slot long, training_set long, number long, size long, cells binary",
    )


def _build_blocks(
    training_sets: Sequence[Fit], edges: Sequence[list], tasks: int
) -> RDD:
    """Return a persisted RDD of blocks as plain tuples, in balanced partitions that each span few training sets."""
    sc = training_sets[0].rows.sparkSession.sparkContext
    sizes = [sum(fit.sizes.values()) for fit in training_sets]
    num_partitions = min(
        ceil(sum(sizes) / BLOCK_ROWS), tasks * ceil(sum(sizes) / PARTITION_ROWS / tasks)
    )
    slots = [num_partitions * size / sum(sizes) for size in sizes]
    sets_by_source = groupby(enumerate(training_sets), lambda entry: id(entry[1].rows))
    packed_rdds = [
        _pack_training_sets(dict(batch), edges, slots).rdd
        for _, group in sets_by_source
        for batch in batched(group, SETS_PER_PASS)
    ]

    def unpack_partition(pairs: Iterable[tuple]) -> Iterator[tuple]:
        for _, set_id, block_id, num_rows, cells in sorted(row for _, row in pairs):
            data = np.frombuffer(cells, np.uint8).reshape(-1, num_rows)
            yield set_id, block_id, data[:-1], data[-1]

    partitioned_rdd = (
        sc.union(packed_rdds)
        .map(lambda row: (row.slot, tuple(row)))
        .partitionBy(num_partitions, int)
    )
    return partitioned_rdd.mapPartitions(unpack_partition).persist(BLOCK_STORAGE)


def _batch_nodes(nodes: Mapping[tuple, int], max_nodes: int) -> Iterator[list[tuple]]:
    batch, node_count = [], 0
    for key in sorted(nodes):
        if batch and node_count + nodes[key] > max_nodes:
            yield batch
            batch, node_count = [], 0
        batch.append(key)
        node_count += nodes[key]
    if batch:
        yield batch


def _sum_feature_gains(tree: Sequence[Splits], features: int) -> np.ndarray:
    return sum(np.bincount(splits.level[0], splits.gains, features) for splits in tree)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _levels(tree: Sequence[Splits]) -> list[np.ndarray]:
    return [splits.level for splits in tree]


def _fit_forest_level(
    blocks: RDD,
    fits: Mapping[tuple, Fit],
    trees: dict,
    depth: int,
    num_features: int,
    seed: int,
) -> list:
    """Find the best splits for the next level of ``trees``, which are keyed by (training set, model, tree)."""
    sampling_params, split_params = {}, {}
    for key in {key[:2] for key in trees}:
        spec = fits[key].spec
        subset_size = (
            ceil(sqrt(num_features)) if _tree_count(spec) > 1 else num_features
        )
        sampling_params[key] = subset_size, getattr(spec, "row_share", None)
        split_params[key] = (
            spec.class_weights(fits[key].sizes),
            spec.min_leaf_rows,
            spec.criterion == "entropy",
        )

    def get_candidate_features(key: tuple) -> np.ndarray:
        return sample_features(
            seed, key[2], depth, num_features, sampling_params[key[:2]][0]
        )

    def compute_histograms(partition: Iterable[tuple]) -> Iterator[tuple]:
        bootstrap_counts = {
            rate: bootstrap_count_table(rate) if rate else np.ones(2**16, np.uint8)
            for _, rate in sampling_params.values()
        }
        for set_id, set_blocks in groupby(
            (Block(*block) for block in partition), attrgetter("training_set")
        ):
            features_by_tree = {
                key: get_candidate_features(key) for key in trees if key[0] == set_id
            }
            histograms = dict.fromkeys(features_by_tree, 0)
            for block in set_blocks if features_by_tree else ():
                bitmaps = build_split_bitmaps(block.bins)
                for key, features in features_by_tree.items():
                    rate = sampling_params[key[:2]][1]
                    histograms[key] += class_histograms(
                        block,
                        bitmaps,
                        trees[key],
                        features,
                        bootstrap_counts[rate],
                        seed,
                        key[2],
                    )
            for key in features_by_tree:
                yield key, histograms.pop(key)

    def select_splits(key: tuple, counts: np.ndarray) -> tuple:
        fraud_counts = counts * np.array([0.0, 1.0])[:, None, None]
        return key, tuple(
            find_best_splits(
                counts.astype(float),
                fraud_counts,
                get_candidate_features(key),
                *split_params[key[:2]],
            )
        )

    histograms_rdd = blocks.mapPartitions(compute_histograms).reduceByKey(
        partial(np.add, dtype=np.int64), blocks.getNumPartitions()
    )
    return histograms_rdd.map(lambda pair: select_splits(*pair)).collect()


def _grow_forests(
    blocks: RDD, fits: Mapping[tuple, Fit], edges: Sequence[list], seed: int
) -> dict[tuple, Ensemble]:
    """Train forests level by level.

    If forests differ only in depth, only the deepest is trained and the others are derived by truncating it.
    """
    num_features = len(edges[0])
    group_keys = {
        key: (key[0], replace(fit.spec, max_depth=0)) for key, fit in fits.items()
    }
    deepest = {
        group_keys[key]: key
        for key in sorted(fits, key=lambda key: fits[key].spec.max_depth)
    }
    trees = {
        (*key, tree_idx): []
        for key in deepest.values()
        for tree_idx in range(_tree_count(fits[key].spec))
    }
    for depth in range(max((fit.spec.max_depth for fit in fits.values()), default=0)):
        # Each task holds only a few training sets, so reverse the keys to make each batch span all sets.
        node_counts = {
            key[::-1]: 2**depth for key in trees if depth < fits[key[:2]].spec.max_depth
        }
        for batch in _batch_nodes(
            node_counts, FOREST_NODES * min(len(edges), blocks.getNumPartitions())
        ):
            levels = {key[::-1]: _levels(trees[key[::-1]]) for key in batch}
            for key, splits in _fit_forest_level(
                blocks, fits, levels, depth, num_features, seed
            ):
                trees[key].append(Splits(*splits))
    forests = {}
    for key, fit in fits.items():
        model_trees = [
            trees[*deepest[group_keys[key]], tree_idx][: fit.spec.max_depth]
            for tree_idx in range(_tree_count(fit.spec))
        ]
        importances = _normalise(
            sum(
                _normalise(_sum_feature_gains(tree, num_features))
                for tree in model_trees
            )
        )
        fitted_trees = [
            (_levels(tree), tree[-1].means / len(model_trees)) for tree in model_trees
        ]
        forests[key] = Ensemble(
            edges[key[0]], fitted_trees, False, importances.tolist()
        )
    return forests


def _fit_next_trees(
    margins_rdd: RDD, fits: Mapping[tuple, Fit], sizes: list, seed: int, number: int
) -> dict[tuple, list]:
    """Fit the next tree of each model to its residuals.

    Histograms are computed only for the smaller sibling; the other is derived by subtraction from the parent.
    """
    num_features = len(sizes[0])
    trees = {key: [] for key in fits}
    parent_hists = {}
    node_masks = dict.fromkeys(fits, np.array([True]))
    for depth in range(max(fit.spec.max_depth for fit in fits.values())):
        active_trees = {
            key: (_levels(trees[key]), fit.spec.row_share, node_masks[key])
            for key, fit in fits.items()
            if depth < fit.spec.max_depth
        }
        groups = [joint_groups(bin_counts, max(2, 2**depth)) for bin_counts in sizes]
        histograms_rdd = margins_rdd.mapPartitions(
            partial(
                residual_tallies,
                growing=active_trees,
                groups=groups,
                seed=seed,
                tree=number,
            )
        )
        if margins_rdd.getNumPartitions() > FEW_PARTITIONS:
            histograms_rdd = histograms_rdd.reduceByKey(add, len(active_trees))
        for key, hist in histograms_rdd.reduceByKeyLocally(add).items():
            if depth:
                sibling_hist = parent_hists[key] - hist
                hist = np.where(
                    node_masks[key][:, None, None, None],
                    hist.repeat(2, axis=1),
                    sibling_hist.repeat(2, axis=1),
                )
            parent_hists[key], spec = hist, fits[key].spec
            features = sample_features(
                seed,
                number,
                depth,
                num_features,
                ceil(spec.feature_share * num_features),
            )
            counts, sums = hist[
                :, np.arange(2**depth)[:, None], :, features
            ].transpose(2, 0, 3, 1, 4)
            splits = find_best_splits(
                counts,
                sums,
                features,
                spec.class_weights(fits[key].sizes),
                spec.min_leaf_rows,
            )
            trees[key].append(splits)
            node_masks[key] = (
                splits.sizes.reshape(-1, 2).argmin(axis=1)[:, None] == [0, 1]
            ).ravel()
    return trees


def _boost(
    blocks: RDD, fits: Mapping[tuple, Fit], edges: Sequence[list], seed: int
) -> dict[tuple, Ensemble]:
    """Train a gradient-boosted ensemble for each fit.

    As in MLlib, the first tree fits labels of -1 and 1; subsequent trees fit the negative gradient of the log loss.
    """
    bin_counts = [
        [len(thresholds) + 1 for thresholds in set_edges] for set_edges in edges
    ]
    num_features = len(edges[0])
    trees = {key: [] for key in fits}
    gains = {key: np.zeros(num_features) for key in fits}
    cached_rdds = []
    try:
        for tree_idx in range(max(fit.spec.tree_count for fit in fits.values())):
            active_fits = {
                key: fit for key, fit in fits.items() if tree_idx < fit.spec.tree_count
            }
            if tree_idx % LINEAGE_TREES:
                source_rdd, trees_to_add = cached_rdds[-1], {
                    key: trees[key][-1:] for key in active_fits
                }
            else:
                source_rdd, trees_to_add = blocks.map(lambda block: (block, {})), {
                    key: trees[key][:] for key in active_fits
                }
            cached_rdds.append(
                source_rdd.map(partial(with_margins, trees=trees_to_add)).persist(
                    BLOCK_STORAGE
                )
            )
            for key, tree in _fit_next_trees(
                cached_rdds[-1], active_fits, bin_counts, seed, tree_idx
            ).items():
                trees[key].append(
                    (
                        _levels(tree),
                        tree[-1].means
                        * (fits[key].spec.learning_rate if tree_idx else 1),
                    )
                )
                gains[key] += _sum_feature_gains(tree, num_features)
            if tree_idx:
                cached_rdds.pop(0).unpersist()
    finally:
        for margins_rdd in cached_rdds:
            margins_rdd.unpersist()
    return {
        key: Ensemble(edges[key[0]], trees[key], True, _normalise(gains[key]).tolist())
        for key in fits
    }


def _training_set_key(fit: Fit) -> tuple[int, str]:
    return id(fit.rows), fit.condition


def _fit_ensemble_group(
    blocks: RDD, fits: Mapping[tuple, Fit], edges: Sequence[list], seed: int
) -> dict[tuple, Ensemble]:
    boosted_node_counts = {
        key: 2 ** (fit.spec.max_depth - 1)
        for key, fit in fits.items()
        if isinstance(fit.spec, Boosting)
    }
    forest_fits = {
        key: fit for key, fit in fits.items() if key not in boosted_node_counts
    }
    boosted_batches = [
        {key: fits[key] for key in batch}
        for batch in _batch_nodes(boosted_node_counts, BOOSTED_NODES)
    ]
    # Boosting is a long sequence of short jobs, so run it concurrently to use the cores each forest level leaves idle.
    models, boosted_results = run_concurrently(
        next(iter(fits.values())).rows.sparkSession,
        [
            lambda: _grow_forests(blocks, forest_fits, edges, seed),
            lambda: [_boost(blocks, batch, edges, seed) for batch in boosted_batches],
        ],
    )
    for batch_models in boosted_results:
        models |= batch_models
    return models


def grow_together(fits: Sequence[Fit], seed: int) -> list[Ensemble]:
    """Train one ensemble per fit. All fits must share the same features and have specs that satisfy ``can_grow``."""
    seed %= 2**63
    spark = fits[0].rows.sparkSession
    training_sets = {_training_set_key(fit): fit for fit in fits}
    edges = run_concurrently(
        spark,
        [partial(_compute_bin_edges, fit, seed) for fit in training_sets.values()],
    )
    num_groups = (
        min(LANES, len(training_sets))
        if any(isinstance(fit.spec, Boosting) for fit in fits)
        else 1
    )
    tasks_per_group = ceil(
        spark.sparkContext.defaultParallelism * min(1, TASKS_PER_CORE / num_groups)
    )
    with ExitStack() as stack:
        group_jobs = []
        for group_idx in range(num_groups):
            set_keys, group_edges = (
                list(training_sets)[group_idx::num_groups],
                edges[group_idx::num_groups],
            )
            blocks = _build_blocks(
                [training_sets[key] for key in set_keys], group_edges, tasks_per_group
            )
            stack.callback(blocks.unpersist)
            # Data locality schedules later tasks where the blocks are cached. Materialize the cache before
            # the groups compete for cores so the blocks are spread across executors.
            blocks.count()
            group_fits = {
                (set_keys.index(_training_set_key(fit)), i): fit
                for i, fit in enumerate(fits)
                if _training_set_key(fit) in set_keys
            }
            group_jobs.append(
                partial(_fit_ensemble_group, blocks, group_fits, group_edges, seed)
            )
        models = {
            i: model
            for result in run_concurrently(spark, group_jobs)
            for (_, i), model in result.items()
        }
    return [models[i] for i in range(len(fits))]
