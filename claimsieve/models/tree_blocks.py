"""Per-task NumPy routines for tree training and inference on blocks of binned rows.

A tree is a list of levels. The children of node n are nodes 2n and 2n + 1 of the next level; an
unsplit node routes all its rows to the left child. Histograms are indexed by node, class and bin.
"""

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from math import ceil, exp, factorial, prod
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

BINS = 32
# For up to this many nodes, comparing whole byte columns is faster than per-row lookups.
FEW_NODES = 16
# With bitmaps (one bit per row), whole-column operations stay faster for this many levels.
BITWISE_LEVELS = 7
# Minimum number of trees that justifies the cost of building the bitmaps.
MANY_TREES = 20
# Maximum number of cells in a joint histogram of several features, across all nodes and classes.
JOINT_CELLS = 2**14
# Residuals are quantised to multiples of this, so their sums are exact and independent of task order.
RESIDUAL_QUANTUM = 2.0**-20
# An int64 packs a residual sum in its low SUM_BITS bits and a count in its high bits, for up to TABLE_ROWS rows.
SUM_BITS = 43
TABLE_ROWS = 2**20 - 1
# Rows per chunk, sized so that per-row statistics stay in the CPU cache while looping over features.
STEP_ROWS = 16_384
# A worker's imported modules hold more GC-tracked objects than this; a single task creates far fewer.
MODULE_OBJECTS = 20_000


class Block(NamedTuple):
    """A block of rows from one training set. ``bins`` has shape (features, rows); ``number`` seeds row sampling."""

    training_set: int
    number: int
    bins: np.ndarray
    labels: np.ndarray


def bin_features(matrix: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin each value by counting its feature's edges below it. With few edges, this is faster than binary search."""
    bins = np.empty(matrix.T.shape, np.uint8)
    for feature_bins, feature_edges, column in zip(bins, edges, matrix.T, strict=True):
        (column.copy() > feature_edges[:, None]).view(np.uint8).sum(
            axis=0, dtype=np.uint8, out=feature_bins
        )
    return bins


def bin_count(edges: Sequence[np.ndarray]) -> int:
    """Return the number of bins to allocate. MLlib's binning may produce a few more than ``BINS``."""
    return max(BINS, *(len(feature_edges) + 1 for feature_edges in edges))


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # The indices are known to be in bounds, and this is NumPy's fastest way to gather the values.
    return values.take(indices, mode="wrap")


def _lookup_bins(
    bins: np.ndarray, features: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the bin of each of the ``rows`` for its node's feature."""
    flat_indices = _take(features.astype(np.intp) * bins.shape[1], nodes)
    flat_indices += rows
    return _take(bins, flat_indices)


def _descend_singly(
    bins: np.ndarray, levels: Sequence[np.ndarray], nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    nodes = nodes.astype(np.intp)
    for features, thresholds in levels:
        goes_right = _lookup_bins(bins, features, nodes, rows) > _take(
            thresholds.astype(np.uint8), nodes
        )
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    return nodes


def descend(
    bins: np.ndarray, levels: Sequence[np.ndarray], most_bins: int = BINS
) -> np.ndarray:
    """Return each row's node after traversing ``levels``, which hold split features and thresholds (last left bin)."""
    num_rows = bins.shape[1]
    nodes = np.zeros(num_rows, np.uint8)
    for depth, (features, thresholds) in enumerate(levels):
        if len(thresholds) > FEW_NODES:
            return _descend_singly(bins, levels[depth:], nodes, np.arange(num_rows))
        goes_right = np.zeros(num_rows, bool)
        for node in np.flatnonzero(thresholds < most_bins).tolist():
            goes_right |= (nodes == node) & (
                bins[features[node]] > int(thresholds[node])
            )
        nodes = nodes + nodes + goes_right.view(np.uint8)
    return nodes


def build_split_bitmaps(bins: np.ndarray, most_bins: int = BINS) -> np.ndarray:
    """Build a bitmap of the rows that go right for each feature and threshold. Worth the cost for many trees."""
    bits = np.zeros((len(bins), most_bins + 1, ceil(bins.shape[1] / 8)), np.uint8)
    for feature_bits, feature_bins in zip(bits, bins, strict=True):
        thresholds = np.arange(feature_bins.max(initial=0), dtype=np.uint8)
        feature_bits[: len(thresholds)] = np.packbits(
            feature_bins > thresholds[:, None], axis=1
        )
    return bits


def _descend_bitwise(
    bits: np.ndarray, levels: Sequence[np.ndarray], count: int
) -> np.ndarray:
    nodes = np.zeros(count, np.uint8)
    node_masks = np.full((1, bits.shape[2]), 255, np.uint8)
    for depth, (features, thresholds) in enumerate(levels, start=1):
        right_masks = bits[features, thresholds]
        right_masks &= node_masks
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right_masks), count=count)
        if depth < len(levels):
            node_masks ^= right_masks
            node_masks = np.hstack([node_masks, right_masks]).reshape(
                2 * len(thresholds), bits.shape[2]
            )
    return nodes


def _find_leaves(
    bins: np.ndarray, bits: np.ndarray, levels: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the same nodes as ``descend``, using the bitmaps from ``build_split_bitmaps``."""
    nodes = _descend_bitwise(bits, levels[:BITWISE_LEVELS], bins.shape[1])
    deeper_levels = levels[BITWISE_LEVELS:]
    return (
        _descend_singly(bins, deeper_levels, nodes, np.arange(len(nodes)))
        if deeper_levels
        else nodes
    )


def sum_leaf_values(
    bins: np.ndarray, bits: np.ndarray, trees: Iterable[tuple]
) -> np.ndarray:
    sums = np.zeros(bins.shape[1])
    for levels, leaf_values in trees:
        sums += _take(leaf_values, _find_leaves(bins, bits, levels))
    return sums


class Ensemble(NamedTuple):
    """Fitted trees as (levels, leaf values). Leaf values sum to a probability, or to half a logit if ``boosted``."""

    edges: list
    trees: list
    boosted: bool
    importances: list

    def probabilities(
        self, matrix: np.ndarray, cache: dict | None = None
    ) -> np.ndarray:
        """Predict probabilities. Models from one training set can share a ``cache`` to bin a matrix only once."""
        cache = {} if cache is None else cache
        if cache.get("edges") is not self.edges:
            bins = bin_features(matrix, self.edges)
            cache.update(
                edges=self.edges,
                bins=bins,
                bits=build_split_bitmaps(bins, bin_count(self.edges)),
            )
        sums = sum_leaf_values(cache["bins"], cache["bits"], self.trees)
        return (1 + np.tanh(sums)) / 2 if self.boosted else sums.clip(0, 1)


def sample_features(
    seed: int, tree: int, depth: int, features: int, count: int
) -> np.ndarray:
    """Sample ``count`` candidate split features for each node at this depth."""
    random_values = np.random.default_rng([seed, 0, tree, depth]).random(
        (2**depth, features)
    )
    return np.sort(random_values.argsort(axis=1)[:, :count], axis=1)


def _random_row_draws(seed: int, tree: int, block: Block) -> np.ndarray:
    num_rows = len(block.labels)
    return (
        np.random.PCG64([seed, 1, tree, block.number])
        .random_raw(num_rows // 4 + 1)
        .view(np.uint16)[:num_rows]
    )


def bootstrap_count_table(fraction: float) -> np.ndarray:
    """Map each 16-bit random draw to a Poisson count, for sampling ``fraction`` of the rows with replacement."""
    cdf = np.cumsum([exp(-fraction) * fraction**k / factorial(k) for k in range(16)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def joint_groups(sizes: Sequence[int], num_slots: int) -> list[dict[int, int]]:
    """Pack features into {feature: bin count} groups that each fit a joint histogram with a slot per node and class."""
    groups = []
    for size, feature in sorted(
        ((size, feature) for feature, size in enumerate(sizes)), reverse=True
    ):
        group = next(
            (
                group
                for group in groups
                if num_slots * prod(group.values()) * size <= JOINT_CELLS
            ),
            None,
        )
        if group is None:
            groups.append(group := {})
        group[feature] = size
    return groups


def _joint_cell_indices(
    slots: np.ndarray, bins: Sequence[np.ndarray], group: dict[int, int]
) -> np.ndarray:
    cells = slots.astype(np.uint16)
    for feature, size in group.items():
        cells *= size
        cells += bins[feature]
    return cells


def _by_feature(
    joint_hists: Sequence[np.ndarray], groups: Sequence[dict[int, int]]
) -> np.ndarray:
    num_slots = joint_hists[0].size // prod(groups[0].values())
    feature_hists = np.zeros(
        (num_slots, sum(map(len, groups)), BINS), joint_hists[0].dtype
    )
    for hist, group in zip(joint_hists, groups, strict=True):
        for feature, size in group.items():
            hist = hist.reshape(num_slots, size, -1)
            feature_hists[:, feature, :size] = np.einsum("lbr->lb", hist)
            hist = np.einsum("lbr->lr", hist)
    return feature_hists.reshape(num_slots // 2, 2, -1, BINS)


def _sampled_feature_bins(
    bins: np.ndarray, features: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each row's bins for its node's sampled features. Intended for levels with few nodes."""
    sampled_bins = np.zeros((features.shape[1], len(nodes)), np.uint8)
    for node, node_features in enumerate(features.tolist()):
        node_mask = (nodes == node).view(np.uint8)
        for feature_bins, feature in zip(sampled_bins, node_features, strict=True):
            feature_bins |= bins[feature] * node_mask
    return sampled_bins


def class_histograms(
    block: Block,
    bits: np.ndarray,
    levels: list,
    features: np.ndarray,
    count_table: np.ndarray,
    seed: int,
    tree: int,
) -> np.ndarray:
    """Count a block's sampled rows by node, class, sampled feature and bin. ``bits`` holds its split bitmaps."""
    weights = _take(count_table, _random_row_draws(seed, tree, block))
    nodes = _descend_bitwise(bits, levels[:BITWISE_LEVELS], len(weights))
    if len(features) >= FEW_NODES:
        # With this many nodes no two features fit in one joint histogram, so accumulate directly into the result.
        rows = np.flatnonzero(weights > 0)
        nodes = _descend_singly(
            block.bins, levels[BITWISE_LEVELS:], _take(nodes, rows), rows
        )
        offsets = (2 * nodes.astype(np.uint16) + _take(block.labels, rows)) * BINS
        hists = np.zeros((*features.T.shape, 2, BINS), np.int32)
        weights = _take(weights, rows).astype(np.int32)
        for hist, feature_ids in zip(hists, features.T, strict=True):
            np.add.at(
                hist.ravel(),
                (offsets + _lookup_bins(block.bins, feature_ids, nodes, rows)).astype(
                    np.intp
                ),
                weights,
            )
        return hists.transpose(1, 2, 0, 3)
    slots = nodes + nodes + block.labels
    sampled_bins = _sampled_feature_bins(block.bins, features, nodes)
    groups = joint_groups([BINS] * len(sampled_bins), 2 * len(features))
    weights = weights.astype(np.int32)
    joint_hists = [
        np.zeros(2 * len(features) * prod(group.values()), np.int32) for group in groups
    ]
    for hist, group in zip(joint_hists, groups, strict=True):
        np.add.at(
            hist,
            _joint_cell_indices(slots, sampled_bins, group).astype(np.intp),
            weights,
        )
    return _by_feature(joint_hists, groups)


def _in_nodes(nodes: np.ndarray, selected: np.ndarray) -> np.ndarray:
    if len(selected) > FEW_NODES:
        return selected.take(nodes)
    return reduce(or_, (nodes == node for node in np.flatnonzero(selected).tolist()))


def with_margins(
    state: tuple[tuple, dict], trees: dict[tuple, list]
) -> tuple[tuple, dict]:
    """Add the predictions of new ``trees`` to a block's margins. Both are keyed by (training set, model)."""
    block = Block(*state[0])
    previous_margins = state[1]
    trees = {
        key: model_trees
        for key, model_trees in trees.items()
        if key[0] == block.training_set
    }
    use_bitmaps = sum(map(len, trees.values())) >= MANY_TREES
    traverse = (
        partial(_find_leaves, block.bins, build_split_bitmaps(block.bins))
        if use_bitmaps
        else partial(descend, block.bins)
    )
    margins = {}
    for key, model_trees in trees.items():
        margins[key] = previous_margins.get(
            key, np.zeros(len(block.labels), np.float32)
        )
        for levels, leaf_values in model_trees:
            margins[key] = margins[key] + _take(
                leaf_values.astype(np.float32), traverse(levels)
            )
    return state[0], margins


def _pack_residuals(labels: np.ndarray, margins: np.ndarray, tree: int) -> np.ndarray:
    """Pack each row's count and residual into one integer so that a single addition accumulates both."""
    targets = 2 * labels.astype(np.float32) - 1
    quantised = (
        np.rint((targets - np.tanh(margins)) * (2 / RESIDUAL_QUANTUM))
        if tree
        else targets / RESIDUAL_QUANTUM
    )
    return quantised.astype(np.int64) + 2**SUM_BITS


def _unpack_counts_and_sums(amounts: np.ndarray) -> np.ndarray:
    counts = (amounts + 2 ** (SUM_BITS - 1)) >> SUM_BITS
    return np.stack([counts, (amounts - (counts << SUM_BITS)) * RESIDUAL_QUANTUM])


def _exclude_modules_from_gc() -> None:
    """Freeze long-lived objects. Workers run GC after every task, and scanning modules slows down short tasks."""
    if len(gc.get_objects()) > MODULE_OBJECTS:
        gc.collect()
        gc.freeze()


def residual_tallies(
    states: Iterable[tuple], growing: dict, groups: Sequence, seed: int, tree: int
) -> Iterator[tuple]:
    """Yield sampled row counts and residual sums by selected node, class, feature and bin.

    Each model yields one or more partial histograms. ``growing`` maps each model to its current
    levels, its row sampling fraction, and a mask of the selected node in each sibling pair.
    """
    _exclude_modules_from_gc()
    hists, row_counts = {}, {}
    for block_fields, margins in states:
        block = Block(*block_fields)
        block_groups, draws = groups[block.training_set], _random_row_draws(
            seed, tree, block
        )
        group_cells = [
            _joint_cell_indices(block.labels, block.bins, group)
            for group in block_groups
        ]
        for key in margins.keys() & growing.keys():
            levels, fraction, selected = growing[key]
            if row_counts.get(key, 0) + len(draws) > TABLE_ROWS:
                yield key, _unpack_counts_and_sums(
                    _by_feature(hists.pop(key), block_groups)
                )
            if key not in hists:
                hists[key] = [
                    np.zeros(max(2, len(selected)) * prod(group.values()), np.int64)
                    for group in block_groups
                ]
                row_counts[key] = 0
            row_counts[key] += len(draws)
            is_sampled = draws < round(fraction * 2**16)
            if levels:
                nodes = descend(block.bins, levels)
                rows = np.flatnonzero(_in_nodes(nodes, selected) & is_sampled)
                packed_residuals = _pack_residuals(
                    _take(block.labels, rows), _take(margins[key], rows), tree
                )
                slots = _take(nodes, rows).astype(np.uint16) // 2 * 2
                group_indices = (
                    _take(cells, rows) + slots * prod(group.values())
                    for cells, group in zip(group_cells, block_groups, strict=True)
                )
            else:
                group_indices = group_cells
                packed_residuals = _pack_residuals(block.labels, margins[key], tree)
                if fraction < 1:
                    packed_residuals *= is_sampled
            for hist, indices in zip(hists[key], group_indices, strict=True):
                np.add.at(hist, indices.astype(np.intp), packed_residuals)
    for key, model_hists in hists.items():
        yield key, _unpack_counts_and_sums(_by_feature(model_hists, groups[key[0]]))


def moment_histograms(
    bins: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    levels: Sequence[np.ndarray],
    most_bins: int,
) -> np.ndarray:
    """Sum weights, counts, weighted residuals and weighted squared residuals by node, feature and bin, in row order."""
    _exclude_modules_from_gc()
    hists = np.zeros((len(bins), 2, 2 ** len(levels) * most_bins), complex)
    for start in range(0, len(weights), STEP_ROWS):
        chunk = slice(start, start + STEP_ROWS)
        offsets = (
            descend(bins[:, chunk], levels, most_bins).astype(np.uint16) * most_bins
        )
        weighted_residuals = weights[chunk] * residuals[chunk]
        # Pack two statistics into a complex number so that a single addition accumulates both.
        weights_and_counts = weights[chunk] + 1j
        moments = weighted_residuals + 1j * (weighted_residuals * residuals[chunk])
        for hist, feature_bins in zip(hists, bins[:, chunk], strict=True):
            indices = (offsets + feature_bins).astype(np.intp)
            np.add.at(hist[0], indices, weights_and_counts)
            np.add.at(hist[1], indices, moments)
    return (
        hists.reshape(len(bins), 2, -1, most_bins)
        .transpose(2, 0, 3, 1)
        .copy()
        .view(float)
    )


def _purity(
    weight: np.ndarray, target_sum: np.ndarray, use_entropy: bool
) -> np.ndarray:
    """Return the score that a split maximises. For 0/1 targets, reducing variance also reduces Gini impurity."""
    mean = target_sum / np.maximum(weight, 1e-300)
    if not use_entropy:
        return target_sum * mean
    return sum(
        weight * prob * np.log(np.maximum(prob, 1e-300)) for prob in (mean, 1 - mean)
    )


class Splits(NamedTuple):
    """The best split for each node in a level, with its gain and its children's mean targets and row counts."""

    level: np.ndarray
    gains: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def find_best_splits(
    counts: np.ndarray,
    sums: np.ndarray,
    features: np.ndarray,
    weights: tuple,
    min_leaf_rows: int,
    use_entropy: bool = False,
) -> Splits:
    """Find each node's best split from the count and target-sum histograms of the sampled ``features``.

    ``weights`` holds the class weights.
    """

    def sum_by_child(
        hists: np.ndarray, legitimate_weight: float, fraud_weight: float
    ) -> np.ndarray:
        left = hists.cumsum(axis=-1)
        children = np.stack([left, left[..., -1:] - left])
        return (
            legitimate_weight * children[:, :, 0] + fraud_weight * children[:, :, 1]
        ).reshape(2, len(features), -1)

    size = sum_by_child(counts, 1, 1)
    weight = sum_by_child(counts, *weights)
    target_sum = sum_by_child(sums, *weights)
    purity = _purity(weight, target_sum, use_entropy).sum(axis=0)
    gains = purity - purity[:, -1:]
    gains[(size.min(axis=0) < min_leaf_rows) | (gains <= 1e-12 * abs(purity))] = 0
    nodes = np.arange(len(features))
    should_split = gains.any(axis=1)
    # The last candidate routes all rows left, so it represents an unsplit node.
    best = np.where(should_split, gains.argmax(axis=1), gains.shape[1] - 1)
    level = np.array(
        [features[nodes, best // BINS], np.where(should_split, best % BINS, BINS)],
        np.int32,
    )
    means = target_sum[:, nodes, best] / np.maximum(weight[:, nodes, best], 1e-300)
    return Splits(
        level, gains[nodes, best], means.T.ravel(), size[:, nodes, best].T.ravel()
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
