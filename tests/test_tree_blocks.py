"""Test vectorized tree traversal, binning and histograms against naive reference implementations."""

import numpy as np
import pytest

from claimsieve.models import tree_blocks
from claimsieve.models.tree_blocks import BINS

ROWS, FEATURES = 203, 4
BINNED_FEATURES = np.random.default_rng(0).integers(0, BINS, (FEATURES, ROWS), np.uint8)


def random_trees(num_trees: int, depth: int) -> list[tuple]:
    """Generate random trees with integer-valued leaves and some unsplit nodes."""
    randint = np.random.default_rng(depth).integers
    tree_splits = [
        [randint(0, [[FEATURES], [BINS + 1]], (2, 2**level)) for level in range(depth)]
        for _ in range(num_trees)
    ]
    return [
        (levels, randint(-99, 99, 2**depth).astype(float)) for levels in tree_splits
    ]


def reference_leaf_sums(trees: list[tuple]) -> list[float]:
    def find_leaf_index(row: np.ndarray, levels: list) -> int:
        node = 0
        for features, thresholds in levels:
            node = 2 * node + int(row[features[node]] > thresholds[node])
        return node

    return [
        sum(leaf_values[find_leaf_index(row, levels)] for levels, leaf_values in trees)
        for row in BINNED_FEATURES.T
    ]


@pytest.mark.parametrize("depth", [1, 5, 10])
def test_with_margins_reuses_split_comparisons_across_trees(depth, monkeypatch):
    trees = random_trees(40, depth)
    block = (0, 0, BINNED_FEATURES, np.zeros(ROWS, np.uint8))
    monkeypatch.setattr(
        tree_blocks,
        "descend",
        lambda *_: pytest.fail("A tree compared the bins on its own."),
    )
    _, margins = tree_blocks.with_margins((block, {}), {(0, 0): trees, (1, 1): trees})
    assert {key: values.tolist() for key, values in margins.items()} == {
        (0, 0): reference_leaf_sums(trees)
    }


@pytest.mark.parametrize("depth", [1, 7, 8, 10])
def test_scoring_uses_per_row_lookup_only_beyond_bitwise_levels(depth, monkeypatch):
    if depth <= tree_blocks.BITWISE_LEVELS:
        monkeypatch.setattr(
            tree_blocks,
            "_descend_singly",
            lambda *_: pytest.fail("Rows were looked up singly."),
        )
    trees = random_trees(3, depth)
    assert tree_blocks.sum_leaf_values(
        BINNED_FEATURES, tree_blocks.build_split_bitmaps(BINNED_FEATURES), trees
    ).tolist() == reference_leaf_sums(trees)
    assert (
        tree_blocks.sum_leaf_values(
            BINNED_FEATURES[:, :0],
            tree_blocks.build_split_bitmaps(BINNED_FEATURES[:, :0]),
            trees,
        ).tolist()
        == []
    )


def test_bin_features_avoids_per_value_binary_search(monkeypatch):
    bin_edges = [np.array([]), np.array([0.0]), np.arange(BINS - 1.0)]
    matrix = (
        np.array([-np.inf, -1, -0.0, 0.5, 1, 29.5, 30, 31, np.inf])
        .repeat(3)
        .reshape(-1, 3)
    )
    expected = [
        np.searchsorted(feature_edges, matrix[:, 0]).tolist()
        for feature_edges in bin_edges
    ]
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("Values were searched singly.")
    )
    assert tree_blocks.bin_features(matrix, bin_edges).tolist() == expected
    assert tree_blocks.bin_features(matrix[:0], bin_edges).shape == (3, 0)


@pytest.mark.parametrize("depth", [4, 9])
def test_class_histograms_avoid_joint_tables_at_deep_levels(depth, monkeypatch):
    ((levels, _),) = random_trees(1, depth)
    block = tree_blocks.Block(0, 0, BINNED_FEATURES, BINNED_FEATURES[0] % 2)
    features = tree_blocks.sample_features(0, 0, depth, FEATURES, 3)
    expected = np.zeros((2**depth, 2, 3, BINS), int)
    for row, label, node in zip(
        BINNED_FEATURES.T,
        block.labels,
        reference_leaf_sums([(levels, range(2**depth))]),
        strict=True,
    ):
        expected[node, label, range(3), row[features[node]]] += 2
    monkeypatch.setattr(
        tree_blocks, "_by_feature", lambda *_: pytest.fail("The tallies were copied.")
    )
    split_bitmaps = tree_blocks.build_split_bitmaps(BINNED_FEATURES)
    weight_table = np.full(2**16, 2, np.uint8)
    np.testing.assert_equal(
        tree_blocks.class_histograms(
            block, split_bitmaps, levels, features, weight_table, 0, 0
        ),
        expected,
    )
