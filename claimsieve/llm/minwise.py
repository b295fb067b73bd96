"""Executor-side logic for the near-duplicate join: MinHash sketching and pairwise comparison of small groups."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa

from claimsieve.llm.text_arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_texts,
    list_array,
    mix64,
    group_indices,
    run_bounds,
    shingle_sets,
    split_words,
    text_slices,
)

TOKENS = 128
# False negative rate: the probability that a pair at the threshold matches on too few tokens to be verified.
SKETCH_MISS = 1e-6

SKETCH_SCHEMA = "key bigint, n_shingles bigint, set_digest binary, nodes array<bigint>, sketch binary"
CLUSTER_SCHEMA = "cluster bigint, block bigint, key bigint, n_shingles bigint"
LINK_SCHEMA = "key bigint, other bigint"

_PERMUTATIONS = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
_CACHED_SLICE_BYTES = 2**18
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and per-pair recall target for near-duplicate detection.

    Nodes with at most ``leaf_size`` documents are compared exhaustively. Nodes are checked at each of
    ``depths``; at the final depth, all remaining nodes are compared regardless of size.
    """

    min_percent: int = 75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 1024
    depths: tuple[int, ...] = (1, 4, 7, 10)

    def __post_init__(self):
        if (
            not 50 <= self.min_percent < 100
            or not 0 < self.recall < 1
            or self.depths[0] != 1
        ):
            raise ValueError(
                "Similarity must be from 50 to 99 percent, recall below 1, and the first depth 1."
            )

    @property
    def second_branch(self) -> float:
        """Probability of branching on a second token, so a pair at the threshold shares one child on average."""
        return 100 / self.min_percent - 1

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall for a threshold pair at maximum depth."""
        survival_prob = 1.0
        for _ in range(self.depths[-1]):
            branch_prob = survival_prob * self.min_percent / 100
            survival_prob = branch_prob + self.second_branch * branch_prob * (
                1 - branch_prob
            )
        return ceil(log(1 - self.recall) / log(1 - survival_prob))

    @property
    def min_agreement(self) -> int:
        threshold = self.min_percent / 100
        probs = (
            comb(TOKENS, n) * threshold**n * (1 - threshold) ** (TOKENS - n)
            for n in range(TOKENS + 1)
        )
        return sum(
            cumulative_prob <= SKETCH_MISS for cumulative_prob in accumulate(probs)
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle set size and digest, depth-1 nodes and MinHash sketch (one byte per token)."""
        n_root_tokens = min(ceil(self.trees * (1 + self.second_branch)), TOKENS)
        for batch in batches:
            for rows in text_slices(batch["text"], _CACHED_SLICE_BYTES):
                shingles, bounds = self._sets(batch["text"][rows])
                sizes = np.diff(bounds)
                non_empty = sizes > 0
                row_offsets = np.arange(len(bounds))
                starts = bounds[:-1][non_empty]
                min_hashes = np.zeros((len(sizes), TOKENS), np.uint64)
                digests = np.zeros((len(sizes), 2), np.uint64)
                min_hashes[non_empty] = np.stack(
                    [
                        np.minimum.reduceat(shingles * multiplier, starts)
                        for multiplier in _PERMUTATIONS
                    ],
                    1,
                )
                digests[non_empty] = np.stack(
                    [
                        np.add.reduceat(terms, starts)
                        for terms in (shingles, mix64(shingles))
                    ],
                    1,
                )
                tokens = mix64(min_hashes)
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        "n_shingles": sizes,
                        "set_digest": binary_array(digests, 16 * row_offsets),
                        "nodes": list_array(
                            tokens[:, :n_root_tokens].ravel().view(np.int64),
                            n_root_tokens * row_offsets,
                        ),
                        "sketch": binary_array(
                            tokens.astype(np.uint8), TOKENS * row_offsets
                        ),
                    }
                )

    def cluster_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare sketches pairwise within each leaf and label each candidate cluster with its smallest key.

        Pairs already in the same connected component are skipped, as they need no further edge.
        """
        min_agreement = self.min_agreement
        for batch in batches:
            members = batch["members"].flatten()
            keys, sizes, components = (
                members.field(name).to_numpy()
                for name in ("key", "n_shingles", "component")
            )
            sketches = flatten_texts(members.field("sketch"))[0].reshape(-1, TOKENS)
            bounds = sizes_to_bounds(batch["members"].value_lengths().to_numpy())
            roots = np.empty(len(keys), np.int64)
            for start, end in pairwise(bounds.tolist()):
                set_sizes = sizes[start:end]
                component_ids = components[start:end]
                meets_size_ratio = (
                    100 * set_sizes[:, None] >= self.min_percent * set_sizes
                )
                is_candidate = (
                    meets_size_ratio
                    & meets_size_ratio.T
                    & (component_ids[:, None] != component_ids)
                )
                roots[start:end] = start + _find_component_roots(
                    is_candidate
                    & (_count_matching_tokens(sketches[start:end]) >= min_agreement)
                )
            is_clustered = np.bincount(roots)[roots] > 1
            blocks = batch["block"].to_numpy()[group_indices(bounds)]
            columns = {
                "cluster": keys[roots],
                "block": blocks,
                "key": keys,
                "n_shingles": sizes,
            }
            yield pa.record_batch(
                {name: values[is_clustered] for name, values in columns.items()}
            )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare full shingle sets within each tile and link each document to its component root."""
        for batch in batches:
            members = batch["members"].flatten()
            keys = members.field("key").to_numpy()
            texts = members.field("text")
            roots = np.empty(len(keys), np.int64)
            for start, end in pairwise(
                sizes_to_bounds(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                tile = texts[start:end]
                sets = [self._sets(tile[rows]) for rows in text_slices(tile)]
                sizes = np.concatenate([np.diff(bounds) for _, bounds in sets])
                overlaps = _intersection_sizes(
                    np.concatenate([shingles for shingles, _ in sets]), sizes
                )
                adjacency_rows = [
                    self._is_link(overlap, size + sizes)
                    for overlap, size in zip(overlaps, sizes, strict=True)
                ]
                roots[start:end] = start + _find_component_roots(
                    np.stack(adjacency_rows)
                )
            is_non_root = keys[roots] != keys
            yield pa.record_batch(
                {"key": keys[is_non_root], "other": keys[roots][is_non_root]}
            )

    def _is_link(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap.astype(np.int64) >= self.min_percent * (
            summed_sizes - overlap
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_texts(texts)
        lowercased = data + (data - ord("A") < 26).view(np.uint8) * (
            ord("a") - ord("A")
        )
        return shingle_sets(
            lowercased, split_words(lowercased, bounds), self.shingle_words
        )


def _count_matching_tokens(sketches: np.ndarray) -> np.ndarray:
    """Count the matching tokens for each pair of sketches."""
    by_token = np.ascontiguousarray(sketches.T)
    chunk_size = max(4096 // len(sketches), 1)
    match_masks = (
        by_token[:, start : start + chunk_size, None] == by_token[:, None]
        for start in range(0, len(sketches), chunk_size)
    )
    return np.concatenate(
        [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in match_masks]
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shared shingles for each pair of distinct sets by multiplying incidence matrices."""
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_bounds(shingles[order]))
    rows = group_indices(sizes_to_bounds(sizes))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    bounds = sizes_to_bounds(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(bounds) - 1, _COLUMNS_PER_PRODUCT):
        chunk_bounds = bounds[start : start + _COLUMNS_PER_PRODUCT + 1]
        incidence = np.zeros((len(sizes), len(chunk_bounds) - 1), np.float32)
        incidence[
            rows[chunk_bounds[0] : chunk_bounds[-1]], group_indices(chunk_bounds)
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable vertex for each vertex of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    for vertex in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = [vertex] if roots[vertex] == vertex else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (roots != vertex)
            )
            roots[frontier] = vertex
    return roots
