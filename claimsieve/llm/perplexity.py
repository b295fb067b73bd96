"""Score documents against a language model that is too large for a single machine.

The model's n-grams are sharded by hash. Document n-grams are shuffled to the same shards in packed
request blocks, and each shard returns a block of partial sums per request. N-grams that are frequent in
the corpus would be hot keys, so their weights are replicated to every task instead.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from claimsieve.llm.kneser_ney import UNITS_PER_BIT, WAVES, LanguageModel
from claimsieve.llm.ngrams import language_id, tokenise_batches
from claimsieve.llm.staging import broadcast_if_small, random_bucket, store, union_all
from claimsieve.llm.text_arrays import sizes_to_bounds, list_array, run_bounds
from claimsieve.operators.lookups import get_shuffle_partitions

NGRAMS_PER_SHARD = 2_000_000
MAX_FREQUENT_NGRAMS = 2_000_000
# Sample one in this many documents to find frequent n-grams. This only affects how they are looked up.
PROBE_ONE_IN = 50

# A block holds part of the model (grams, weights), a lookup request (docs, grams, and the n-gram count
# per document in sizes), or partial sums (docs, token counts in sizes, weights). Its origin identifies
# the slice of documents that it belongs to.
_MODEL, _REQUEST, _SUMS = range(3)
_BLOCK_SCHEMA = (
    "shard int, kind int, origin bigint, "
    "docs array<bigint>, sizes array<int>, grams array<bigint>, weights array<bigint>"
)
_BLOCK_TYPES = {
    "docs": pa.int64(),
    "sizes": pa.int32(),
    "grams": pa.int64(),
    "weights": pa.int64(),
}


def cross_entropy(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``key``, ``language``, ``n_tokens`` and cross-entropy in ``bits`` per token.

    ``docs`` must have ``lang``, ``text`` and a unique ``key``. Perplexity is ``2 ** bits``. The end marker
    counts as a token, so a null or empty text has exactly one token. ``bits`` is null for languages that
    are not in the model.
    """
    docs = docs.select("key", language_id("lang").alias("language"), "text")
    n_shards = max(
        get_shuffle_partitions(docs), ceil(model.weights.count() / NGRAMS_PER_SHARD)
    )
    frequent_ngrams = _get_frequent_ngram_weights(docs, model).toArrow()
    order = model.order
    grams = frequent_ngrams["gram"].to_numpy()
    weights = frequent_ngrams["weight"].to_numpy()
    model_blocks = store(
        model.weights.mapInArrow(
            lambda batches: _build_model_blocks(batches, n_shards), _BLOCK_SCHEMA
        )
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_request_blocks(
            batches, _WeightLookup(grams, weights), order, n_shards
        )

    def score_wave(wave: int) -> DataFrame:
        blocks = (
            docs.where(random_bucket(WAVES, "key") == wave)
            .mapInArrow(build_requests, _BLOCK_SCHEMA)
            .unionByName(model_blocks)
        )
        sharded = blocks.repartitionById(n_shards, "shard").sortWithinPartitions("kind")
        partial_sums = (
            sharded.mapInArrow(_lookup_shard_weights, _BLOCK_SCHEMA)
            .repartition("origin")
            .sortWithinPartitions("origin")
        )
        return store(
            partial_sums.mapInArrow(
                _sum_by_document, "key bigint, n_tokens bigint, weight bigint"
            )
        )

    sums_by_key = union_all([score_wave(wave) for wave in range(WAVES)]).groupBy("key")
    return (
        docs.select("key", "language")
        .join(
            sums_by_key.agg(
                F.sum("n_tokens").alias("n_tokens"), F.sum("weight").alias("weight")
            ),
            "key",
        )
        .join(broadcast_if_small(model.languages), "language", "left")
        .selectExpr(
            "key",
            "language",
            "n_tokens",
            f"unknown_bits - weight / {UNITS_PER_BIT} / n_tokens AS bits",
        )
    )


def _get_frequent_ngram_weights(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the weights of n-grams that are frequent in a sample of ``docs``, or 0 if not in the model.

    The frequency threshold limits the result to at most ``MAX_FREQUENT_NGRAMS`` rows.
    """
    order = model.order

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in tokenise_batches(batches, order):
            grams, counts = np.unique(tokens.all_grams()[0], return_counts=True)
            yield pa.record_batch({"gram": grams, "count": counts})

    partial_counts = docs.where(random_bucket(PROBE_ONE_IN, "key") == 0).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    counts = store(
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent_ngrams = counts.where(col("count") >= total / MAX_FREQUENT_NGRAMS)
    return frequent_ngrams.join(model.weights, "gram", "left").select(
        "gram", zeroifnull("weight").alias("weight")
    )


class _WeightLookup:
    """A hash table from n-gram to weight."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray):
        self._index = pd.Index(grams)
        self._weights = np.append(weights, 0)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's weight (0 if missing) and a boolean mask of the missing n-grams."""
        indices = self._index.get_indexer(grams)
        return self._weights[indices], indices < 0


def _build_block_batch(
    shard_ids: np.ndarray,
    kind: int,
    origin: np.ndarray | int = 0,
    **list_columns: pa.Array,
) -> pa.RecordBatch:
    columns = {
        "shard": shard_ids.astype(np.int32),
        "kind": np.full(len(shard_ids), kind, np.int32),
        "origin": np.full(len(shard_ids), origin, np.int64),
    }
    for name, element_type in _BLOCK_TYPES.items():
        columns[name] = list_columns.get(name, pa.nulls(len(shard_ids))).cast(
            pa.list_(element_type)
        )
    return pa.record_batch(columns)


def _sort_by_shard(grams: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort n-grams by shard, and the sorted shard ids."""
    shard_ids = (grams.view(np.uint64) % n_shards).astype(np.min_scalar_type(n_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _build_model_blocks(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sort_indices, shard_ids = _sort_by_shard(batch["gram"].to_numpy(), n_shards)
        bounds = run_bounds(shard_ids)
        rows = batch.take(sort_indices)
        grams = list_array(rows["gram"], bounds)
        weights = list_array(rows["weight"], bounds)
        yield _build_block_batch(
            shard_ids[bounds[:-1]], _MODEL, grams=grams, weights=weights
        )


def _build_request_blocks(
    batches: Iterator[pa.RecordBatch],
    frequent_lookup: _WeightLookup,
    order: int,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    for docs, tokens in tokenise_batches(batches, order):
        keys = docs["key"].to_numpy()
        slice_bounds = np.array([0, len(docs)])
        grams, doc_indices = tokens.all_grams()
        weights, is_missing = frequent_lookup.look_up(grams)
        yield _build_block_batch(
            keys[:1] % n_shards,
            _SUMS,
            keys[0],
            docs=list_array(keys, slice_bounds),
            sizes=list_array(np.diff(tokens.bounds) - order, slice_bounds),
            weights=list_array(
                np.add.reduceat(weights, run_bounds(doc_indices)[:-1]), slice_bounds
            ),
        )
        grams = grams[is_missing]
        doc_indices = doc_indices[is_missing]
        sort_indices, shard_ids = _sort_by_shard(grams, n_shards)
        grams = grams[sort_indices]
        doc_indices = doc_indices[sort_indices]
        block_bounds = run_bounds(shard_ids)
        doc_bounds = run_bounds(shard_ids, doc_indices)
        block_doc_bounds = np.searchsorted(doc_bounds, block_bounds)
        yield _build_block_batch(
            shard_ids[block_bounds[:-1]],
            _REQUEST,
            keys[0],
            docs=list_array(keys[doc_indices[doc_bounds[:-1]]], block_doc_bounds),
            sizes=list_array(np.diff(doc_bounds), block_doc_bounds),
            grams=list_array(grams, block_bounds),
        )


def _lookup_shard_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load a shard's model blocks, which must come first, then stream its requests and yield partial sums."""
    model_parts = [np.zeros((2, 0), np.int64)]
    weight_lookup = None
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        for start, end in pairwise(run_bounds(kinds).tolist()):
            blocks = batch[start:end]
            docs, sizes, grams, weights = (
                blocks[name].flatten().to_numpy() for name in _BLOCK_TYPES
            )
            if kinds[start] == _MODEL:
                model_parts.append(np.stack([grams, weights]))
            elif kinds[start] == _SUMS:
                yield blocks
            else:
                weight_lookup = weight_lookup or _WeightLookup(
                    *np.concatenate(model_parts, axis=1)
                )
                sums = np.add.reduceat(
                    weight_lookup.look_up(grams)[0], sizes_to_bounds(sizes)[:-1]
                )
                nonzero = np.flatnonzero(sums)
                bounds = np.searchsorted(
                    nonzero, sizes_to_bounds(blocks["docs"].value_lengths().to_numpy())
                )
                partial_sums = {
                    "docs": docs[nonzero],
                    "sizes": np.zeros_like(nonzero),
                    "weights": sums[nonzero],
                }
                list_columns = {
                    name: list_array(values, bounds)
                    for name, values in partial_sums.items()
                }
                yield _build_block_batch(
                    blocks["shard"].to_numpy(),
                    _SUMS,
                    blocks["origin"].to_numpy(),
                    **list_columns,
                )


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch to one row per document. Blocks are sorted by origin, so few documents span batches."""
    for batch in batches:
        docs, sizes, weights = (
            batch[name].flatten().to_numpy() for name in ("docs", "sizes", "weights")
        )
        doc_indices, keys = pd.factorize(docs)
        n_tokens, weight = (
            np.bincount(doc_indices, values).astype(np.int64)
            for values in (sizes, weights)
        )
        yield pa.record_batch({"key": keys, "n_tokens": n_tokens, "weight": weight})
