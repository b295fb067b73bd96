"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that also occur in the document. Fixed-length
signatures miss it, because a long document's minimum hashes rarely come from a short passage.
Instead, items are partitioned by size, and each partition stores the k smallest hashes of each item,
where k exceeds the number of missing shingles allowed at that size. A document's sketch for a
partition includes every hash up to the partition's maximum, so it grows with the document. A contained
item always collides with this sketch, and candidates are then verified against the full shingle sets.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    sort_array,
    struct,
)

from claimsieve.llm.sharding import assign_shards, record_size
from claimsieve.llm.staging import Corpus, store, union_all
from claimsieve.llm.text_arrays import (
    flatten_texts,
    find_marked_runs,
    group_indices,
    positions_in_groups,
    shingle_sets,
    text_slices,
)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
# Approximate text size of each benchmark block indexed and sent to the tasks. Each block costs one corpus scan.
BLOCK_BYTES = 16 * 2**20

_HIT_SCHEMA = "key bigint, item_id bigint, containment double"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``matches``, the contained benchmark items, for every row of ``docs``.

    ``items`` has columns ``item_id`` and ``text``. Each match holds an ``item_id`` and its exact
    ``containment``, which is at least ``threshold``. Matches are deduplicated and sorted by id.
    Matching ignores case, whitespace and punctuation. A text with fewer than ``width`` words is a single
    shingle, so such an item only matches a document with the same normalised text. Null texts and texts
    without words never match. Rows with null or duplicate ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    corpus = Corpus.of(docs)
    matches = sort_array(collect_set(struct("item_id", "containment")))
    matches_df = (
        _find_hits(corpus, items, threshold, width)
        .groupBy("key")
        .agg(matches.alias("matches"))
    )
    joined_df = corpus.select("doc_id").join(matches_df, "key", "left")
    return joined_df.select("doc_id", coalesce("matches", array()).alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(_find_hits(corpus, items, threshold, width))


def _find_hits(
    corpus: Corpus, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    texts = corpus.select("text").withColumn("text", make_valid_utf8("text"))
    items = items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return union_all(
        [
            _search_index(texts, ItemIndex(block.toArrow(), threshold, width))
            for block in _split_item_blocks(items)
        ]
    )


def _split_item_blocks(items: DataFrame) -> list[DataFrame]:
    n_blocks = ceil(
        (items.agg(F.sum(record_size("text"))).first()[0] or 0) / BLOCK_BYTES
    )
    if n_blocks <= 1:
        return [items]
    sharded_items = store(
        assign_shards(items, record_size("text"), ["item_id"], n_blocks)
    )
    return [
        sharded_items.filter(col("shard") == block).select(*items.columns)
        for block in range(n_blocks)
    ]


def _search_index(texts: DataFrame, index: "ItemIndex") -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield index.search(batch[rows])

    return store(texts.mapInArrow(search_batches, _HIT_SCHEMA))


def _build_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase word shingles, splitting on ASCII, Latin-1 and Unicode general punctuation and spaces."""
    data, bounds = flatten_texts(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data]
    latin1_symbols = np.flatnonzero(data == 0xC2)
    general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[latin1_symbols[:, None] + np.arange(2)] = False
    word_mask[general_punctuation[:, None] + np.arange(3)] = False
    return shingle_sets(data, find_marked_runs(word_mask, bounds), width)


class _SizePartition(NamedTuple):
    """Sorted sketch hashes of similarly sized items, with the item index of each hash."""

    hashes: np.ndarray
    items: np.ndarray

    def collisions(
        self, shingles: np.ndarray, docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of document and item indices, one pair per shared sketch hash."""
        in_sketch = shingles <= self.hashes[-1]
        shingles = shingles[in_sketch]
        docs = docs[in_sketch]
        starts = np.searchsorted(self.hashes, shingles)
        matched = np.flatnonzero(self.hashes[starts] == shingles)
        counts = (
            np.searchsorted(self.hashes, shingles[matched], "right") - starts[matched]
        )
        return (
            np.repeat(docs[matched], counts),
            self.items[
                np.repeat(starts[matched], counts) + positions_in_groups(counts)
            ],
        )


class ItemIndex:
    """Shingle sets for a block of items, with bottom-k sketches partitioned by power-of-two size class."""

    def __init__(self, items: pa.Table, threshold: float, width: int):
        self.width = width
        self.item_ids = items["item_id"].combine_chunks()
        self.shingles, self.bounds = _build_shingles(
            items["text"].combine_chunks(), width
        )
        self.sizes = np.diff(self.bounds)
        self.needed = np.ceil(np.round(threshold * self.sizes, 9)).astype(np.int64)
        max_missing = self.sizes - self.needed
        self.needed_collisions = np.zeros_like(self.sizes)
        self.partitions = []
        size_classes = np.frexp(self.sizes)[1]
        for size_class in np.unique(size_classes[self.sizes > 0]):
            members = np.flatnonzero(size_classes == size_class)
            sketch_sizes = np.minimum(
                self.sizes[members], max_missing[members].max() + 2
            )
            self.needed_collisions[members] = sketch_sizes - max_missing[members]
            item_indices = np.repeat(members, sketch_sizes)
            hashes = self.shingles[
                self.bounds[item_indices] + positions_in_groups(sketch_sizes)
            ]
            order = np.argsort(hashes)
            self.partitions.append(_SizePartition(hashes[order], item_indices[order]))

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = _build_shingles(docs["text"], self.width)
        rows, items, scores = [], [], []
        for row, item in self._candidates(shingles, group_indices(bounds)):
            doc_shingles = shingles[bounds[row] : bounds[row + 1]]
            item_shingles = self.shingles[self.bounds[item] : self.bounds[item + 1]]
            overlap = np.count_nonzero(
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            if overlap >= self.needed[item]:
                rows.append(row)
                items.append(item)
                scores.append(overlap / len(item_shingles))
        keys = docs["key"].take(pa.array(rows, pa.int64()))
        item_ids = self.item_ids.take(pa.array(items, pa.int64()))
        return pa.record_batch(
            {
                "key": keys,
                "item_id": item_ids,
                "containment": pa.array(scores, pa.float64()),
            }
        )

    def _candidates(
        self, shingles: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for partition in self.partitions:
            docs, items = partition.collisions(shingles, rows)
            pairs, counts = np.unique(
                docs * len(self.sizes) + items, return_counts=True
            )
            docs, items = np.divmod(pairs, len(self.sizes))
            is_candidate = counts >= self.needed_collisions[items]
            yield from zip(
                docs[is_candidate].tolist(), items[is_candidate].tolist(), strict=True
            )
