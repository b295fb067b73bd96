"""Hashed word n-grams of documents, as the language model sees them in tasks and in tables.

Tokens are the words between ASCII white space, with their case and punctuation. A word that repeats
its predecessor is a different token at each place in the run, so stuttering does not pass for fluent
text. Every hash depends on the language, which keeps the models of all languages apart in one table.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftrightunsigned, xxhash64

from claimsieve.llm.text_arrays import (
    ROLLING_HASH_MULTIPLIER,
    flatten_texts,
    mix64,
    group_indices,
    positions_in_groups,
    run_bounds,
    span_hashes,
    split_words,
    text_slices,
)

_BEGIN, _END = 1, 2
_ROTATION = 7


def language_id(lang: Column | str) -> Column:
    """A number for each language name. Null is a language of its own."""
    return xxhash64(lang)


def ngram_key(words: Sequence[str]) -> Column:
    """The key of the n-gram whose token hashes are in these columns, equal to that of ``Tokens.grams``."""

    def rotated(name: str, bits: int) -> Column:
        return shiftleft(name, bits).bitwiseOR(shiftrightunsigned(name, 64 - bits))

    parts = [
        rotated(name, _ROTATION * age % 64) for age, name in enumerate(reversed(words))
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), parts)


class Tokens(NamedTuple):
    """The token hashes of some documents, each between ``order`` begin marks and one end mark."""

    hashes: np.ndarray
    bounds: np.ndarray
    order: int

    @classmethod
    def of(cls, docs: pa.RecordBatch, order: int) -> "Tokens":
        data, text_bounds = flatten_texts(docs["text"])
        words = split_words(data, text_bounds)
        spelled = span_hashes(data, words)
        doc = group_indices(words.bounds)
        place_in_run = positions_in_groups(np.diff(run_bounds(doc, spelled))).view(
            np.uint64
        )
        bounds = words.bounds + (order + 1) * np.arange(len(words.bounds))
        hashes = np.full(bounds[-1], _BEGIN, np.uint64)
        hashes[bounds[1:] - 1] = _END
        hashes[np.arange(len(doc)) + (order + 1) * doc + order] = (
            spelled + place_in_run * ROLLING_HASH_MULTIPLIER
        )
        return cls(
            mix64(
                hashes
                + np.repeat(
                    docs["language"].to_numpy().view(np.uint64), np.diff(bounds)
                )
            ),
            bounds,
            order,
        )

    def places(self, with_begin: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The positions of all words and end marks, and on request of each last begin mark, and their documents."""
        skipped = self.order - with_begin
        doc = group_indices(self.bounds - skipped * np.arange(len(self.bounds)))
        return np.arange(len(doc)) + skipped * (doc + 1), doc

    def grams(self, places: np.ndarray, width: int) -> np.ndarray:
        """The keys of the n-grams of ``width`` tokens that end at ``places``."""

        def rotated(age: int) -> np.ndarray:
            words = self.hashes[places - age]
            bits = _ROTATION * age % 64
            return (words << bits) | (words >> (64 - bits)) if bits else words

        return reduce(operator.xor, map(rotated, range(width))).view(np.int64)

    def all_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys of every n-gram that is predicted or serves as a context, and their documents, in order."""
        places, doc = self.places(with_begin=True)
        grams = np.stack(
            [self.grams(places, width) for width in range(1, self.order + 1)], axis=1
        )
        return grams.ravel(), np.repeat(doc, self.order)


def tokenise_batches(
    batches: Iterator[pa.RecordBatch], order: int, slice_bytes: int = 2**21
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Batches of ``language`` and ``text`` in small slices, each with its tokens."""
    for batch in batches:
        for rows in text_slices(batch["text"], slice_bytes):
            yield batch[rows], Tokens.of(batch[rows], order)
