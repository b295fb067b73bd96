"""Token counting with a published SentencePiece (``.model``) or Tokenizers (``.json``) vocabulary."""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from claimsieve.llm.staging import BATCH_BYTES, or_empty
from claimsieve.llm.text_arrays import (
    SLICE_BYTES,
    binary_array,
    flatten_texts,
    text_slices,
)

LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}

_SPACE_MARK = "▁"
# Larger slices contain a higher proportion of duplicate words, which are encoded only once.
_WORDWISE_SLICE_BYTES = BATCH_BYTES


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file, serialized to the executors with the job."""

    library: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a vocabulary file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
        vocab_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if vocab_path.suffix not in LIBRARIES:
            raise ValueError(
                f"A tokenizer file must end in one of {sorted(LIBRARIES)}: {vocab_path}"
            )
        return cls(LIBRARIES[vocab_path.suffix], vocab_path.read_bytes())

    @property
    def digest(self) -> str:
        """The SHA-256 hash of the library name, library version and vocabulary."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.vocabulary
        ).hexdigest()

    def count(self, text: Column | str) -> Column:
        """Count the tokens in ``text`` without adding special tokens, truncating or padding. Null counts as 0."""
        vocabulary = self.vocabulary
        make_counter = (
            _make_sentencepiece_counter
            if self.library == "sentencepiece"
            else _make_json_counter
        )

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count, slice_bytes = make_counter(vocabulary)
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [count(texts[rows]) for rows in text_slices(texts, slice_bytes)]
                    )
                )

        return count_tokens(make_valid_utf8(or_empty(text)))


def _lengths(encodings: list) -> np.ndarray:
    return np.fromiter(map(len, encodings), np.int64, len(encodings))


def _make_json_counter(
    vocabulary: bytes,
) -> tuple[Callable[[pa.Array], np.ndarray], int]:
    model = tokenizers.Tokenizer.from_buffer(vocabulary)
    model.no_truncation()
    model.no_padding()

    def count(texts: pa.Array) -> np.ndarray:
        return _lengths(
            [model.encode(text, add_special_tokens=False) for text in texts.to_pylist()]
        )

    return count, SLICE_BYTES


def _make_sentencepiece_counter(
    vocabulary: bytes,
) -> tuple[Callable[[pa.Array], np.ndarray], int]:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)

    def count_by_text(texts: pa.Array) -> np.ndarray:
        return _lengths(
            model.encode(texts.to_numpy(zero_copy_only=False).tolist(), num_threads=1)
        )

    def count_by_word(texts: pa.Array) -> np.ndarray:
        words, text_starts = _split_on_single_spaces(texts)
        dict_encoded = words.view(pa.string()).dictionary_encode()
        return np.add.reduceat(
            count_by_text(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()],
            text_starts,
        )

    return (
        (count_by_word, _WORDWISE_SLICE_BYTES)
        if _respects_word_boundaries(model)
        else (count_by_text, SLICE_BYTES)
    )


def _respects_word_boundaries(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether words can be tokenized independently, so each distinct word needs encoding only once.

    This holds if no piece spans a word and the following space, and normalization only replaces
    spaces with the space marker and prepends one.
    """
    probe = " Ab  c\t\n\x01\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}"
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    return (
        _SPACE_MARK in pieces
        and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        and model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    )


def _split_on_single_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on single interior spaces and return the parts and the index of each text's first part."""
    data, bounds = flatten_texts(texts)
    is_space = data == ord(" ")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (
        is_space[1:-1]
        & ~is_space[2:]
        & ~is_space[:-2]
        & (data[:-2] != _SPACE_MARK.encode()[-1])
    )
    is_split[bounds] = is_split[bounds - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, bounds)
    word_offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, bounds - splits_before
    )
    return binary_array(data[~is_split[:-1]], word_offsets), splits_before[
        :-1
    ] + np.arange(len(texts))
