"""NumPy views of Arrow text columns, and 64-bit hashes of their words and shingles.

Values from multiple texts are stored in one flat array. The ``bounds`` offset array has one more entry
than there are texts, and text ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LANE_MASKS = np.array([2 ** (8 * width) - 1 for width in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges in a flat buffer, grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its group, given the group sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each no larger than ``limit`` plus the size of its last row."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
        )
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts to limit task memory regardless of batch size."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their bounds. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_marked_runs(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask`` within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def split_words(data: np.ndarray, bounds: np.ndarray) -> Spans:
    """Split each text on ASCII whitespace and return the word spans."""
    return find_marked_runs(
        (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t")), bounds
    )


def span_hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Hash the full contents of each span in eight-byte blocks."""
    blocks = uint64_windows(data)
    lengths = spans.ends - spans.starts
    hashes = (
        mix64(blocks[spans.starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * ROLLING_HASH_MULTIPLIER
    )
    long_span_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, tail_counts)
    offsets = 8 * (positions_in_groups(tail_counts) + 1)
    tail_blocks = (
        blocks[spans.starts[span_ids] + offsets]
        & _LANE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_span_ids] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64) * ROLLING_HASH_MULTIPLIER),
        sizes_to_bounds(tail_counts)[:-1],
    )
    return mix64(hashes)


def shingle_sets(
    data: np.ndarray, words: Spans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their bounds.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    hashes = span_hashes(data, words)
    text_ids = group_indices(words.bounds)
    remaining_words = words.bounds[text_ids + 1] - np.arange(len(hashes))
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        np.copyto(
            rolling_hashes[:-step],
            rolling_hashes[:-step] * ROLLING_HASH_MULTIPLIER + hashes[step:],
            where=remaining_words[:-step] > step,
        )
    is_complete = remaining_words >= np.minimum(np.diff(words.bounds), width)[text_ids]
    shingles = mix64(rolling_hashes[is_complete])
    text_ids = text_ids[is_complete]
    for start, end in pairwise(run_bounds(text_ids).tolist()):
        shingles[start:end].sort()
    distinct_indices = run_bounds(text_ids, shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(
        text_ids[distinct_indices], np.arange(len(words.bounds))
    )
