"""Executor-side routines for passage deduplication: suffix sampling and window sorting.

A window is a sequence of ``length`` bytes. Its anchor (minimizer) is the position whose next
``PREFIX_BYTES`` bytes have the smallest hash, so identical windows have the same anchor offset. A passage
is a maximal run of windows that share an anchor. Every window therefore belongs to exactly one passage,
and can only repeat in a passage whose anchored suffix starts with the same ``PREFIX_BYTES`` bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from claimsieve.llm.text_arrays import (
    ROLLING_HASH_MULTIPLIER,
    SLICE_BYTES,
    binary_array,
    sizes_to_bounds,
    flatten_texts,
    uint64_windows,
    find_marked_runs,
    group_indices,
    positions_in_groups,
    slices_by_size,
    text_slices,
)

PREFIX_BYTES = 32
# A suffix array entry: the suffix's prefix, its document key, and the byte range of its passage.
ENTRY = np.dtype(
    [("prefix", f"S{PREFIX_BYTES}"), ("key", ">i8"), ("start", ">i4"), ("end", ">i4")]
)

_CHUNK_SIZE = 2**15
_POSITION_BITS = np.uint64(2**32 - 1)


def entries_to_batch(entries: np.ndarray) -> pa.RecordBatch:
    """Serialize entries to a single binary column that sorts bytewise in suffix array order."""
    bounds = ENTRY.itemsize * np.arange(len(entries) + 1)
    return pa.record_batch({"entry": binary_array(entries.view(np.uint8), bounds)})


def sample_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield an entry per passage of each ``text``, roughly one every ``(length - PREFIX_BYTES) / 2`` bytes."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            data, bounds = flatten_texts(batch["text"][row_slice])
            if len(data) < length:
                continue
            run_starts, anchors = _anchor_runs(data, length)
            text_ids = np.searchsorted(bounds, anchors, "right") - 1
            starts = np.maximum(run_starts, bounds[text_ids])
            ends = np.minimum(
                np.append(run_starts[1:] - 1 + length, len(data)), bounds[text_ids + 1]
            )
            selected = np.flatnonzero(ends - starts >= length)
            selected = np.delete(
                selected,
                _find_redundant_passages(
                    data, text_ids[selected], starts[selected], ends[selected], length
                ),
            )
            entries = np.empty(len(selected), ENTRY)
            entries["prefix"] = (
                sliding_window_view(data, PREFIX_BYTES)[anchors[selected]]
                .view(ENTRY["prefix"])
                .ravel()
            )
            entries["key"] = batch["key"][row_slice].to_numpy()[text_ids[selected]]
            entries["start"], entries["end"] = (
                offsets[selected] - bounds[text_ids[selected]]
                for offsets in (starts, ends)
            )
            yield entries_to_batch(entries)


def find_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of repeated windows for each ``digest``, given lists of distinct ``passages``."""
    for batch in batches:
        passages = batch["passages"].flatten()
        list_bounds = sizes_to_bounds(batch["passages"].value_lengths().to_numpy())
        byte_offsets = sizes_to_bounds(
            pc.binary_length(passages.field("passage")).to_numpy()
        )
        for row_slice in slices_by_size(
            np.diff(byte_offsets[list_bounds]), SLICE_BYTES // 4
        ):
            chunk = passages[list_bounds[row_slice.start] : list_bounds[row_slice.stop]]
            data, bounds = flatten_texts(chunk.field("passage"))
            runs = find_marked_runs(_mark_repeated_starts(data, bounds, length), bounds)
            passage_ids = group_indices(runs.bounds)
            starts = runs.starts - bounds[passage_ids]
            ends = runs.ends - 1 + length - bounds[passage_ids]
            yield pa.record_batch(
                {
                    "digest": chunk.field("digest").take(passage_ids),
                    "first": starts,
                    "last": ends,
                }
            )


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte window, starting from eight bytes and doubling the hashed width."""
    hashes = uint64_windows(data)[: len(data) - 7]
    current_width = 8
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step] * ROLLING_HASH_MULTIPLIER
        hashes = ((left ^ (left >> 29)) + hashes[step:]) * ROLLING_HASH_MULTIPLIER
        current_width = current_width + step
    return hashes


def _anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows sharing an anchor. Ties go to the leftmost position."""
    run_starts, anchors, prev_anchor = [], [], -1
    num_positions = length - PREFIX_BYTES + 1
    for offset in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _window_hashes(
            data[offset : offset + _CHUNK_SIZE + length - 1], PREFIX_BYTES
        )
        minima = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        current_width = 1
        while current_width < num_positions:
            step = min(current_width, num_positions - current_width)
            minima = np.minimum(minima[:-step], minima[step:])
            current_width = current_width + step
        window_anchors = (minima & _POSITION_BITS).view(np.int64) + offset
        change_indices = np.flatnonzero(
            np.diff(window_anchors, prepend=prev_anchor) != 0
        )
        run_starts.append(change_indices + offset)
        anchors.append(window_anchors[change_indices])
        prev_anchor = window_anchors[-1]
    return np.concatenate(run_starts), np.concatenate(anchors)


def _find_redundant_passages(
    data: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the indices of passages in periodic text that are covered by identical passages on both sides."""
    text, sizes = data.tobytes(), ends - starts
    candidates = np.flatnonzero(
        (text_ids[1:] == text_ids[:-1]) & (sizes[1:] == sizes[:-1])
    )
    pairs = zip(
        starts[candidates].tolist(),
        starts[candidates + 1].tolist(),
        sizes[candidates].tolist(),
        strict=True,
    )
    equals_next = np.zeros(len(starts), bool)
    equals_next[candidates] = [
        text[left : left + size] == text[right : right + size]
        for left, right, size in pairs
    ]
    close_to_previous = np.diff(starts // (length // 2)) == 0
    return np.flatnonzero(equals_next[:-1] & equals_next[1:] & close_to_previous) + 1


def _mark_repeated_starts(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of repeated window starts by sorting on hash and comparing adjacent windows bytewise."""
    counts = np.diff(bounds) - length + 1
    starts = np.repeat(bounds[:-1], counts) + positions_in_groups(counts)
    hashes = _window_hashes(data, length)[starts]
    order = np.argsort(hashes)
    starts, hash_matches = starts[order], np.flatnonzero(np.diff(hashes[order]) == 0)
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for offset in range(0, len(hash_matches), _CHUNK_SIZE):
        left, right = (
            starts[hash_matches[offset : offset + _CHUNK_SIZE] + side]
            for side in (0, 1)
        )
        is_equal = (windows[left] == windows[right]).all(axis=1)
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return is_repeated
