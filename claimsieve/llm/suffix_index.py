"""An incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets its own suffix array: its sampled suffixes, globally sorted into
range-partitioned files. A merge scan against the existing levels finds suffixes with a common prefix.
Levels with equal batch counts are then merged, like carries in a binary counter, so n batches occupy
at most log n levels and each entry is rewritten at most log n times. Only the new batch is shuffled:
scans and merges read the same key range from each level's sorted files.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from claimsieve.llm.staging import shuffle_cleanup_scope, store
from claimsieve.llm.suffixes import (
    PREFIX_BYTES,
    ENTRY,
    entries_to_batch,
    sample_suffixes,
)
from claimsieve.llm.task_files import resolve_filesystem
from claimsieve.llm.text_arrays import binary_array, flatten_texts, run_bounds
from claimsieve.sources.storage import (
    resolve_hadoop_path,
    read_json_document,
    scratch_scope,
    write_json_document,
)

MATCH_BYTES = 200
ENTRIES_PER_FILE = 250_000

_RAW_ENTRY = np.dtype(f"S{ENTRY.itemsize}")


@dataclass(frozen=True)
class Level:
    """One suffix array in the index. ``files`` lists each file's first entry in hex, entry count and URI."""

    name: str
    batches: int
    files: list[tuple[str, int, str]]


class _KeyRange(NamedTuple):
    """The half-open key range ``[low, high)`` and the files in each level that overlap it."""

    low: bytes
    high: bytes
    files: list[list[str]]


class SuffixIndex:
    """A single-writer index persisted in ``folder``. It starts empty and can be reopened."""

    def __init__(self, spark: SparkSession, folder: str, length: int = MATCH_BYTES):
        manifest = read_json_document(spark, f"{folder}/levels.json") or {
            "length": length,
            "levels": [],
        }
        if length < PREFIX_BYTES or length != manifest["length"]:
            raise ValueError(
                f"Matches must have at least {PREFIX_BYTES} bytes, and as many as when the index was begun."
            )
        self.spark = spark
        self.folder = folder
        self.length = length
        self.levels = [Level(**level) for level in manifest["levels"]]
        self._written: set[str] = set()

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch of ``key`` and ``text`` rows and return candidate matches. Keys must be new.

        Candidates are passages from this or earlier batches, with ``key``, ``start``, ``end`` and a shared
        ``anchor``. For every window in the batch that also occurs elsewhere, both occurrences are covered
        by candidates. A failed call leaves the persisted index unchanged.
        """
        levels = [*self.levels, self._suffix_array(texts)]
        candidates = self._over_ranges(
            levels, _find_candidates, "prefix binary, key bigint, start int, end int"
        )
        candidates = store(
            candidates.select(xxhash64("prefix").alias("anchor"), "key", "start", "end")
        )
        # When a merge cascades through several levels, merge them all in one pass.
        to_merge = [levels.pop()]
        while levels and levels[-1].batches == sum(level.batches for level in to_merge):
            to_merge.append(levels.pop())
        self._publish(
            [*levels, self._merge(to_merge) if len(to_merge) > 1 else to_merge[0]]
        )
        return candidates

    def _suffix_array(self, texts: DataFrame) -> Level:
        length = self.length
        with scratch_scope(self.spark):
            sampled_df = texts.select("key", "text").mapInArrow(
                lambda batches: sample_suffixes(batches, length), "entry binary"
            )
            return self._write(store(sampled_df).orderBy("entry"), batches=1)

    def _merge(self, levels: list[Level]) -> Level:
        merged_df = self._over_ranges(
            levels,
            lambda keys: entries_to_batch(_merge_levels(keys)[0]),
            "entry binary",
        )
        return self._write(merged_df, sum(level.batches for level in levels))

    def _write(self, sorted_df: DataFrame, batches: int) -> Level:
        name = f"level-{uuid.uuid4().hex}"
        with shuffle_cleanup_scope(self.spark):
            sorted_df.write.option("maxRecordsPerFile", ENTRIES_PER_FILE).parquet(
                f"{self.folder}/{name}"
            )
        self._written.add(name)
        level_df = self.spark.read.schema("entry binary").parquet(
            f"{self.folder}/{name}"
        )
        file_stats = (
            level_df.groupBy(col("_metadata.file_path"))
            .agg(F.min("entry"), F.count("*"))
            .collect()
        )
        return Level(
            name,
            batches,
            sorted(
                (min_entry.hex(), count, uri) for uri, min_entry, count in file_stats
            ),
        )

    def _publish(self, levels: list[Level]) -> None:
        """Write the level manifest and delete superseded levels that this instance wrote."""
        manifest = {
            "length": self.length,
            "levels": [asdict(level) for level in levels],
        }
        write_json_document(self.spark, f"{self.folder}/levels.json", manifest)
        self.levels = levels
        for name in self._written - {level.name for level in levels}:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, f"{self.folder}/{name}"
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(name)

    def _over_ranges(
        self,
        levels: list[Level],
        process_range: Callable[[_KeyRange], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        ranges = _split_key_ranges(levels)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                process_range(ranges[range_id])
                for batch in batches
                for range_id in batch["id"].to_pylist()
            )

        return self.spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
            process_partition, schema
        )


def _split_key_ranges(levels: list[Level]) -> list[_KeyRange]:
    """Split the key space at file boundaries into ranges of roughly ``ENTRIES_PER_FILE`` entries."""
    sorted_files = sorted(
        (*file, level_index)
        for level_index, level in enumerate(levels)
        for file in level.files
    )
    ranges, low, files, entry_count = [], b"", [[] for _ in levels], 0
    for min_entry, count, uri, level_index in sorted_files:
        if entry_count and entry_count + count > ENTRIES_PER_FILE:
            ranges.append(_KeyRange(low, bytes.fromhex(min_entry), files))
            low, files, entry_count = ranges[-1].high, [uris[-1:] for uris in files], 0
        files[level_index].append(uri)
        entry_count += count
    return [*ranges, _KeyRange(low, b"\xff" * ENTRY.itemsize, files)]


def _merge_levels(keys: _KeyRange) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted entries of all levels in a key range, and a mask of those from the last level."""
    runs = [np.empty(0, _RAW_ENTRY)]
    from_last_level = [False]
    for level_number, uris in enumerate(keys.files, 1):
        for uri in uris:
            file_system, path = resolve_filesystem(uri)
            with pq.ParquetFile(path, filesystem=file_system) as file:
                entries = flatten_texts(
                    file.read(use_threads=False)["entry"].combine_chunks()
                )[0].view(_RAW_ENTRY)
            runs.append(
                entries[
                    slice(
                        *np.searchsorted(
                            entries, np.array([keys.low, keys.high], _RAW_ENTRY)
                        )
                    )
                ].copy()
            )
            from_last_level.append(level_number == len(keys.files))
    entries = np.concatenate(runs)
    # The stable sort detects the presorted runs and only has to merge them.
    order = np.argsort(entries, kind="stable")
    return (
        entries[order].view(ENTRY),
        np.repeat(from_last_level, [len(run) for run in runs])[order],
    )


def _find_candidates(keys: _KeyRange) -> pa.RecordBatch:
    """Find entries that share a prefix with a new entry, or might do so across a range boundary."""
    entries, is_new = _merge_levels(keys)
    group_bounds = run_bounds(entries["prefix"])
    at_boundary = np.isin(
        entries["prefix"][group_bounds[:-1]],
        np.array([keys.low, keys.high], ENTRY["prefix"]),
    )
    has_match = (np.diff(group_bounds) > 1) & np.logical_or.reduceat(
        is_new, group_bounds[:-1]
    )
    entries = entries[np.repeat(has_match | at_boundary, np.diff(group_bounds))]
    prefixes = binary_array(
        entries["prefix"].copy().view(np.uint8),
        PREFIX_BYTES * np.arange(len(entries) + 1),
    )
    numeric_columns = {
        name: entries[name].astype(ENTRY[name].newbyteorder("="))
        for name in ("key", "start", "end")
    }
    return pa.record_batch({"prefix": prefixes} | numeric_columns)
