"""Versioned storage for replacing saved state without exposing partial writes or requiring deletes."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsieve.sources.storage import (
    resolve_hadoop_path,
    publishing,
    read_manifest,
    write_table,
)

_PUBLISHED = "_published"

_locks: dict[str, threading.RLock] = {}


def folder_lock(folder: str) -> threading.RLock:
    """Return the lock that serializes check-then-create operations on ``folder`` within one application."""
    return _locks.setdefault(folder, threading.RLock())


def _list_published_versions(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{_PUBLISHED}")
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique version folder and publish it as the ``current_version`` on success.

    Publishing creates one empty marker file, which is atomic on any file system. Concurrent writers
    are therefore safe, and readers can keep using the version they loaded.
    """
    version = f"{len(_list_published_versions(spark, folder)) + 1:06d}-{uuid.uuid4().hex[:12]}"
    yield f"{folder}/{version}"
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{_PUBLISHED}/{version}")
    fs.create(marker_path).close()


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if there is none."""
    versions = _list_published_versions(spark, folder)
    return f"{folder}/{versions[-1]}" if versions else folder


def is_saved(spark: SparkSession, folder: str) -> bool:
    return read_manifest(spark, current_version(spark, folder)) is not None


@dataclass(frozen=True)
class Generation:
    number: int
    rows: DataFrame
    notes: dict


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that alternates writes between two slots, with each generation derived from the previous one.

    A failed write leaves the previous generation intact, and at most two generations are stored
    at any time.
    """

    spark: SparkSession
    folder: str

    def _slot(self, number: int) -> str:
        return f"{self.folder}/slot={number % 2}"

    def latest(self, before: float = float("inf")) -> Generation | None:
        """Return the latest committed generation numbered below ``before``, or None if there is none."""
        manifests = (
            read_manifest(self.spark, self._slot(number)) for number in range(2)
        )
        committed = [
            manifest
            for manifest in manifests
            if manifest and manifest["number"] < before
        ]
        if not committed:
            return None
        latest = max(committed, key=lambda manifest: manifest["number"])
        reader = self.spark.read.schema(StructType.fromJson(latest["schema"]))
        return Generation(
            latest["number"],
            reader.parquet(f"{self._slot(latest['number'])}/rows"),
            latest["notes"],
        )

    def write(self, rows: DataFrame, number: int, **notes: object) -> DataFrame:
        """Write a generation and read it back. ``number`` must be the latest generation number or the next one."""
        with publishing(self.spark, self._slot(number)) as manifest:
            manifest.update(number=number, schema=rows.schema.jsonValue(), notes=notes)
            return write_table(rows, f"{self._slot(number)}/rows")
