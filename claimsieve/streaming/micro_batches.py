"""Micro-batch processing with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same ID and rows. All writes here are
idempotent: they rely only on state from earlier batches and overwrite their own batch's previous output.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from claimsieve.settings import StreamSettings
from claimsieve.sources.storage import (
    exists,
    create_local_df,
    materialize,
    scratch_scope,
    write_table,
)

MICROS_PER_HOUR = 3_600_000_000
# Maximum number of range predicates used to cover a batch's event times.
TIME_RANGES = 37


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    settings: StreamSettings,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, blocking until the query ends or is stopped."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write a batch to its own ``batch_id`` partition of ``table`` and read it back."""
    return write_table(rows, f"{table}/batch_id={batch_id}")


def read_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from ``table``, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_local_df(spark, [], schema)
    if not exists(spark, table):
        return empty_df
    return spark.read.schema(schema).parquet(table).select(*empty_df.columns)


@dataclass(frozen=True)
class LevelledLog:
    """An LSM-style log of micro-batches, stored in a logarithmic number of sorted tables.

    After n batches, the table ``level=k`` is active if bit k of n is set, and holds 2**k batches. Each
    new batch is merged with all lower levels into the lowest inactive level. Active levels are never
    overwritten, so retries are safe, and levels are reused, so no cleanup is needed.
    """

    folder: str
    schema: str
    order_by: Sequence[str]

    def _read(self, spark: SparkSession, levels: Sequence[int]) -> DataFrame:
        paths = [f"{self.folder}/level={level}" for level in levels]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], self.schema)
        )

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``. Filters on the leading sort column skip most of each level."""
        return self._read(
            spark,
            [level for level in range(batch_id.bit_length()) if batch_id >> level & 1],
        )

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch, optionally using ``compact`` to drop superseded rows when merging levels."""
        level = (~batch_id & (batch_id + 1)).bit_length() - 1
        lower_levels_df = self._read(rows.sparkSession, range(level))
        merged_df = lower_levels_df.unionByName(rows.select(*lower_levels_df.columns))
        if compact and level:
            merged_df = compact(merged_df)
        write_table(merged_df.orderBy(*self.order_by), f"{self.folder}/level={level}")


@dataclass(frozen=True)
class DeliveryLog:
    """A log of delivered IDs, sorted by event time, used to deduplicate across batches.

    A redelivered record has the same event time as the original, so each batch is checked only
    against the time ranges it covers instead of the full history.
    """

    folder: str
    id_column: str
    time_column: str

    @property
    def _log(self) -> LevelledLog:
        schema = f"{self.time_column} bigint, {self.id_column} bigint"
        return LevelledLog(self.folder, schema, [self.time_column, self.id_column])

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch, drop rows delivered in earlier batches, and materialize the result."""
        deduped_df = materialize(batch_df.distinct())
        if batch_id == 0:
            return deduped_df
        return materialize(
            deduped_df.join(
                self.possible_originals(deduped_df, batch_id), self.id_column, "anti"
            )
        )

    def possible_originals(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier deliveries within the time and ID ranges of ``rows``. Hourly buckets isolate late rows."""
        entries_df = self._entries(rows)
        bound_exprs = [
            agg_func(name) for name in entries_df.columns for agg_func in (F.min, F.max)
        ]
        buckets = entries_df.groupBy(
            expr(f"pmod({self.time_column} DIV {MICROS_PER_HOUR}, {TIME_RANGES})")
        )
        predicates = [
            col(self.time_column).between(min_time, max_time)
            & col(self.id_column).between(min_id, max_id)
            for _, min_time, max_time, min_id, max_id in buckets.agg(
                *bound_exprs
            ).collect()
        ]
        return self._log.before(rows.sparkSession, batch_id).filter(
            reduce(operator.or_, predicates, lit(False))
        )

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Record the rows as delivered. Idempotent for a given batch."""
        self._log.add(self._entries(rows), batch_id)

    def _entries(self, rows: DataFrame) -> DataFrame:
        # Parquet stores min/max statistics for integers, but not for Spark's default INT96 timestamps.
        return rows.select(
            unix_micros(self.time_column).alias(self.time_column), self.id_column
        )
