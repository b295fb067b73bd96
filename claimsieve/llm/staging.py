"""Helpers for staging intermediate tables in corpus jobs and joining results back to the documents."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from claimsieve.operators import lookups
from claimsieve.sources.storage import materialize, scratch_path, scratch_scope

# Maximum Arrow batch size sent to a Python task. Spark's default is 64 MB, and the JVM and the
# worker each hold several off-heap copies of a batch.
BATCH_BYTES = 4 * 2**20


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session option, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it commits."""
    return session_option(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` on shared storage to truncate its lineage, and clean up its shuffle files."""
    spark = df.sparkSession
    with shuffle_cleanup_scope(spark), session_option(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    ):
        return materialize(df, path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return store(compute(), path)


def broadcast_if_small(
    materialized_df: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the size limit; otherwise joins shuffle it.

    ``extra_bytes`` is the per-row size beyond a few numeric columns. Materializing also helps large tables:
    Spark splits skewed keys when joining a stored table, but not when joining an aggregate on the same key.
    """
    row_bytes = (
        lit(lookups.ROW_BYTES)
        if extra_bytes is None
        else zeroifnull(extra_bytes) + lookups.ROW_BYTES
    )
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= lookups.BROADCAST_BYTES
        else materialized_df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def random_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Return a deterministic hash bucket from 0 to ``num_buckets`` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


@dataclass(frozen=True)
class Corpus:
    """Documents represented as a unique numeric ``key`` and a ``document`` struct of the original columns.

    Operators work on keys and join their results back, which avoids collisions with the caller's
    column names.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_column: str = "doc_id") -> "Corpus":
        """Use the ids as keys, or store a copy with surrogate keys if any are null, duplicated or non-numeric."""
        nested_df = docs.select(struct("*").alias("document"))
        keyed_df = nested_df.withColumn(
            "key", col("document")[id_column].try_cast("long")
        )
        if (
            keyed_df.groupBy("key").count().filter("count > 1 OR key IS NULL").count()
            == 0
        ):
            return cls(keyed_df)
        return cls(store(nested_df.withColumn("key", monotonically_increasing_id())))

    def select(self, *names: str) -> DataFrame:
        """Select the key and the named document columns."""
        return self.rows.select(
            "key", *(col("document")[name].alias(name) for name in names)
        )

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the original documents whose ``key`` is not in ``excluded_keys``."""
        return self._filtered(excluded_keys, "anti").select("document.*")

    def among(self, included_keys: DataFrame) -> "Corpus":
        """Return the subset of the corpus whose ``key`` is in ``included_keys``."""
        return Corpus(self._filtered(included_keys, "semi"))

    def _filtered(self, keys: DataFrame, how: str) -> DataFrame:
        """Join against an exact bitmap of the keys, packed 64 per row.

        The bitmap never has more rows than ``keys``. With consecutive ids, up to 64 times as many keys
        fit in a broadcast, which avoids shuffling the texts.
        """
        word_sql = "shiftright(key, 6)"
        bit_sql = "int(key & 63)"
        bitmap = keys.groupBy(expr(f"{word_sql} AS word")).agg(
            expr(f"bit_or(shiftleft(1L, {bit_sql})) AS bits")
        )
        join_condition = expr(f"{word_sql} = word AND getbit(bits, {bit_sql}) = 1")
        return self.rows.join(broadcast_if_small(store(bitmap)), join_condition, how)
