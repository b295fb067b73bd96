"""Split an ordered corpus into contiguous, size-balanced shards using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from claimsieve.llm.staging import (
    Corpus,
    broadcast_if_small,
    or_empty,
    store,
    materialize_result,
)
from claimsieve.operators.lookups import get_shuffle_partitions
from claimsieve.sources.storage import write_table

# Bytes used by a document's id in a shard, in addition to its text.
RECORD_OVERHEAD = 8


def record_size(text: Column | str) -> Column:
    return octet_length(or_empty(text)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, size: Column, order_by: Sequence[str], shard_count: int
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based position within the shard.

    The cumulative size of the sorted rows is split into equal ranges, and each row is assigned to the
    shard containing its midpoint. A shard's size therefore differs from the mean by at most the largest
    row size, and a shard can only be empty next to a row larger than that mean. Nulls sort first, ties
    and duplicate rows get adjacent positions in arbitrary order, and sizes that are null or below 1 are
    treated as 1. Empty input yields empty output.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = df.select(
        struct("*").alias("row"), greatest(size.cast("long"), lit(1)).alias("size")
    )
    shard = expr(
        f"int(CAST(2 * size_before + size AS decimal(20, 0)) * {shard_count} div (2 * total_size))"
    )
    sharded_df = materialize_result(
        df.sparkSession,
        lambda: _with_prefix_sums(sized_df, order_by).select(
            "row", "rank", shard.alias("shard")
        ),
    )
    first_ranks = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", expr("rank - first_rank"))
    )
    return (
        sharded_df.join(broadcast(first_ranks), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, path: str, shard_count: int) -> DataFrame:
    """Overwrite the table at ``path`` with the documents, partitioned by shard and ordered by ``doc_id``."""
    corpus = Corpus.of(docs)
    sizes = corpus.select("doc_id", "text").select(
        "key", "doc_id", record_size("text").alias("size")
    )
    assignments = store(
        assign_shards(sizes, col("size"), ["doc_id", "key"], shard_count).select(
            "key", "shard", "slot"
        )
    )
    document = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    sharded_df = (
        corpus.rows.join(broadcast_if_small(assignments), "key")
        .select(document.alias("row"))
        .select("row.*")
    )
    return write_table(
        sharded_df.orderBy("shard", "slot"), path, partition_by=["shard"]
    )


def _with_prefix_sums(sized_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the global ``rank``, the exclusive prefix sum ``size_before`` and the ``total_size``.

    Sums are computed within each range partition, and only the partition totals are combined globally.
    The partitions are materialized because their sampled boundaries could change on recomputation.
    """
    num_partitions = get_shuffle_partitions(sized_df)
    sort_columns = [*(col("row")[name] for name in order_by), col("serial")]
    numbered_df = store(sized_df.withColumn("serial", monotonically_increasing_id()))
    partitioned_df = store(
        numbered_df.repartitionByRange(num_partitions, *sort_columns).withColumn(
            "part", spark_partition_id()
        )
    )

    totals = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        zeroifnull(F.sum("size").over(preceding_window)).alias("size_offset"),
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rank_offset"),
        F.sum("size").over(Window.partitionBy()).alias("total_size"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.repartitionById(num_partitions, "part")
        .join(broadcast(offsets), "part")
        .withColumns(
            {
                "size_before": col("size_offset")
                + F.sum("size").over(running_window)
                - col("size"),
                "rank": col("rank_offset") + count("*").over(running_window) - 1,
            }
        )
    )
