"""Running totals and ranks over datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    lit,
    row_number,
    spark_partition_id,
)

from claimsieve.sources.storage import materialize


def running_totals(
    df: DataFrame,
    *,
    group_by: Sequence[str] = (),
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and the group's ``total_<measure>``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly, regardless of group skew. Only the per-partition sums go through a single task, which
    produces an offset row for each partition with the sum of all preceding ones. The partitions are
    materialized because their sampled boundaries could change on recomputation.

    ``order_by`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group_by]
    partition_sums_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(f"_{name}") for name in measures)
    )

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partition_sums_df.select(
        *partition_keys,
        lit(True).alias("_opening"),
        *(F.sum(f"_{name}").over(preceding_window).alias(name) for name in measures),
        *(
            F.sum(f"_{name}").over(full_window).alias(f"total_{name}")
            for name in measures
        ),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(asc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # There is one file per range partition. Hash partitioning on the id would send several to the same task.
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(max(len(partitioned_df.inputFiles()), 1), "_slice")
        .withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in measures}
            | {
                f"total_{name}": first(f"total_{name}").over(running_window)
                for name in measures
            }
        )
        .filter("_opening IS NULL")
        .withColumns(
            {name: col(name).cast(df.schema[name].dataType) for name in measures}
        )
        .drop("_slice", "_opening")
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows in order, with a 1-based rank in ``rank_col``.

    Each task keeps only its local top ``n`` rows, which avoids a global sort of the full input.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        rank_col, row_number().over(Window.orderBy(*order_by))
    ).orderBy(rank_col)
