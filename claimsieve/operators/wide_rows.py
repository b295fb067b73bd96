"""Helpers for transforming and aggregating wide DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with all columns of each row evaluated before downstream operators see it.

    Whole-stage codegen fuses consecutive operators into one Java method, and the JVM does not JIT-compile
    methods over 8000 bytes, which makes wide transformations three times slower. A generator starts a new
    method. It also blocks predicate pushdown, so filters never re-evaluate expensive columns.
    """
    return df.selectExpr("inline(array(struct(*)))")


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*id_cols, column_name, value)`` row per non-null value, cast to string."""
    value_exprs = [expr(f"string({name}) AS {name}") for name in columns]
    return df.unpivot(list(id_cols), value_exprs, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def unpivot_and_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    group_by: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Unpivot ``columns`` and aggregate by ``column_name`` and ``group_by`` in one scan.

    Values are cast to ``data_type`` and exposed as the ``value`` column.
    """
    values_sql = ", ".join(f"CAST({name} AS {data_type})" for name in columns)
    names_sql = ", ".join(f"'{name}'" for name in columns)
    # Group by column index, which hashes faster, and map it back to the name afterwards.
    return (
        df.selectExpr(
            *(name for name in group_by if name != "value"),
            f"posexplode(array({values_sql})) AS (column_name, value)",
        )
        .groupBy("column_name", *group_by)
        .agg(*map(expr, agg_exprs))
        .withColumn("column_name", expr(f"array({names_sql})[column_name]"))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(column_name, *group_by, value, frequency)`` for each distinct value, including null."""
    return unpivot_and_aggregate(
        df, columns, data_type, [*group_by, "value"], "count(*) AS frequency"
    )
