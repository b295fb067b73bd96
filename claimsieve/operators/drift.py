"""Attribute drift between the training claims and new claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimsieve.columns import ATTRIBUTES
from claimsieve.functions.numbers import double_sql
from claimsieve.operators.quantiles import values_at_ranks
from claimsieve.operators.wide_rows import value_counts
from claimsieve.sources.storage import create_local_df

# These attributes are binned by training decile; the others get one bin per training value.
BINNED_ATTRIBUTES = ("claim_value", "product_age", "call_details")
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def _deciles(claims: DataFrame) -> Mapping[str, Sequence[float]]:
    """Return the distinct deciles of each binned attribute.

    Decile k (1 to 9) is the smallest value with at least k tenths of the values at or below it.
    """

    def get_decile_ranks(count: int) -> list[int]:
        return [(k * count - 1) // 10 for k in range(1, 10)]

    quantiles = values_at_ranks(claims, BINNED_ATTRIBUTES, get_decile_ranks)
    return {
        name: sorted(set(ranked.at.values()))
        for name, ranked in zip(BINNED_ATTRIBUTES, quantiles, strict=True)
    }


def stability_report(
    training_df: DataFrame, new_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the null counts, unseen-value count and population stability index (PSI) of each attribute.

    Nulls get their own bin, and all values unseen in training share one bin. ``psi`` and ``drifted``
    are null if either DataFrame is empty.
    """
    bin_exprs = {
        name: expr(
            " + ".join(
                [
                    f"nvl2({name}, 0, NULL)",
                    *(f"int({name} > {double_sql(edge)})" for edge in edges),
                ]
            )
        )
        for name, edges in _deciles(training_df).items()
    }
    training_total = training_df.count()
    new_total = new_df.count()

    def build_psi_term(training_count: str, new_count: str) -> str:
        expected = f"greatest({training_count} / {max(training_total, 1)}, {double_sql(MIN_BIN_SHARE)})"
        actual = (
            f"greatest({new_count} / {max(new_total, 1)}, {double_sql(MIN_BIN_SHARE)})"
        )
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    combined = training_df.selectExpr(*ATTRIBUTES, "false AS is_new").union(
        new_df.selectExpr(*ATTRIBUTES, "true AS is_new")
    )
    bins = (
        value_counts(combined.withColumns(bin_exprs), ATTRIBUTES, "string", ["is_new"])
        .groupBy("column_name", "value")
        .agg(
            expr("sum(IF(is_new, 0, frequency)) AS before"),
            expr("sum(IF(is_new, frequency, 0)) AS after"),
        )
    )
    # Empty bins guarantee an output row for every attribute without affecting the totals.
    empty_bins = create_local_df(
        training_df.sparkSession,
        [(name, None, 0, 0) for name in ATTRIBUTES],
        bins.schema.toDDL(),
    )
    is_unseen = expr("before = 0 AND value IS NOT NULL") & ~col("column_name").isin(
        *BINNED_ATTRIBUTES
    )
    totals = (
        bins.unionByName(empty_bins)
        .withColumn("is_unseen", is_unseen)
        .groupBy("column_name")
        .agg(
            expr("sum(IF(value IS NULL, before, 0)) AS training_missing"),
            expr("sum(IF(value IS NULL, after, 0)) AS new_missing"),
            expr("sum(IF(is_unseen, after, 0)) AS unseen_claims"),
            expr(f"sum(IF(is_unseen, 0, {build_psi_term('before', 'after')})) AS psi"),
        )
    )
    psi = (
        f"psi + {build_psi_term('0', 'unseen_claims')}"
        if training_total and new_total
        else double_sql(None)
    )
    return totals.withColumn("psi", expr(psi)).withColumn(
        "drifted", col("psi") >= threshold
    )
