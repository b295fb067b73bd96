"""Deduplication, outlier removal and null imputation for attribute tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsieve.columns import (
    CATEGORICAL_ATTRIBUTES,
    ISSUE_COLUMNS,
    NUMERIC_ATTRIBUTES,
    ROW_ID,
)
from claimsieve.functions.attributes import clip, issue_label
from claimsieve.operators.quantiles import quantiles, quartiles
from claimsieve.operators.wide_rows import value_counts
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Limits
from claimsieve.sources.storage import create_local_df, materialize

FillValues = Mapping[str, float | str]


def deduplicate_claims(claims_df: DataFrame, key_column: str = ROW_ID) -> DataFrame:
    """Deduplicate on all columns except ``key_column``, keeping the lowest key and adding a ``copies`` count."""
    dedup_columns = [name for name in claims_df.columns if name != key_column]
    return (
        claims_df.groupBy(*dedup_columns)
        .agg(expr(f"min({key_column}) AS {key_column}"), expr("count(*) AS copies"))
        .selectExpr(*claims_df.columns, "copies")
    )


def materialize_distinct_claims(claims_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize the claims for steps that read them several times."""
    return materialize(deduplicate_claims(claims_df).drop("copies"))


def decode_issue_codes(claims_df: DataFrame) -> DataFrame:
    """Replace issue codes with their labels, skipping columns that are missing or already strings."""
    encoded_columns = [
        name
        for name, dtype in claims_df.dtypes
        if name in ISSUE_COLUMNS and dtype != "string"
    ]
    return claims_df.withColumns({name: issue_label(name) for name in encoded_columns})


def compute_medians(claims_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column, omitting all-null columns."""
    return {
        name: median for name, (median,) in quantiles(claims_df, columns, [0.5]).items()
    }


def compute_modes(claims_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute each column's mode as a string, omitting all-null columns. Ties go to the first value in sort order."""
    counts_df = value_counts(claims_df, columns, "string").filter("value IS NOT NULL")
    return dict(
        counts_df.groupBy("column_name")
        .agg(expr("min(struct(-frequency, value)).value"))
        .collect()
    )


def compute_fill_values(claims_df: DataFrame) -> FillValues:
    """Compute the median of each numeric attribute and the mode of each categorical one."""
    medians, modes = run_concurrently(
        claims_df.sparkSession,
        [
            lambda: compute_medians(claims_df, NUMERIC_ATTRIBUTES),
            lambda: compute_modes(
                decode_issue_codes(claims_df), CATEGORICAL_ATTRIBUTES
            ),
        ],
    )
    return dict(sorted((medians | modes).items()))


def imputation_report(claims_df: DataFrame) -> DataFrame:
    """Return the null count and fill value for each attribute."""
    spark = claims_df.sparkSession
    null_counts_df = decode_issue_codes(claims_df).selectExpr(
        *(
            f"count_if({name} IS NULL) AS {name}"
            for name in NUMERIC_ATTRIBUTES + CATEGORICAL_ATTRIBUTES
        )
    )
    null_counts, fill_values = run_concurrently(
        spark, [null_counts_df.first, lambda: compute_fill_values(claims_df)]
    )
    return create_local_df(
        spark,
        [
            (name, null_counts[name], fill_values.get(name), None)
            for name in NUMERIC_ATTRIBUTES
        ]
        + [
            (name, null_counts[name], None, fill_values.get(name))
            for name in CATEGORICAL_ATTRIBUTES
        ],
        "column_name string, missing_count bigint, fill_number double, fill_text string",
    )


def fill_values_from_report(report_df: DataFrame) -> FillValues:
    """Extract the fill values from a saved ``imputation_report`` for use with ``clean_claims``."""
    rows = report_df.select("column_name", "fill_number", "fill_text").collect()
    return {
        name: value for name, *values in rows for value in values if value is not None
    }


def impute_nulls(claims_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with ``fill_values``. Numeric attributes are cast to double, since a median may be fractional."""
    cast_df = claims_df.withColumns(
        {name: expr(f"double({name})") for name in NUMERIC_ATTRIBUTES}
    )
    return cast_df.fillna(dict(fill_values)) if fill_values else cast_df


def clean_claims(
    claims_df: DataFrame, fill_values: FillValues, limits: Limits = DEFAULTS.limits
) -> DataFrame:
    """Decode issue codes, impute nulls, then clip claim value and product age. Rows are processed independently."""
    return impute_nulls(decode_issue_codes(claims_df), fill_values).withColumns(
        {
            "claim_value": clip("claim_value", *limits.claim_value),
            "product_age": clip("product_age", *limits.product_age),
        }
    )


def drop_outliers(claims_df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is strictly outside its IQR fences. Nulls are kept."""
    return claims_df.filter(
        f"NOT {quartiles(claims_df, [column])[column].is_outlier(column)}"
    )
