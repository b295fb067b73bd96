"""Fraud counts and rates by segment for labelled claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, when

from claimsieve.columns import IS_LABELLED, ISSUE_COLUMNS, LABEL
from claimsieve.functions.attributes import bucketize
from claimsieve.functions.numbers import double_sql, rounded_ratio
from claimsieve.operators.cleaning import decode_issue_codes
from claimsieve.operators.wide_rows import unpivot_as_strings, value_counts
from claimsieve.sources.storage import collect_to_local_df

# Decimal places shown for each dimension of the fraud rate charts.
RATE_DECIMAL_PLACES = {"region": 3, "area": 2, "service_centre": 3}
# The columns whose categories are charted by class.
SHARE_COLUMNS = (
    "region",
    "state",
    "city",
    "area",
    "consumer_profile",
    "purchased_from",
    "purpose",
    "service_centre",
    *ISSUE_COLUMNS,
)
# Inclusive upper bound of the fraud rate for each service centre risk level.
CENTRE_GRADES = {"Low": 0.05, "Medium": 0.15, "High": 1}


def label_count_aggs() -> list[Column]:
    """Return the aggregate expressions ``total_claims`` (labelled claims only) and ``fraud_count``."""
    return [
        expr(f"count_if({IS_LABELLED}) AS total_claims"),
        expr("count_if(fraud = 1) AS fraud_count"),
    ]


def summary_kpis(claims_df: DataFrame) -> DataFrame:
    """Return a single row of KPIs. The fraud rate's denominator includes unlabelled claims."""
    return claims_df.selectExpr(
        "count(*) AS total_claims",
        "count_if(fraud = 1) AS fraud_claims",
        "count_if(fraud = 0) AS legitimate_claims",
        "try_divide(100 * count_if(fraud = 1), count(*)) AS fraud_rate_pct",
        "avg(claim_value) AS avg_claim_value",
    )


def class_counts(claims_df: DataFrame) -> DataFrame:
    return (
        claims_df.filter(IS_LABELLED)
        .groupBy(LABEL)
        .agg(expr("count(*) AS claim_count"))
    )


def class_counts_by_value(claims_df: DataFrame, column: str) -> DataFrame:
    """Count legitimate and fraudulent claims for each non-null value of ``column``."""
    return (
        claims_df.filter(f"{IS_LABELLED} AND {column} IS NOT NULL")
        .groupBy(column)
        .agg(
            expr("count_if(fraud = 0) AS legitimate_claims"),
            expr("count_if(fraud = 1) AS fraud_claims"),
        )
    )


def segment_rates(
    claims_df: DataFrame, decimal_places: Mapping[str, int] = RATE_DECIMAL_PLACES
) -> DataFrame:
    """Compute the fraud rate per segment of each dimension, and the mean claim value by area, in one scan."""
    rate_exprs = [
        when(
            col("dimension") == dimension,
            rounded_ratio(
                "fraud_count", "total_claims", scale + 1, scale, half_even=True
            ),
        )
        for dimension, scale in decimal_places.items()
    ]
    return (
        unpivot_as_strings(claims_df, list(decimal_places), [LABEL, "claim_value"])
        .groupBy(expr("column_name AS dimension"), expr("value AS segment"))
        .agg(*label_count_aggs(), expr("avg(claim_value) AS mean_value"))
        .withColumns(
            {
                "fraud_rate": coalesce(*rate_exprs),
                "avg_claim_value": expr(
                    "IF(dimension = 'area', round(mean_value, 2), NULL)"
                ),
            }
        )
        .drop("mean_value")
    )


def category_shares(
    claims_df: DataFrame, columns: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Count claims by column, category and class, with their share of the column's non-null rows."""
    labelled_df = decode_issue_codes(claims_df.filter(IS_LABELLED))
    non_null_counts_df = labelled_df.selectExpr(
        *(f"count({name}) AS {name}" for name in columns)
    )
    totals_df = collect_to_local_df(
        non_null_counts_df.unpivot([], list(columns), "column_name", "total")
    )
    return (
        value_counts(labelled_df, columns, "string", [LABEL])
        .filter("value IS NOT NULL")
        .join(broadcast(totals_df), "column_name")
        .selectExpr(
            "column_name",
            "value AS category",
            LABEL,
            "frequency AS claim_count",
            "frequency / total AS claim_share",
        )
    )


def centres_above_overall_rate(claims_df: DataFrame) -> DataFrame:
    """Return the service centres whose fraud rate exceeds that of the whole table, highest first."""
    overall_rate = claims_df.selectExpr(
        "try_divide(count_if(fraud = 1), count(*))"
    ).first()[0]
    return (
        claims_df.filter(f"{IS_LABELLED} AND service_centre IS NOT NULL")
        .groupBy("service_centre")
        .agg(*label_count_aggs())
        .selectExpr(
            "*",
            "fraud_count / total_claims AS fraud_rate",
            f"{double_sql(overall_rate)} AS overall_rate",
        )
        .filter("fraud_rate > overall_rate")
        .orderBy(desc("fraud_rate"), "service_centre")
    )


def centre_matrix(claims_df: DataFrame) -> DataFrame:
    """Return each centre's fraud rate, claim values and risk level, by descending risk score (rate * volume)."""
    return (
        claims_df.filter("service_centre IS NOT NULL")
        .groupBy("service_centre")
        .agg(
            *label_count_aggs(),
            expr("round(avg(claim_value), 3) AS avg_claim_value"),
            expr("round(coalesce(sum(claim_value), 0D), 3) AS total_claim_value"),
        )
        .withColumn(
            "fraud_rate",
            rounded_ratio("fraud_count", "total_claims", 4, 3, half_even=True),
        )
        .select(
            "service_centre",
            "total_claims",
            "fraud_count",
            "fraud_rate",
            "avg_claim_value",
            "total_claim_value",
            expr(
                "CAST(bround(fraud_rate * total_claims, 2) AS DECIMAL(18, 2)) AS risk_score"
            ),
            bucketize("fraud_rate", CENTRE_GRADES).alias("risk_level"),
        )
        .orderBy(desc("risk_score"), "service_centre")
    )
