"""Per-class distributions of numeric attributes, used as chart data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from claimsieve.columns import CLASSES, IS_LABELLED, LABEL, ROW_ID
from claimsieve.functions.randomness import uniform
from claimsieve.operators.quantiles import QUARTILES, quartiles
from claimsieve.sources.storage import create_local_df, collect_to_local_df

# The number of histogram bins per charted column, and the number of points per density curve.
HISTOGRAM_BINS = {"claim_value": 30, "product_age": 20, "call_details": 30}
DENSITY_POINTS = 100
# Density estimation groups values into this many bins per bandwidth, each represented by its mean.
BINS_PER_BANDWIDTH = 64


def _labelled_values(claims_df: DataFrame, column: str) -> DataFrame:
    return claims_df.filter(f"{IS_LABELLED} AND {column} IS NOT NULL")


def histograms(
    claims_df: DataFrame, bins_by_column: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Count claims by column, class and bin, omitting empty bins. Both classes share a column's equal-width bins."""
    double_columns = [expr(f"double({name}) AS {name}") for name in bins_by_column]
    values_df = (
        claims_df.filter(IS_LABELLED)
        .unpivot(LABEL, double_columns, "column_name", "value")
        .dropna()
    )
    bin_count_sql = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in bins_by_column.items()
    )
    ranges_df = collect_to_local_df(
        values_df.groupBy("column_name").agg(
            expr("min(value) AS low"),
            expr("max(value) - min(value) AS span"),
            expr(f"CASE column_name {bin_count_sql} END AS bins"),
        )
    )
    bin_index_sql = "int(IF(span = 0, 0, least(floor((value - low) * bins / span), bins - 1))) AS bin_no"
    return (
        values_df.join(broadcast(ranges_df), "column_name")
        .groupBy(*ranges_df.columns, LABEL, expr(bin_index_sql))
        .count()
        .selectExpr(
            "column_name",
            LABEL,
            "bin_no",
            "low + bin_no * span / bins AS bin_start",
            "low + (bin_no + 1) * span / bins AS bin_end",
            "count AS claim_count",
        )
    )


def box_plots(claims_df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Return per-class box plot statistics for ``column``, and the outlier rows outside their class's IQR fences."""
    values_df = _labelled_values(claims_df, column)
    class_exprs = [f"IF({LABEL} = {label}, {column}, NULL)" for label in CLASSES]
    quartiles_by_class = dict(
        zip(CLASSES, quartiles(values_df, class_exprs).values(), strict=True)
    )
    is_outlier = " OR ".join(
        f"({LABEL} = {label} AND {stats.is_outlier(column)})"
        for label, stats in quartiles_by_class.items()
    )
    quartiles_df = create_local_df(
        claims_df.sparkSession,
        [(label, *stats) for label, stats in quartiles_by_class.items()],
        f"{LABEL} int, q1 double, median_value double, q3 double",
    )
    box_stats_df = (
        values_df.groupBy(LABEL)
        .agg(
            expr("count(*) AS value_count"),
            expr(f"min(IF({is_outlier}, NULL, {column})) AS lower_whisker"),
            expr(f"max(IF({is_outlier}, NULL, {column})) AS upper_whisker"),
            expr(f"count_if({is_outlier}) AS outlier_count"),
        )
        .join(broadcast(quartiles_df), LABEL)
        .select(
            LABEL,
            "value_count",
            *QUARTILES,
            "lower_whisker",
            "upper_whisker",
            "outlier_count",
        )
    )
    return box_stats_df, values_df.filter(is_outlier).select(ROW_ID, LABEL, column)


def kernel_densities(
    claims_df: DataFrame, column: str, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``column`` for each class, using Scott's rule for the bandwidth.

    The grid extends two bandwidths beyond the minimum and maximum. Kernels are evaluated per bin of
    nearly equal values instead of per row, which changes the result by much less than 1%.
    """
    values_df = _labelled_values(claims_df, column).selectExpr(
        LABEL, f"double({column}) AS value"
    )
    grids_df = collect_to_local_df(
        values_df.groupBy(LABEL)
        .agg(
            expr("stddev_samp(value) * pow(count(*), -0.2) AS bandwidth"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .filter("low < high")
        .selectExpr(
            LABEL,
            "bandwidth",
            "low - 2 * bandwidth AS start",
            f"(high - low + 4 * bandwidth) / {num_points - 1} AS step",
        )
    )
    binned_df = (
        values_df.join(broadcast(grids_df), LABEL)
        .groupBy(
            *grids_df.columns,
            expr(f"floor((value - start) / bandwidth * {BINS_PER_BANDWIDTH})"),
        )
        .agg(expr("count(*) AS weight"), expr("avg(value) AS centre"))
    )
    kernel_sql = f"exp(-0.5 * pow(({column} - centre) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    return (
        binned_df.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .withColumn(column, expr("start + point_no * step"))
        .groupBy(LABEL, "point_no", column)
        .agg(expr(f"sum(weight * {kernel_sql}) / sum(weight) AS density"))
    )


def scatter_points(
    claims_df: DataFrame,
    fraction: float,
    seed: int,
    axis_columns: Sequence[str] = ("product_age", "claim_value", "call_details"),
) -> DataFrame:
    """Return a deterministic sample of the labelled claims with no nulls in ``axis_columns``."""
    eligible_df = (
        claims_df.filter(IS_LABELLED)
        .dropna(subset=list(axis_columns))
        .select(ROW_ID, *axis_columns, LABEL)
    )
    return eligible_df.filter(uniform(seed, "scatter", ROW_ID) < fraction)
