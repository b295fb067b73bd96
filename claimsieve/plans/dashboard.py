"""Jobs that build the tables for the fraud dashboard's analysis and insights pages."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.columns import ROW_ID
from claimsieve.operators import distributions, insights, segments
from claimsieve.operators.correlation import correlation_matrix
from claimsieve.operators.profiling import numeric_columns
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import output_folder, collect_to_local_df, write_tables
from claimsieve.sources.tables import read_table


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warranty")


def _numeric_correlations(claims: DataFrame) -> DataFrame:
    return correlation_matrix(claims, numeric_columns(claims.drop(ROW_ID)))


def write_value_box_plots(claims: DataFrame, folder: str) -> DataFrame:
    """Write ``claim_value_boxes`` and ``claim_value_outliers``, and return the former."""
    box_stats, outliers = distributions.box_plots(claims, "claim_value")
    tables = {"claim_value_boxes": box_stats, "claim_value_outliers": outliers}
    return write_tables(claims.sparkSession, tables, folder)["claim_value_boxes"]


def product_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraudulent claims by product type."""
    return segments.class_counts_by_value(_read_claims(spark, data_dir), "product_type")


def fraud_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by region, area and service centre."""
    return segments.segment_rates(_read_claims(spark, data_dir))


def category_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class breakdown for each value of the categorical columns."""
    return segments.category_shares(_read_claims(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of claim value, product age and call minutes."""
    return distributions.histograms(_read_claims(spark, data_dir))


def claim_value_boxes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute per-class box plot statistics for claim value.

    Writes the statistics to ``claim_value_boxes`` and rows beyond the whiskers to ``claim_value_outliers``.
    """
    return write_value_box_plots(
        _read_claims(spark, data_dir), output_folder(spark, out_dir)
    )


def claim_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class kernel density estimates of claim value for the violin plot."""
    return distributions.kernel_densities(_read_claims(spark, data_dir), "claim_value")


def scatter_sample(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample claims for the scatter plot of product age against claim value."""
    return distributions.scatter_points(
        _read_claims(spark, data_dir), settings.reports.scatter_fraction, settings.seed
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix for the numeric columns of the raw claims."""
    return _numeric_correlations(_read_claims(spark, data_dir))


def high_risk_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service centres whose fraud rate exceeds the overall rate."""
    return segments.centres_above_overall_rate(_read_claims(spark, data_dir))


def centre_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify service centres by fraud rate and rank them by fraud volume."""
    return segments.centre_matrix(_read_claims(spark, data_dir))


def early_warning_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new claims whose value exceeds the mean value of fraudulent claims."""
    new_claims = read_table(spark, data_dir, "new_claims").select(
        "intake_id", "service_centre", "claim_value"
    )
    return insights.early_warnings(_read_claims(spark, data_dir), new_claims)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the analysis page from a single snapshot of the claims and return its summary KPIs.

    Writes one table per chart under ``overview``.
    """
    claims = _read_claims(spark, data_dir)
    folder = f"{output_folder(spark, out_dir)}/overview"
    tables = {
        "class_histograms": lambda: distributions.histograms(claims),
        "numeric_correlations": _numeric_correlations(claims),
        "headline": segments.summary_kpis(claims),
        "class_counts": segments.class_counts(claims),
        "product_class_counts": segments.class_counts_by_value(claims, "product_type"),
        "fraud_rates_by_segment": segments.segment_rates(claims),
        "scatter_sample": distributions.scatter_points(
            claims, settings.reports.scatter_fraction, settings.seed
        ),
    }
    written_tables, _ = run_concurrently(
        spark,
        [
            lambda: write_tables(spark, tables, folder),
            lambda: write_value_box_plots(claims, folder),
        ],
    )
    return written_tables["headline"]


def business_insights(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the insights page and return its findings.

    Writes ``findings``, ``recommendations`` and ``centre_risk_matrix`` under ``insights``.
    """
    claims = _read_claims(spark, data_dir)
    findings = collect_to_local_df(
        insights.summarize_findings(claims, settings.reports.detection_rate)
    )
    tables = {
        "findings": findings,
        "recommendations": insights.recommended_actions(findings),
        "centre_risk_matrix": segments.centre_matrix(claims),
    }
    write_tables(spark, tables, f"{output_folder(spark, out_dir)}/insights")
    return findings
