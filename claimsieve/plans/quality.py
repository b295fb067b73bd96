"""Jobs that load, profile and clean the labelled claims."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimsieve.columns import LABEL, LABELLED_TYPES, NUMERIC_ATTRIBUTES, ROW_ID
from claimsieve.operators import cleaning, profiling
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import csv_exports
from claimsieve.sources.storage import (
    materialize,
    output_folder,
    scratch_scope,
    write_json_document,
    write_table,
    write_tables,
)
from claimsieve.sources.tables import repartition_if_small, read_table

log = logging.getLogger(__name__)


def load_warranty_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse CSV exports into typed claims, from ``csv_path`` if given or else the raw lines in ``warranty_csv``.

    Lines in the table use the default column order. Files may use any order, as their columns are
    matched case-insensitively by header name. Writes ``csv_claims``, and ``csv_quarantine`` with the
    file, line number and rejection reason of each malformed line.
    """
    folder = output_folder(spark, out_dir)
    with scratch_scope(spark):
        if csv_path:
            lines = repartition_if_small(csv_exports.read_lines(spark, csv_path))
            parsed = csv_exports.parse_by_header(
                lines, LABELLED_TYPES, ignore_case=True
            )
        else:
            parsed = csv_exports.parse_lines(
                repartition_if_small(read_table(spark, data_dir, "warranty_csv"))
            )
        claims, malformed = csv_exports.sort_out(parsed)
        tables = {
            "csv_claims": claims.select("line_id", *LABELLED_TYPES),
            "csv_quarantine": malformed,
        }
        return write_tables(spark, tables, folder)["csv_claims"]


def write_quality_report(
    claims: DataFrame, folder: str, deduplicated: DataFrame | None = None
) -> DataFrame:
    """Write ``quality_report`` for labelled claims, including each column's type."""
    report = profiling.quality_report(claims.drop(ROW_ID), LABEL, deduplicated)
    return write_table(report, f"{folder}/quality_report")


def data_quality_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count data quality issues in the raw claims before any fitting or training.

    Writes ``quality_report``.
    """
    claims = read_table(spark, data_dir, "warranty")
    return write_quality_report(claims, output_folder(spark, out_dir)).drop(
        "column_type"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the numeric attributes and label."""
    return profiling.describe(
        read_table(spark, data_dir, "warranty"), [*NUMERIC_ATTRIBUTES, LABEL]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single scan, approximating the expensive statistics."""
    claims = read_table(spark, data_dir, "warranty").drop(ROW_ID)
    return profiling.estimated_profile(claims, with_quartiles=NUMERIC_ATTRIBUTES)


def drop_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims, keeping the first row of each group along with its occurrence count."""
    return cleaning.deduplicate_claims(read_table(spark, data_dir, "warranty"))


def fit_fill_values(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute each attribute's imputation value from the deduplicated claims.

    Writes ``fill_values``.
    """
    deduplicated = cleaning.materialize_distinct_claims(
        read_table(spark, data_dir, "warranty")
    )
    report = cleaning.imputation_report(deduplicated).coalesce(1)
    return write_table(report, f"{output_folder(spark, out_dir)}/fill_values")


def clean_warranty(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate claims, decode issue codes, impute missing values and enforce the value and age limits.

    Writes the number of removed duplicates to ``cleaning_report.json``.
    """
    with_counts = materialize(drop_duplicate_claims(spark, data_dir))
    totals = with_counts.selectExpr(
        "count(*) AS rows_kept", "nvl(sum(copies - 1), 0) AS duplicates_removed"
    )
    report = totals.first().asDict()
    log.info(
        "Kept %(rows_kept)d claims and removed %(duplicates_removed)d duplicates.",
        report,
    )
    write_json_document(
        spark, f"{output_folder(spark, out_dir)}/cleaning_report.json", report
    )
    deduplicated = with_counts.drop("copies")
    return cleaning.clean_claims(
        deduplicated, cleaning.compute_fill_values(deduplicated), settings.limits
    )


def filter_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop claims whose value falls outside the interquartile range (IQR) fences."""
    return cleaning.drop_outliers(
        read_table(spark, data_dir, "warranty"), "claim_value"
    )
