"""Reporting jobs for the claims ledger and its fraud scores."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import investigations, ledger, refilings, score_feed
from claimsieve.parallel import run_concurrently
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import (
    is_same_path,
    create_local_df,
    materialize,
    output_folder,
    scratch_scope,
    write_table,
    write_tables,
)
from claimsieve.sources.tables import (
    CATALOG_PREFIX,
    read_all_columns,
    read_table,
    table_path,
)
from claimsieve.sources.versions import DoubleBufferedTable

STATUS_SCHEMA = "report_name string, report_no int, row_count bigint, status string, executed_at timestamp"
ANALYSIS_REPORTS = (
    "claims_quality_summary",
    "invalid_date_breakdown",
    "service_center_risk",
    "product_fraud_loss",
    "investigation_summary",
    "top_investigations",
    "repeat_customer_summary",
    "monthly_risk_trend",
)


def _read_claims_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "claims"), read_table(
        spark, data_dir, "claim_scores"
    )


def claims_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's data quality issues: invalid or missing dates, invalid amounts and missing centres."""
    return ledger.quality_summary(read_table(spark, data_dir, "claims"))


def invalid_date_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down claims dated before their purchase date by centre and product."""
    return ledger.invalid_dates_by_source(read_table(spark, data_dir, "claims"))


def service_center_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each centre on early failures, repeat customers and high amounts, ordered by descending risk."""
    return ledger.centre_risk(read_table(spark, data_dir, "claims"), settings.ledger)


def approx_center_reach(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen centres for repeat claims using approximate distinct counts of customers and products."""
    return ledger.approx_centre_distinct_counts(
        read_table(spark, data_dir, "claims"), settings.ledger
    )


def product_fraud_loss(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate confirmed fraud and estimated losses by product."""
    return ledger.product_losses(read_table(spark, data_dir, "claims"), settings.ledger)


def repeat_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each repeat customer's centres, products, claim amounts and time to claim."""
    return ledger.repeat_customers(read_table(spark, data_dir, "claims"))


def repeat_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeat customers into a single row of counts and means."""
    return ledger.summarize_customers(read_table(spark, data_dir, "claims"))


def monthly_risk_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate claim counts, amounts and scores for each recent month."""
    return ledger.monthly_trend(
        ledger.with_scores(*_read_claims_and_scores(spark, data_dir)), settings
    )


def top_investigations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top claims to investigate, ranked by score and then amount, both descending."""
    flagged = investigations.flagged_claims(*_read_claims_and_scores(spark, data_dir))
    return investigations.investigation_list(flagged, settings)


def investigation_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the savings from investigating the top-ranked claims in the queue."""
    flagged = investigations.flagged_claims(*_read_claims_and_scores(spark, data_dir))
    return investigations.summarize_queue(flagged, settings)


def investigation_savings_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cumulative amount covered for each possible number of investigations."""
    flagged = investigations.flagged_claims(*_read_claims_and_scores(spark, data_dir))
    return investigations.savings_curve(flagged, settings)


def score_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the share of confirmed fraud captured by each risk category."""
    scored = investigations.scored_claims(
        *_read_claims_and_scores(spark, data_dir), settings
    )
    return investigations.backtest_categories(scored, settings)


def scored_valid_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the investigators' base table of valid claims with score and risk category.

    Writes ``scored_valid_claims``.
    """
    scored = investigations.scored_claims(
        *_read_claims_and_scores(spark, data_dir), settings
    ).select(
        "claim_id",
        "customer_id",
        "service_center",
        "product_type",
        "claim_amount",
        "days_to_claim",
        "fraud_score",
        "risk_category",
    )
    return write_table(scored, f"{output_folder(spark, out_dir)}/scored_valid_claims")


def upsert_claim_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the scores, keeping the latest score per claim.

    Writes ``merged_scores`` and ``rejected_updates``; the input tables are not modified. A compacted
    history of all batches applied in ``out_dir`` is stored in ``applied_updates``, so the upsert is
    idempotent and batches may arrive out of order. ``change_type`` is relative to ``claim_scores``.
    """
    folder = output_folder(spark, out_dir)
    updates = read_table(spark, data_dir, "score_updates")
    state_table = DoubleBufferedTable(spark, f"{folder}/applied_updates")
    if previous := state_table.latest():
        updates = updates.unionByName(previous.rows)
    feed = state_table.write(
        score_feed.compact_updates(updates), previous.number + 1 if previous else 0
    )
    merged = score_feed.merge_scores(
        read_all_columns(spark, data_dir, "claim_scores"), feed
    )
    tables = {
        "merged_scores": merged,
        "rejected_updates": score_feed.rejected_updates(feed),
    }
    return write_tables(spark, tables, folder)["merged_scores"].drop("update_id")


def refiled_claims(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate claims refiled under a new ID, which are double-counted in every report.

    Writes ``refiled_claims``, and the deduplicated ledger as the ``claims`` table under
    ``filed_once``, which can be used as the data directory for the ledger reports.
    """
    folder = output_folder(spark, out_dir)
    if not data_dir.startswith(CATALOG_PREFIX) and is_same_path(
        spark, data_dir, f"{folder}/filed_once"
    ):
        raise ValueError(
            "The cleaned ledger would replace the input; name another output folder."
        )
    with scratch_scope(spark):
        duplicates = write_table(
            refilings.find_duplicate_filings(read_table(spark, data_dir, "claims")),
            f"{folder}/refiled_claims",
        )
    deduplicated = read_all_columns(spark, data_dir, "claims").join(
        duplicates.select("claim_id"), "claim_id", "anti"
    )
    write_table(deduplicated, table_path(f"{folder}/filed_once", "claims"))
    return duplicates


def _write_claim_reports(
    claims: DataFrame, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Write the five reports that do not use scores. They share one scan, except for per-customer aggregates."""
    spark = claims.sparkSession
    with scratch_scope(spark):
        by_source = materialize(ledger.totals_by_source(claims, settings.ledger))
        quality = write_table(
            ledger.quality_summary(claims, by_source=by_source),
            f"{folder}/claims_quality_summary",
        )
        reports = {
            "invalid_date_breakdown": ledger.invalid_dates_by_source(
                claims, by_source=by_source
            ),
            "service_center_risk": ledger.centre_risk(
                claims, settings.ledger, by_source=by_source
            ),
            "product_fraud_loss": ledger.product_losses(
                claims, settings.ledger, by_source=by_source
            ),
            "repeat_customer_summary": ledger.summarize_customers(
                claims, claim_count=quality.first().total_claims
            ),
        }
        return {"claims_quality_summary": quality} | write_tables(
            spark, reports, folder
        )


def _write_score_reports(
    scored: DataFrame, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Write the three reports based on the cached ``scored`` claims.

    One report runs first to populate the cache; otherwise each would trigger the join.
    """
    flagged = ledger.valid_claims(scored).filter("fraud_score > 0")
    top_claims = write_table(
        investigations.investigation_list(flagged, settings),
        f"{folder}/top_investigations",
    )
    reports = {
        "investigation_summary": investigations.summarize_queue(
            flagged, settings, top=top_claims
        ),
        "monthly_risk_trend": ledger.monthly_trend(scored, settings),
    }
    return {"top_investigations": top_claims} | write_tables(
        scored.sparkSession, reports, folder
    )


def claims_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eight ledger reports from a single snapshot of the tables and return the run status.

    Each report is a table under ``ledger_analysis``. The ``status`` table there is truncated first
    and populated last, so it is non-empty only when all reports come from the same completed run.
    """
    folder = f"{output_folder(spark, out_dir)}/ledger_analysis"
    executed_at = datetime.now(UTC)
    write_table(create_local_df(spark, [], STATUS_SCHEMA), f"{folder}/status")

    claims, scores = _read_claims_and_scores(spark, data_dir)
    # Cache the join with the scores because three reports reuse it. All three exclude null claim dates.
    dated_claims = claims.filter("claim_date IS NOT NULL").drop(
        "customer_id", "fraud_label"
    )
    scored = ledger.with_scores(dated_claims, scores).persist()
    writers = [
        partial(_write_claim_reports, claims),
        partial(_write_score_reports, scored),
    ]
    try:
        claim_reports, score_reports = run_concurrently(
            spark, [partial(write, folder, settings) for write in writers]
        )
    finally:
        scored.unpersist()
    reports = claim_reports | score_reports

    def build_status_row(report_no: int, name: str) -> tuple:
        return name, report_no, reports[name].count(), "Analysis Complete", executed_at

    status_rows = run_concurrently(
        spark,
        [
            partial(build_status_row, *entry)
            for entry in enumerate(ANALYSIS_REPORTS, start=1)
        ],
    )
    return write_table(
        create_local_df(spark, status_rows, STATUS_SCHEMA).coalesce(1),
        f"{folder}/status",
    )
