"""Merging a feed of score updates into current scores and hourly aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from claimsieve.functions.numbers import rounded_ratio
from claimsieve.functions.risk import DECISION_THRESHOLD
from claimsieve.settings import DEFAULTS, RiskThresholds

REQUIRED_FIELDS = ("claim_id", "score", "scored_at")
HOURLY_COUNTS = ("total_scores", "fraud_detected", "high_risk_scores", "thousandths")


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid updates, with a ``reason`` listing the missing required fields."""
    missing_sql = ", ".join(
        f"IF({name} IS NULL, 'missing {name}', NULL)" for name in REQUIRED_FIELDS
    )
    return (
        updates.filter(" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS))
        .distinct()
        .selectExpr("*", f"concat_ws(', ', {missing_sql}) AS reason")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each claim, breaking ties by the highest ``update_id``.

    ``max`` is partially aggregated before the shuffle, so frequently rescored claims stay cheap.
    It is also unaffected by duplicates and by the order in which batches of the feed are merged.
    """
    order_cols = ["scored_at", "update_id"]
    other_cols = [
        name for name in updates.columns if name not in ("claim_id", *order_cols)
    ]
    return (
        updates.dropna(subset=REQUIRED_FIELDS)
        .groupBy("claim_id")
        .agg(F.max(struct(*order_cols, *other_cols)).alias("latest"))
        .select("claim_id", "latest.*")
    )


def compact_updates(updates: DataFrame) -> DataFrame:
    """Compact a feed to the latest update for each claim plus the distinct rejected updates."""
    return rejected_updates(updates).drop("reason").unionByName(latest_updates(updates))


def merge_scores(scores_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the latest score for each claim, with a ``change_type`` of 'inserted', 'updated' or 'kept'.

    ``latest_df`` must have at most one valid update per claim. The result retains each score's timestamp
    and update id, so when it is passed back as ``scores_df``, late-arriving updates never overwrite newer scores.
    """
    if "scored_at" not in scores_df.columns:
        scores_df = scores_df.selectExpr(
            "*", "timestamp(NULL) AS scored_at", "bigint(NULL) AS update_id"
        )
    version_sql = "struct(scored_at, update_id, score)"
    existing_df = scores_df.selectExpr("claim_id", f"{version_sql} AS stored")
    incoming_df = latest_df.dropna(subset=REQUIRED_FIELDS).selectExpr(
        "claim_id", f"{version_sql} AS offered"
    )
    return (
        existing_df.join(incoming_df, "claim_id", "full")
        .selectExpr(
            "claim_id",
            "greatest(stored, offered) AS winner",
            "CASE WHEN stored IS NULL THEN 'inserted' WHEN offered IS NOT NULL THEN 'updated' "
            "ELSE 'kept' END AS change_type",
        )
        .select(
            "claim_id",
            "winner.score",
            "winner.scored_at",
            "winner.update_id",
            "change_type",
        )
    )


def hourly_counts(
    updates: DataFrame, thresholds: RiskThresholds = DEFAULTS.risk
) -> DataFrame:
    """Compute additive metrics per UTC hour from deduplicated updates; ``hourly_summary`` finalizes them."""
    micros_sql = "unix_micros(scored_at)"
    return (
        updates.dropna(subset=["score", "scored_at"])
        .groupBy(
            expr(
                f"timestamp_micros({micros_sql} - pmod({micros_sql}, 3600000000)) AS hour_start"
            )
        )
        .agg(
            expr("count(*) AS total_scores"),
            expr(f"count_if(score > {DECISION_THRESHOLD}) AS fraud_detected"),
            expr(f"count_if(score >= {thresholds.high}) AS high_risk_scores"),
            expr("sum(CAST(score * 1000 AS BIGINT)) AS thousandths"),
        )
    )


def merge_hourly_counts(counts_df: DataFrame) -> DataFrame:
    """Sum partial ``hourly_counts`` results into one row per hour."""
    return counts_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in HOURLY_COUNTS)
    )


def hourly_summary(counts_df: DataFrame) -> DataFrame:
    """Replace the sum of scores in ``hourly_counts`` with their exact mean."""
    avg_score = rounded_ratio("thousandths", "1000 * total_scores", 5, 4)
    return counts_df.withColumn("avg_score", avg_score).drop("thousandths")
