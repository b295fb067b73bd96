"""Prioritize ledger claims for investigation and estimate the resulting savings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, least

from claimsieve.functions.numbers import rounded_ratio
from claimsieve.functions.risk import risk_category
from claimsieve.operators.ledger import is_confirmed_fraud, valid_claims, with_scores
from claimsieve.operators.ordering import running_totals, rank_top_n
from claimsieve.settings import DEFAULTS, Settings


def investigation_sort_order() -> list[Column]:
    return [desc("fraud_score"), desc("claim_amount"), asc("claim_id")]


def scored_claims(
    claims: DataFrame, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every valid claim with its ``fraud_score`` and ``risk_category``."""
    scored = with_scores(valid_claims(claims), scores)
    return scored.withColumn(
        "risk_category", risk_category("fraud_score", settings.risk)
    )


def flagged_claims(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the valid claims with a positive ``fraud_score``."""
    positive_scores = scores.filter("score > 0").selectExpr(
        "claim_id", "score AS fraud_score"
    )
    return valid_claims(claims).join(positive_scores, "claim_id")


def investigation_queue(flagged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top-k flagged claims by score and amount, with their rank and ``risk_category``."""
    top_claims = rank_top_n(
        flagged, investigation_sort_order(), settings.ledger.top_k, "investigation_rank"
    )
    return top_claims.withColumn(
        "risk_category", risk_category("fraud_score", settings.risk)
    )


def investigation_list(flagged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the investigation queue with only the columns that investigators need."""
    return investigation_queue(flagged, settings).select(
        "claim_id",
        "claim_amount",
        "service_center",
        "product_type",
        "days_to_claim",
        "fraud_score",
        "risk_category",
        "investigation_rank",
    )


def summarize_queue(
    flagged: DataFrame, settings: Settings = DEFAULTS, *, top: DataFrame | None = None
) -> DataFrame:
    """Return a one-row summary of the queue's amounts and scores, with the total number of flagged claims.

    Claims tied on score and amount are interchangeable here, so a count per (score, amount) pair yields
    both the total and the top k in a single shuffle. If a precomputed ``investigation_list`` is passed
    as ``top``, the flagged claims only need to be counted.
    """
    top_k = settings.ledger.top_k
    sort_order = investigation_sort_order()[:2]
    candidates = flagged if top is None else top
    counts = candidates.groupBy("fraud_score", "claim_amount").agg(
        expr("count(*) AS claims")
    )
    preceding_count = F.sum("claims").over(Window.orderBy(*sort_order)) - col("claims")
    queue = (
        counts.orderBy(*sort_order)
        .limit(top_k)
        .withColumn("taken", least("claims", top_k - preceding_count))
    )
    if top is None:
        flagged_total = counts.selectExpr("coalesce(sum(claims), 0) AS flagged")
    else:
        flagged_total = flagged.selectExpr("count(*) AS flagged")
    return (
        queue.filter("taken > 0")
        .unionByName(flagged_total, allowMissingColumns=True)
        .select(
            expr("max(flagged) AS total_flagged_claims"),
            expr("coalesce(sum(taken), 0) AS recommended_investigations"),
            expr(
                "CAST(sum(taken * claim_amount) AS DECIMAL(22, 2)) AS estimated_savings_amount"
            ),
            rounded_ratio(
                "1000 * sum(taken * fraud_score)", "1000 * sum(taken)", 4, 3
            ).alias("avg_risk_score_top_k"),
            expr(
                f"coalesce(sum(taken) FILTER (WHERE fraud_score >= {settings.risk.high}), 0) AS high_risk_in_top_k"
            ),
        )
    )


def savings_curve(flagged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every flagged claim with its rank and the cumulative savings and high-risk count at that rank."""
    increments = flagged.selectExpr(
        "claim_id",
        "fraud_score",
        "claim_amount",
        "1 AS claims",
        f"CAST(fraud_score >= {settings.risk.high} AS INT) AS high_risk",
    )
    return running_totals(
        increments,
        order_by=investigation_sort_order(),
        measures=["claims", "claim_amount", "high_risk"],
    ).selectExpr(
        "claim_id",
        "fraud_score",
        "claim_amount",
        "running_claims AS investigation_rank",
        "CAST(running_claim_amount AS DECIMAL(22, 2)) AS cumulative_savings",
        "running_high_risk AS cumulative_high_risk",
    )


def backtest_categories(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate confirmed fraud by risk category over the reviewed rows of ``scored_claims``."""
    return (
        scored.filter("fraud_label IS NOT NULL")
        .withColumn("is_fraud", is_confirmed_fraud(settings.ledger))
        .groupBy("risk_category")
        .agg(
            expr("count(*) AS reviewed_claims"),
            expr("count_if(is_fraud) AS confirmed_fraud"),
            expr("sum(IF(is_fraud, claim_amount, 0)) AS fraud_amount"),
        )
        .selectExpr(
            "*",
            "confirmed_fraud / reviewed_claims AS fraud_rate",
            "try_divide(confirmed_fraud, sum(confirmed_fraud) OVER ()) AS share_of_fraud",
        )
    )
