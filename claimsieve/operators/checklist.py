"""Rule-based claim scoring with a fixed checklist instead of a trained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from claimsieve.columns import IS_LABELLED
from claimsieve.functions.risk import risk_level
from claimsieve.settings import RiskThresholds

# Fraud indicator rules with their weights, the cap on the total score, and the risk level thresholds.
RULES = {
    "claim_value > 20000": "0.3",
    "product_age < 30": "0.2",
    "service_centre IN (10, 15, 16)": "0.3",
    "consumer_profile = 'Business' AND product_type = 'TV'": "0.2",
}
MAX_SCORE = "0.95"
RISK_THRESHOLDS = RiskThresholds(medium=0.3, high=0.7)
# An action applies when a claim's score is strictly above its threshold.
ACTION_THRESHOLDS = {"review": "0.5", "verify": "0.3"}


def checklist_score() -> Column:
    """Return the capped sum of matching rule weights as an exact decimal. Rules that evaluate to null do not match."""
    score_sql = " + ".join(
        f"IF({rule}, {weight}, 0.0)" for rule, weight in RULES.items()
    )
    return expr(f"CAST(least({score_sql}, {MAX_SCORE}) AS DECIMAL(3, 2))")


def apply_checklist(claims_df: DataFrame) -> DataFrame:
    """Add ``fraud_probability``, ``risk_level``, ``confidence`` and ``next_action``."""
    actions_sql = " ".join(
        f"WHEN fraud_probability > {threshold} THEN '{action}'"
        for action, threshold in ACTION_THRESHOLDS.items()
    )
    return claims_df.withColumn("fraud_probability", checklist_score()).withColumns(
        {
            "risk_level": risk_level("fraud_probability", RISK_THRESHOLDS),
            "confidence": expr(
                "CAST(1 - 2 * abs(fraud_probability - 0.5) AS DECIMAL(3, 2))"
            ),
            "next_action": expr(f"CASE {actions_sql} ELSE 'normal' END"),
        }
    )


def backtest_checklist(claims_df: DataFrame) -> DataFrame:
    """Compute precision and recall on labelled claims, using each distinct score as the threshold.

    Four rules produce at most 16 distinct scores, so the unpartitioned windows process at most 16 rows.
    """
    cumulative_window = "OVER (ORDER BY rule_score DESC)"
    return (
        claims_df.filter(IS_LABELLED)
        .groupBy(checklist_score().alias("rule_score"))
        .agg(expr("count(*) AS claim_count"), expr("sum(fraud) AS fraud_count"))
        .selectExpr(
            "*",
            f"sum(fraud_count) {cumulative_window} / sum(claim_count) {cumulative_window} AS precision_score",
            f"try_divide(sum(fraud_count) {cumulative_window}, sum(fraud_count) OVER ()) AS recall_score",
        )
    )
