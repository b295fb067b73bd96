"""Map fraud scores to predicted classes and risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from claimsieve.settings import RiskThresholds

# A claim is classified as fraud when its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5


def predicted_class(probability: str) -> Column:
    return expr(f"CAST({probability} > {DECISION_THRESHOLD} AS INT)")


def risk_level(score: str, thresholds: RiskThresholds) -> Column:
    """Map a score to 'High', 'Medium' or 'Low'. Thresholds are inclusive lower bounds."""
    return expr(
        f"CASE WHEN {score} >= {thresholds.high} THEN 'High' "
        f"WHEN {score} >= {thresholds.medium} THEN 'Medium' ELSE 'Low' END"
    )


def risk_category(score: str, thresholds: RiskThresholds) -> Column:
    """Return the risk label used in ledger reports, such as 'High Risk'."""
    return concat(risk_level(score, thresholds), lit(" Risk"))
