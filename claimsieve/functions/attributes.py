"""Column expressions for individual claim attributes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimsieve.functions.numbers import double_sql

# Labels for the codes in the six issue columns.
NO_ISSUE = 0
ISSUE_LABELS = {NO_ISSUE: "No Issue", 1: "repair", 2: "replacement"}


def issue_label(code: str) -> Column:
    """Map an issue code to its label, or null if the code is unknown."""
    when_clauses = " ".join(
        f"WHEN {issue_code} THEN '{label}'"
        for issue_code, label in ISSUE_LABELS.items()
    )
    return expr(f"CASE {code} {when_clauses} END")


def bucketize(value: str, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first bucket whose upper bound is at least ``value``, or null for non-positive values."""
    when_clauses = " ".join(
        f"WHEN {value} <= {double_sql(bound)} THEN '{label}'"
        for label, bound in upper_bounds.items()
    )
    return expr(f"CASE WHEN {value} <= 0 THEN NULL {when_clauses} END")


def clip(value: str, low: float, high: float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return expr(
        f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    )
