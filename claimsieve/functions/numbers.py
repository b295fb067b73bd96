"""Exact rounding and numeric SQL literals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Decimal digits with an optional minus sign and an optional fractional part.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def double_sql(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def rounded_ratio(
    numerator: str,
    denominator: str,
    precision: int,
    scale: int,
    *,
    half_even: bool = False,
) -> Column:
    """Return the ratio of two integers as ``decimal(precision, scale)``, or null for a zero divisor.

    Rounds HALF_UP (ties away from zero), or HALF_EVEN if ``half_even`` is set. Rounding uses the
    remainder, because dividing first would round twice and could turn a value just below a tie into a tie.
    """
    scaled = f"abs(CAST({numerator} AS DECIMAL(38, 0))) * {10**scale}"
    divisor = f"nullif(CAST({denominator} AS DECIMAL(38, 0)), 0)"
    remainder = f"(({scaled}) % {divisor})"
    truncated = f"(({scaled} - {remainder}) / {divisor})"
    tie_rounds_up = f"{truncated} % 2 = 1" if half_even else "true"
    rounds_up = f"2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {tie_rounds_up})"
    quotient = f"IF({numerator} < 0, -1, 1) * ({truncated} + IF({rounds_up}, 1, 0)) / {10**scale}"
    return expr(f"CAST({quotient} AS DECIMAL({precision}, {scale}))")
