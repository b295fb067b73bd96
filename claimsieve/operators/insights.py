"""Management insights: fraud concentration, fraud cost and recommended actions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimsieve.columns import IS_LABELLED, LABEL
from claimsieve.functions.numbers import double_sql
from claimsieve.operators.wide_rows import unpivot_as_strings
from claimsieve.settings import DEFAULTS


def summarize_findings(
    claims: DataFrame, detection_rate: float = DEFAULTS.reports.detection_rate
) -> DataFrame:
    """Return one row with the fraud rate, value gap, riskiest product and region, high-risk centres and savings."""
    totals = claims.selectExpr(
        "try_divide(count_if(fraud = 1), count(*)) AS share",
        "try_divide(100 * count_if(fraud = 1), count(*)) AS percent",
        "avg(IF(fraud = 1, claim_value, NULL)) AS fraud_mean",
        "avg(IF(fraud = 0, claim_value, NULL)) AS legit_mean",
        "coalesce(sum(IF(fraud = 1, claim_value, NULL)), 0D) AS fraud_value",
    ).first()
    fraud_rate, fraud_pct, fraud_mean, legit_mean, fraud_value = map(double_sql, totals)

    dimensions = ["product_type", "region", "service_centre"]
    rates = (
        unpivot_as_strings(claims.filter(IS_LABELLED), dimensions, [LABEL])
        .groupBy("column_name", "value")
        .agg(expr("sum(fraud) / count(*) AS rate"))
    )

    def build_riskiest_sql(dimension: str) -> str:
        return f"min(IF(column_name = '{dimension}', struct(-rate, value), NULL)).value"

    return rates.selectExpr(
        f"{fraud_pct} AS fraud_rate_pct",
        f"{fraud_mean} AS avg_fraud_value",
        f"{legit_mean} AS avg_legit_value",
        f"try_divide(100 * ({fraud_mean} - {legit_mean}), {legit_mean}) AS value_gap_pct",
        f"{build_riskiest_sql('product_type')} AS riskiest_product",
        f"{build_riskiest_sql('region')} AS riskiest_region",
        f"count_if(column_name = 'service_centre' AND rate > {fraud_rate}) AS high_risk_centres",
        f"{fraud_value} AS total_fraud_value",
        f"{double_sql(detection_rate)} * {fraud_value} AS potential_savings",
    )


def recommended_actions(findings: DataFrame) -> DataFrame:
    """Build four recommendations, as ``topic`` and ``message`` rows, from the output of ``summarize_findings``."""
    messages = {
        "product": "'Watch claims for ' || riskiest_product || ' products most closely.'",
        "region": "'Check claims from the ' || riskiest_region || ' region more strictly.'",
        "centres": "'Audit the ' || high_risk_centres || ' centres with above-average fraud.'",
        "early_warning": "'Raise an alert for claims above ' || format_number(avg_fraud_value, 0) || '.'",
    }
    stack_args = ", ".join(
        f"'{topic}', coalesce({message}, 'There are too few labelled claims to tell.')"
        for topic, message in messages.items()
    )
    return findings.selectExpr(
        f"stack({len(messages)}, {stack_args}) AS (topic, message)"
    )


def early_warnings(history: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``claims`` whose value exceeds the mean value of fraudulent claims in ``history``."""
    threshold = history.filter("fraud = 1").selectExpr("avg(claim_value)").first()[0]
    return claims.selectExpr("*", f"{double_sql(threshold)} AS warning_value").filter(
        "claim_value > warning_value"
    )
