"""Data quality, centre, product, customer and monthly reports over the claims ledger.

Amounts are summed as decimals and every rounded figure is derived from integers, so the reports do
not depend on the merge order of partial aggregates. To mitigate skew from very large centres or
customers, distinct counts shuffle on the counted column as well as the grouping key.
When a report has two distinct counts, each is prepared in a separate step, since Spark would otherwise
expand every claim into three rows.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    lower,
    month,
    try_divide,
    when,
    year,
)

from claimsieve.functions.numbers import rounded_ratio
from claimsieve.functions.sketches import approx_distinct_count
from claimsieve.operators.lookups import get_shuffle_partitions
from claimsieve.settings import DEFAULTS, LedgerSettings, Settings

# The review labels that confirm fraud.
FRAUD_LABELS = ("Yes", "1", "TRUE", "true")

# Weights and scoring parameters for the three components of a centre's risk score.
RISK_WEIGHTS = {"early": 0.4, "repeats": 0.3, "amounts": 0.3}
POINTS_PER_REPEAT = 20
MAX_REPEAT_POINTS = 40
BASELINE_AMOUNT = 1000
AMOUNT_PER_POINT = 100

_SOURCE_COLUMNS = ("service_center", "product_type")
_DAYS_TO_CLAIM = "datediff(claim_date, purchase_date)"
_VALID_DATES = "claim_date >= purchase_date"
_INVALID_DATES = "claim_date < purchase_date"
_VALID_AMOUNT = "claim_amount > 0"
_REVIEWED = "fraud_label IS NOT NULL"
_QUALITY_COUNTS = {
    "total_claims": "count(*)",
    "invalid_date_claims": f"count_if({_INVALID_DATES})",
    "missing_dates": "count_if(claim_date IS NULL OR purchase_date IS NULL)",
    "invalid_amounts": "count_if(claim_amount IS NULL OR claim_amount <= 0)",
    "missing_service_centers": "count_if(service_center IS NULL OR trim(service_center) = '')",
}

# Target partition size. Most customers have one claim, so grouping by customer barely reduces the row count.
CLAIMS_PER_TASK = 250_000
# Number of salt buckets for pre-aggregation, so that no single task gets all the claims of a skewed customer.
CUSTOMER_PARTS = 32
# Size of the top-k sketch for skew detection; enough to find every customer with at least 0.2% of the ledger.
TRACKED_CUSTOMERS = 3_000
_CUSTOMER_AGGS = {
    "claims": "sum",
    "amount": "sum",
    "first_purchase": "min",
    "last_claim": "max",
    "days": "sum",
}


def is_confirmed_fraud(settings: LedgerSettings) -> Column:
    if settings.ignore_label_case:
        return lower("fraud_label").isin([label.lower() for label in FRAUD_LABELS])
    return col("fraud_label").isin(*FRAUD_LABELS)


def filter_valid_dates(claims: DataFrame) -> DataFrame:
    """Keep claims that have both dates and were not filed before the purchase, and add ``days_to_claim``."""
    return claims.filter(_VALID_DATES).withColumn("days_to_claim", expr(_DAYS_TO_CLAIM))


def valid_claims(claims: DataFrame) -> DataFrame:
    """Return the claims with valid dates and a positive amount."""
    return filter_valid_dates(claims).filter(_VALID_AMOUNT)


def with_scores(claims: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each claim's ``fraud_score``, defaulting to 0 for unscored claims."""
    nonzero_scores = scores.filter("score <> 0").select("claim_id", "score")
    return (
        claims.join(nonzero_scores, "claim_id", "left")
        .withColumn("fraud_score", expr("coalesce(score, CAST(0 AS DECIMAL(4, 3)))"))
        .drop("score")
    )


def _filtered_aggs(condition: str, **aggs: str) -> list[Column]:
    return [
        expr(f"{agg_sql} FILTER (WHERE {condition}) AS {name}")
        for name, agg_sql in aggs.items()
    ]


def _quality_aggs() -> list[Column]:
    return [
        expr(f"{count_sql} AS {name}") for name, count_sql in _QUALITY_COUNTS.items()
    ]


def _invalid_date_aggs() -> list[Column]:
    return _filtered_aggs(
        _INVALID_DATES,
        invalid_claims="count(*)",
        min_days_diff=f"min({_DAYS_TO_CLAIM})",
        max_days_diff=f"max({_DAYS_TO_CLAIM})",
    )


def _valid_claim_aggs(settings: LedgerSettings) -> list[Column]:
    return _filtered_aggs(
        f"{_VALID_DATES} AND {_VALID_AMOUNT}",
        valid_claims="count(*)",
        early_failures=f"count_if({_DAYS_TO_CLAIM} <= {settings.early_failure_days})",
        valid_amount="sum(claim_amount)",
        valid_days=f"sum({_DAYS_TO_CLAIM})",
    )


def _reviewed_claim_aggs(settings: LedgerSettings) -> list[Column]:
    is_reviewed = f"{_VALID_DATES} AND {_REVIEWED}"
    aggs = _filtered_aggs(
        is_reviewed,
        reviewed_claims="count(*)",
        reviewed_amount="sum(claim_amount)",
        reviewed_with_amount="count(claim_amount)",
        reviewed_days=f"sum({_DAYS_TO_CLAIM})",
    )
    return [
        *aggs,
        count_if(expr(is_reviewed) & is_confirmed_fraud(settings)).alias(
            "confirmed_fraud"
        ),
    ]


def totals_by_source(
    claims: DataFrame, settings: LedgerSettings = DEFAULTS.ledger
) -> DataFrame:
    """Pre-aggregate claims by centre and product in one pass for the quality, date, centre and product reports.

    Those reports accept the materialized result as ``by_source``. Without it, each computes its own aggregates.
    """
    aggs = [
        *_quality_aggs(),
        *_invalid_date_aggs(),
        *_valid_claim_aggs(settings),
        *_reviewed_claim_aggs(settings),
    ]
    return claims.groupBy(*_SOURCE_COLUMNS).agg(*aggs)


def quality_summary(
    claims: DataFrame, *, by_source: DataFrame | None = None
) -> DataFrame:
    """Return one row counting the claims that fail each data quality check; a claim may fail several."""
    if by_source is None:
        counts = claims.select(*_quality_aggs())
    else:
        counts = by_source.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in _QUALITY_COUNTS)
        )
    return counts.withColumn(
        "invalid_date_pct",
        rounded_ratio("100 * invalid_date_claims", "total_claims", 5, 2),
    )


def invalid_dates_by_source(
    claims: DataFrame, *, by_source: DataFrame | None = None
) -> DataFrame:
    """Summarize claims dated before their purchase by centre and product, highest count first."""
    if by_source is None:
        by_source = (
            claims.filter(_INVALID_DATES)
            .groupBy(*_SOURCE_COLUMNS)
            .agg(*_invalid_date_aggs())
        )
    return (
        by_source.filter("invalid_claims > 0")
        .select(*_SOURCE_COLUMNS, "invalid_claims", "min_days_diff", "max_days_diff")
        .orderBy(desc("invalid_claims"), *_SOURCE_COLUMNS)
    )


def _centre_risk_score() -> Column:
    """Compute a centre's weighted risk score as a single exact fraction.

    The components are the early failure percentage, the claims per customer beyond the
    first, and the excess of the mean amount over the baseline.
    """
    claim_count = "CAST(total_claims AS DECIMAL(20, 0))"
    customer_count = "CAST(customers AS DECIMAL(20, 0))"
    cents_per_point = 100 * AMOUNT_PER_POINT
    repeat_points = f"least({POINTS_PER_REPEAT} * (total_claims - customers), {MAX_REPEAT_POINTS} * customers)"
    denominator = f"{cents_per_point} * {claim_count} * {customer_count}"
    numerators = {
        "early": f"{cents_per_point} * {customer_count} * 100 * early_failures",
        "repeats": f"{cents_per_point} * {claim_count} * {repeat_points}",
        "amounts": f"{customer_count} * greatest(0, cents - {100 * BASELINE_AMOUNT} * {claim_count})",
    }
    weighted_sum = " + ".join(
        f"{numerators[name]} * {round(100 * weight)}"
        for name, weight in RISK_WEIGHTS.items()
    )
    return rounded_ratio(weighted_sum, f"{denominator} * 100", 14, 2)


def centre_risk(
    claims: DataFrame,
    settings: LedgerSettings = DEFAULTS.ledger,
    *,
    by_source: DataFrame | None = None,
) -> DataFrame:
    """Rank centres with at least ``min_group_claims`` valid claims by early failures, repeat customers and amounts."""
    valid_df = valid_claims(claims)
    if by_source is None:
        by_source = valid_df.groupBy(*_SOURCE_COLUMNS).agg(*_valid_claim_aggs(settings))
    totals = (
        by_source.filter("valid_claims > 0")
        .unionByName(
            valid_df.select("service_center", "customer_id").distinct(),
            allowMissingColumns=True,
        )
        .groupBy("service_center")
        .agg(
            expr("sum(valid_claims) AS total_claims"),
            expr("sum(early_failures) AS early_failures"),
            expr("CAST(sum(valid_amount) * 100 AS DECIMAL(24, 0)) AS cents"),
            expr("sum(valid_days) AS days"),
            expr("count(customer_id) AS customers"),
            expr("count(product_type) AS product_variety"),
        )
        .filter(f"total_claims >= {settings.min_group_claims}")
    )
    return totals.select(
        "service_center",
        "total_claims",
        rounded_ratio("100 * early_failures", "total_claims", 5, 2).alias(
            "early_failure_pct"
        ),
        rounded_ratio("cents", "100 * total_claims", 12, 2).alias("avg_claim_amount"),
        rounded_ratio("total_claims", "customers", 14, 2).alias("claims_per_customer"),
        rounded_ratio("days", "total_claims", 9, 1).alias("avg_days_to_claim"),
        "product_variety",
        _centre_risk_score().alias("risk_score"),
    ).orderBy(desc("risk_score"), desc("early_failure_pct"), "service_center")


def approx_centre_distinct_counts(
    claims: DataFrame, settings: LedgerSettings = DEFAULTS.ledger
) -> DataFrame:
    """Estimate distinct customers and products per centre, using sketches to avoid shuffling customer IDs."""
    return (
        valid_claims(claims)
        .groupBy("service_center")
        .agg(
            expr("count(*) AS total_claims"),
            approx_distinct_count("customer_id").alias("customer_estimate"),
            approx_distinct_count("product_type").alias("product_estimate"),
        )
        .filter(f"total_claims >= {settings.min_group_claims}")
        .withColumn(
            "claims_per_customer", try_divide("total_claims", "customer_estimate")
        )
    )


def product_losses(
    claims: DataFrame,
    settings: LedgerSettings = DEFAULTS.ledger,
    *,
    by_source: DataFrame | None = None,
) -> DataFrame:
    """Estimate each product's fraud loss as its confirmed fraud count times its mean reviewed claim amount."""
    if by_source is None:
        by_source = (
            filter_valid_dates(claims)
            .filter(_REVIEWED)
            .groupBy(*_SOURCE_COLUMNS)
            .agg(*_reviewed_claim_aggs(settings))
        )
    totals = (
        by_source.filter("reviewed_claims > 0")
        .groupBy("product_type")
        .agg(
            expr("sum(reviewed_claims) AS total_claims"),
            expr("sum(confirmed_fraud) AS confirmed_fraud"),
            expr("CAST(sum(reviewed_amount) * 100 AS DECIMAL(24, 0)) AS cents"),
            expr("sum(reviewed_with_amount) AS amounts"),
            expr("sum(reviewed_days) AS days"),
            expr("count(service_center) AS service_centers_involved"),
        )
        .filter(f"total_claims >= {settings.min_group_claims}")
    )
    loss = rounded_ratio("confirmed_fraud * cents", "100 * amounts", 22, 2)
    return totals.select(
        "product_type",
        "total_claims",
        "confirmed_fraud",
        rounded_ratio("100 * confirmed_fraud", "total_claims", 5, 2).alias(
            "fraud_rate_pct"
        ),
        rounded_ratio("cents", "100 * amounts", 12, 2).alias("avg_claim_amount"),
        rounded_ratio("days", "total_claims", 9, 1).alias("avg_days_to_claim"),
        "service_centers_involved",
        loss.alias("estimated_fraud_loss"),
    ).orderBy(desc("fraud_rate_pct"), desc("estimated_fraud_loss"), "product_type")


def _aggregate_by_customer(df: DataFrame, *group_cols: str) -> DataFrame:
    aggs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _CUSTOMER_AGGS.items()
    )
    return df.groupBy("customer_id", *group_cols).agg(*aggs)


def _customer_partition_count(claims: DataFrame, claim_count: int) -> int:
    """Scale the partition count with the ledger size to keep the number of groups per task bounded."""
    return max(get_shuffle_partitions(claims), ceil(claim_count / CLAIMS_PER_TASK))


def _to_partial_totals(claims: DataFrame, *key_exprs: str) -> DataFrame:
    return claims.selectExpr(
        "customer_id",
        *key_exprs,
        "1L AS claims",
        "claim_amount AS amount",
        "purchase_date AS first_purchase",
        "claim_date AS last_claim",
        f"{_DAYS_TO_CLAIM} AS days",
    )


def _aggregate_by_customer_and_centre(
    claims: DataFrame, *extra_cols: str, tasks: int | None = None
) -> DataFrame:
    """Aggregate claims by customer, centre and ``extra_cols``.

    The default relies on map-side aggregation, which suits a small number of customers. For many customers,
    pass ``tasks`` to first repartition the claims into that many partitions on a salted customer key.
    """
    group_cols = ["service_center", *extra_cols]
    salt_sql = f"pmod(hash(claim_date, purchase_date), {CUSTOMER_PARTS}) AS part"
    totals = _to_partial_totals(filter_valid_dates(claims), salt_sql, *group_cols)
    if tasks:
        repartitioned = totals.repartition(tasks, "customer_id", "part")
        totals = _aggregate_by_customer(repartitioned, "part", *group_cols).repartition(
            tasks, "customer_id"
        )
    return _aggregate_by_customer(totals, *group_cols)


def _plan_customer_partitioning(claims: DataFrame) -> tuple[int, Column]:
    """Return the partition count for grouping by customer and a predicate that matches skewed customers.

    A customer is skewed if their claims would fill more than half a partition. The per-customer counts are
    approximate, but only determine the aggregation strategy.
    """
    top_k_sql = f"approx_top_k(customer_id, {TRACKED_CUSTOMERS}, {TRACKED_CUSTOMERS})"
    claim_count, top_customers = claims.selectExpr("count(*)", top_k_sql).first()
    num_partitions = _customer_partition_count(claims, claim_count)
    skewed_ids = [
        customer_id
        for customer_id, count in top_customers
        if 2 * count * num_partitions > claim_count
    ]
    non_null_ids = [
        customer_id for customer_id in skewed_ids if customer_id is not None
    ]
    return num_partitions, when(isnull("customer_id"), None in skewed_ids).otherwise(
        col("customer_id").isin(non_null_ids)
    )


def _partition_repeat_claims(claims: DataFrame, num_partitions: int) -> DataFrame:
    """Return the claims with valid dates for customers who have more than one, partitioned by customer.

    The sort order matches the first window in ``_nullify_duplicate_names``, which avoids an extra sort.
    """
    partitioned = (
        filter_valid_dates(claims)
        .repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id", *_SOURCE_COLUMNS)
        .withColumn(
            "customer_claims", F.count("*").over(Window.partitionBy("customer_id"))
        )
    )
    return _to_partial_totals(
        partitioned.filter("customer_claims > 1"), *_SOURCE_COLUMNS
    )


def _nullify_duplicate_names(totals: DataFrame) -> DataFrame:
    """Set each customer's duplicate centres and products to null, so that plain counts act as distinct counts.

    Each window is ordered by the other column, which keeps the result deterministic across task retries.
    """
    for name, order_col in (_SOURCE_COLUMNS, reversed(_SOURCE_COLUMNS)):
        row_number = F.row_number().over(
            Window.partitionBy("customer_id", name).orderBy(order_col)
        )
        totals = totals.withColumn(name, when(row_number == 1, col(name)))
    return totals


def _build_repeat_profiles(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``totals`` into one profile per repeat customer. Centres must be deduplicated per customer."""
    return (
        totals.groupBy("customer_id")
        .agg(
            expr("sum(claims) AS total_claims"),
            expr("count(service_center) AS service_centers_used"),
            *extra_aggs,
            expr("CAST(sum(amount) AS DECIMAL(22, 2)) AS total_claim_amount"),
            expr("min(first_purchase) AS first_purchase"),
            expr("max(last_claim) AS last_claim"),
            expr("sum(days) / sum(claims) AS avg_days_to_claim"),
        )
        .filter("total_claims > 1")
    )


def repeat_customers(claims: DataFrame) -> DataFrame:
    """Return one row per customer who has multiple claims with valid dates; null IDs count as one customer.

    Claims of non-skewed customers are shuffled once, to the task that builds their profiles. Claims of
    skewed customers are pre-aggregated map-side by centre and product.
    """
    num_partitions, is_skewed = _plan_customer_partitioning(claims)
    non_skewed = _nullify_duplicate_names(
        _partition_repeat_claims(claims.filter(~is_skewed), num_partitions)
    )
    skewed = _nullify_duplicate_names(
        _aggregate_by_customer_and_centre(claims.filter(is_skewed), "product_type")
    )
    product_count = expr("count(product_type) AS product_types_claimed")
    # Build the few skewed profiles in a separate stage to avoid adding memory pressure to the other tasks.
    return _build_repeat_profiles(non_skewed, product_count).unionByName(
        _build_repeat_profiles(skewed, product_count).repartition(1)
    )


def summarize_customers(
    claims: DataFrame, *, claim_count: int | None = None
) -> DataFrame:
    """Return a one-row summary of the customers in ``repeat_customers``, weighting each customer equally.

    Pass ``claim_count``, if known, to skip the count used to choose the number of partitions.
    """
    if claim_count is None:
        claim_count = claims.count()
    count_exprs = {
        "customers_with_multiple_claims": "count(*)",
        "customers_with_5plus_claims": "count_if(total_claims >= 5)",
        "customers_using_multiple_centers": "count_if(service_centers_used > 1)",
    }
    by_centre = _aggregate_by_customer_and_centre(
        claims, tasks=_customer_partition_count(claims, claim_count)
    )
    totals = _build_repeat_profiles(by_centre).selectExpr(
        *(f"{count_sql} AS {name}" for name, count_sql in count_exprs.items()),
        "sum(total_claim_amount) * 100 AS cents",
        "count(total_claim_amount) AS amounts",
        # Casting to nine decimal places absorbs floating-point error, so exact halves round correctly.
        "CAST(avg(avg_days_to_claim) AS DECIMAL(18, 9)) AS days",
    )
    return totals.select(
        *count_exprs,
        rounded_ratio("cents", "100 * amounts", 22, 2).alias(
            "avg_total_claimed_per_customer"
        ),
        expr("CAST(days AS DECIMAL(9, 1)) AS avg_days_to_claim_overall"),
    )


def monthly_trend(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate claim counts, amounts and scores for each recent month, newest first.

    ``scored`` is the output of ``with_scores``. Claims that fail data quality checks are included.
    """
    start_date = add_months(
        lit(settings.ledger.report_day().isoformat()), -settings.ledger.trend_months
    )
    return (
        scored.filter(col("claim_date") >= start_date)
        .groupBy(
            year("claim_date").alias("claim_year"),
            month("claim_date").alias("claim_month"),
        )
        .agg(
            expr("count(*) AS total_claims"),
            expr("sum(claim_amount) AS total_amount"),
            expr(f"count_if(fraud_score >= {settings.risk.high}) AS high_risk_claims"),
            expr("sum(CAST(fraud_score * 1000 AS BIGINT)) AS thousandths"),
        )
        .withColumn(
            "avg_fraud_score", rounded_ratio("thousandths", "1000 * total_claims", 4, 3)
        )
        .drop("thousandths")
        .orderBy(desc("claim_year"), desc("claim_month"))
    )
