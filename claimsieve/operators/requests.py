"""Parsing and validation of the JSON bodies of scoring requests.

Each body is parsed once into a variant, which lets validation distinguish between a missing
key, a null, a number and a numeric string. Each request remains a single row during validation, so
request-level checks need no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from claimsieve.columns import ATTRIBUTE_TYPES
from claimsieve.operators.json_fallback import simplify_json_body
from claimsieve.operators.wide_rows import codegen_barrier
from claimsieve.settings import DEFAULTS, Limits

SINGLE_ENDPOINT = "predict"
BATCH_ENDPOINT = "predict_batch"

# Required keys for every claim in a request. The lowercased keys are the attribute names.
REQUEST_KEYS = (
    "Region",
    "State",
    "Area",
    "City",
    "Consumer_profile",
    "Product_category",
    "Product_type",
    "Claim_Value",
    "Service_Centre",
    "Product_Age",
    "Purchased_from",
    "Call_details",
    "Purpose",
)
# Allowed values for the categorical keys.
ALLOWED_VALUES = {
    "Region": ("North", "South", "East", "West", "North East"),
    "Area": ("Urban", "Rural"),
    "Consumer_profile": ("Business", "Personal"),
    "Product_category": ("Entertainment", "Household"),
    "Product_type": ("TV", "AC"),
    "Purchased_from": ("Manufacturer", "Dealer", "Online"),
    "Purpose": ("Claim", "Complaint", "Inquiry"),
}

# Regex patterns for numeric strings, by attribute type. Surrounding whitespace is allowed.
NUMBER_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}

CLAIM_SCHEMA = f"struct<{', '.join(f'{key}: variant' for key in REQUEST_KEYS)}>"


def _attribute_type(key: str) -> str:
    return ATTRIBUTE_TYPES[key.lower()]


def _extract_value_sql(key: str) -> str:
    """Build SQL that extracts a key from the raw claim ``sent`` as a string, a number of any size, or null."""
    value_sql = f"sent.{key}"
    string_sql = f"string({value_sql})"
    number_sql = f"try_cast({value_sql} AS DOUBLE)"
    if _attribute_type(key) == "string":
        return f"IF(schema_of_variant({value_sql}) = 'STRING', {string_sql}, NULL)"
    pattern = rf"\A\p{{IsWhite_Space}}*+({NUMBER_PATTERNS[_attribute_type(key)]})\p{{IsWhite_Space}}*+\z"
    parsed_sql = f"try_cast(regexp_extract({string_sql}, r'{pattern}', 1) AS DOUBLE)"
    return f"CASE schema_of_variant({value_sql}) WHEN 'STRING' THEN {parsed_sql} WHEN 'BOOLEAN' THEN NULL ELSE {number_sql} END"


def _cast_value_sql(key: str) -> str:
    """Build SQL that casts an extracted value in ``claim`` to its attribute type; null on overflow."""
    value_sql = f"claim.{key}"
    return {
        "string": value_sql,
        "int": f"try_cast({value_sql} AS INT)",
        "double": f"IF(abs({value_sql}) < double('inf'), {value_sql}, NULL)",
    }[_attribute_type(key)]


def _failure_sql(key: str, problem: str, message: str) -> str:
    return f"struct('{key}' AS request_key, '{problem}' AS problem, '{key} {message}' AS message)"


def _validate_key_sql(key: str, limits: Limits) -> str | None:
    """Build SQL for the failure of a key in ``claim`` (null if valid); return None if the key has no rule."""
    value_sql = f"claim.{key}"
    if key in ALLOWED_VALUES:
        allowed_sql = ", ".join(f"'{value}'" for value in ALLOWED_VALUES[key])
        failure_sql = _failure_sql(
            key, "not_allowed", f"is not among {', '.join(ALLOWED_VALUES[key])}"
        )
        return f"IF({value_sql} IN ({allowed_sql}), NULL, {failure_sql})"
    if _attribute_type(key) == "string":
        return None
    low, high = getattr(limits, key.lower())
    type_label = "number"
    if _attribute_type(key) == "int":
        # Truncate toward zero. Infinity has a NaN remainder, so nanvl leaves it unchanged.
        type_label = "whole number"
        value_sql = f"nanvl({value_sql} - {value_sql} % 1, {value_sql})"
    return f"""
        CASE WHEN claim.{key} IS NULL THEN {_failure_sql(key, "not_a_number", f"is not a {type_label}")}
             WHEN {value_sql} < {low} OR {value_sql} > {high}
             THEN {_failure_sql(key, "out_of_range", f"is outside {low} to {high}")} END"""


def _compact_failures_sql(failure_exprs: Iterable[str]) -> str:
    return f"array_compact(array({', '.join(failure_exprs)}))"


def _validate_claims_sql(raw_claims_sql: str, limits: Limits) -> str:
    """Build SQL that converts an array of ``CLAIM_SCHEMA`` structs to typed attributes and ``failures``."""
    keys = sorted(REQUEST_KEYS)
    missing_sql = _compact_failures_sql(
        f"IF(sent.{key} IS NULL, {_failure_sql(key, 'missing', 'is missing')}, NULL)"
        for key in keys
    )
    fields_sql = ", ".join(
        f"{_extract_value_sql(key)} AS {key}" for key in REQUEST_KEYS
    )
    extracted_sql = f"transform({raw_claims_sql}, sent -> struct({fields_sql}, {missing_sql} AS absent))"

    invalid_sql = _compact_failures_sql(
        check_sql for key in keys if (check_sql := _validate_key_sql(key, limits))
    )
    attributes_sql = ", ".join(
        f"{_cast_value_sql(key)} AS {key.lower()}" for key in REQUEST_KEYS
    )
    failures_sql = f"IF(size(claim.absent) > 0, claim.absent, {invalid_sql})"
    return f"transform({extracted_sql}, claim -> struct({attributes_sql}, {failures_sql} AS failures))"


def filter_by_endpoint(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests to the given scoring endpoints (both by default)."""
    return requests_df.filter(
        col("endpoint").isin(*(endpoints or (SINGLE_ENDPOINT, BATCH_ENDPOINT)))
    )


def _with_parsed_body(requests_df: DataFrame) -> DataFrame:
    """Add ``document`` (the body as a variant, if it is a single well-formed value) and ``too_large``.

    Spark's parser rejects some valid JSON, so the few bodies it fails on go through a fallback
    parser. They are flagged ``too_large`` if the request keys' values alone exceed Spark's limits.
    """
    # The parser ignores trailing text after the first value. To detect it, wrap the body in an array
    # followed by its hash: the hash is the second element only if the body was exactly one value.
    wrapped_sql = "try_parse_json('[' || body || ',' || xxhash64(body) || ']')"
    document_sql = "IF(try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64(body), variant_get(wrapped, '$[0]'), NULL)"
    unparsed_body = expr("IF(wrapped IS NULL, body, NULL)")
    numeric_keys = [key for key in REQUEST_KEYS if _attribute_type(key) != "string"]
    return (
        codegen_barrier(requests_df.selectExpr("*", f"{wrapped_sql} AS wrapped"))
        .withColumn(
            "reduced", simplify_json_body(unparsed_body, REQUEST_KEYS, numeric_keys)
        )
        .selectExpr(
            *requests_df.columns,
            f"coalesce({document_sql}, try_parse_json(reduced)) AS document",
            "reduced IS NOT NULL AND try_parse_json(reduced) IS NULL AS too_large",
        )
    )


def validate_requests(
    requests_df: DataFrame, limits: Limits = DEFAULTS.limits
) -> DataFrame:
    """Add each request's ``claims``, the 1-based ``invalid_indexes`` among them and a ``status``.

    Each claim holds its typed attributes and its ``failures``. Values are validated only if no key is
    missing. The status is 'no_claims_data' if the body has no usable object, 'not_a_list' if a batch's
    claims are not a non-empty list, and otherwise 'invalid_claims' or 'accepted'. Without an ``endpoint``
    column, a body is treated as a batch if it has a 'claims' key.
    """
    has_claims = "variant_get(document, '$.claims') IS NOT NULL"
    is_batch = (
        f"endpoint = '{BATCH_ENDPOINT}'"
        if "endpoint" in requests_df.columns
        else has_claims
    )
    has_keys = r"""body RLIKE r'\A\s*\{\s*"'"""
    payload_sql = f"IF({is_batch}, variant_get(document, '$.claims'), document)"
    raw_claims_sql = (
        f"IF({is_batch}, try_cast(payload AS array<{CLAIM_SCHEMA}>), "
        f"nvl2(payload, array(try_cast(payload AS {CLAIM_SCHEMA})), NULL))"
    )
    parsed_df = (
        _with_parsed_body(requests_df)
        .selectExpr("*", f"IF({has_keys}, {payload_sql}, NULL) AS payload")
        .selectExpr(
            *requests_df.columns,
            "too_large",
            "payload IS NOT NULL AS has_payload",
            f"nvl({_validate_claims_sql(raw_claims_sql, limits)}, array()) AS claims",
        )
    )
    invalid_indexes_sql = "transform(claims, (claim, place) -> IF(size(claim.failures) > 0, place + 1, NULL))"
    status_sql = """
        CASE WHEN NOT has_payload THEN 'no_claims_data'
             WHEN size(claims) = 0 THEN 'not_a_list'
             WHEN size(invalid_indexes) > 0 THEN 'invalid_claims'
             ELSE 'accepted' END"""
    return (
        codegen_barrier(parsed_df)
        .selectExpr("*", f"array_compact({invalid_indexes_sql}) AS invalid_indexes")
        .selectExpr(
            *requests_df.columns,
            "claims",
            "invalid_indexes",
            f"{status_sql} AS status",
            "too_large",
        )
    )


def nullify_accepted_bodies(validated_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted requests; bodies dominate the data size and only quarantine needs them."""
    return validated_df.withColumn("body", expr("IF(status = 'accepted', NULL, body)"))


def explode_claims(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per claim: ``request_id``, ``claim_index``, ``passthrough_cols``, attributes and ``failures``."""
    return validated_df.selectExpr(
        "request_id", *passthrough_cols, "posexplode(claims) AS (place, claim)"
    ).selectExpr("request_id", "place + 1 AS claim_index", *passthrough_cols, "claim.*")


def claim_validation_results(validated_df: DataFrame) -> DataFrame:
    """Return each claim's ``is_valid`` flag, missing and invalid keys, and error ``message``."""
    return explode_claims(validated_df).selectExpr(
        "request_id",
        "claim_index",
        "size(failures) = 0 AS is_valid",
        "filter(failures, each -> each.problem = 'missing').request_key AS missing_keys",
        "filter(failures, each -> each.problem <> 'missing').request_key AS invalid_keys",
        "nullif(array_join(failures.message, '; '), '') AS message",
    )


def _claim_errors() -> Column:
    return expr(
        "transform(invalid_indexes, place -> struct(place AS claim_index, "
        "array_join(claims[place - 1].failures.message, '; ') AS message))"
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status = 'accepted'")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their body and the ``errors`` of each invalid claim."""
    return validated_df.filter("status <> 'accepted'").select(
        "request_id",
        "endpoint",
        "received_at",
        expr("IF(status = 'invalid_claims', status, 'no_data') AS reason"),
        expr("size(invalid_indexes) AS invalid_count"),
        "status",
        "too_large",
        _claim_errors().alias("errors"),
        "body",
    )


def failure_counts(validated_df: DataFrame) -> DataFrame:
    """Count the failing claims and requests by endpoint, key and problem type."""
    return (
        validated_df.selectExpr(
            "request_id", "endpoint", "inline(flatten(claims.failures))"
        )
        .groupBy("endpoint", "request_key", "problem")
        .agg(
            expr("count(*) AS claim_count"),
            expr("count(DISTINCT request_id) AS request_count"),
        )
    )
