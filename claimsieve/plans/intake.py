"""Jobs that parse and validate the scoring request log. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import requests
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import (
    materialize,
    output_folder,
    write_table,
    write_tables,
)
from claimsieve.sources.tables import repartition_if_small, read_table


def read_validated_requests(
    spark: SparkSession, data_dir: str, settings: Settings, *endpoints: str
) -> DataFrame:
    """Read and deduplicate requests and validate their claims. Only rejected requests retain their body."""
    request_log = requests.filter_by_endpoint(
        read_table(spark, data_dir, "claim_requests"), *endpoints
    )
    deduplicated = repartition_if_small(request_log.distinct())
    return requests.nullify_accepted_bodies(
        requests.validate_requests(deduplicated, settings.limits)
    )


def parse_claim_requests(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse requests into one typed row per claim, including invalid claims.

    Writes requests that contain no claims to ``unreadable_requests``.
    """
    validated = materialize(read_validated_requests(spark, data_dir, DEFAULTS))
    unreadable = requests.filter_rejected(validated).filter("reason = 'no_data'")
    write_table(unreadable, f"{output_folder(spark, out_dir)}/unreadable_requests")
    return requests.explode_claims(validated, "received_at").drop("failures")


def validate_request_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the missing keys or invalid values of each claim in the request log.

    Writes an error message for each invalid claim to ``invalid_claims``.
    """
    results = materialize(
        requests.claim_validation_results(
            read_validated_requests(spark, data_dir, settings)
        )
    )
    invalid = results.filter("NOT is_valid").drop("is_valid")
    write_table(invalid, f"{output_folder(spark, out_dir)}/invalid_claims")
    return results.drop("message")


def gate_batch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate batch requests, rejecting the whole batch if any claim is invalid.

    Writes ``accepted_batch_claims``, and ``refused_batches`` with the rejected request bodies and errors.
    """
    validated = materialize(
        read_validated_requests(spark, data_dir, settings, requests.BATCH_ENDPOINT)
    )
    claims = requests.explode_claims(
        requests.filter_accepted(validated), "received_at"
    ).drop("failures")
    tables = {
        "accepted_batch_claims": claims,
        "refused_batches": requests.filter_rejected(validated),
    }
    write_tables(spark, tables, output_folder(spark, out_dir))
    return validated.selectExpr(
        "request_id", "status", "size(claims) AS claim_count", "invalid_indexes"
    )


def validation_failure_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count validation failures by request key and failure type to identify common client errors."""
    return requests.failure_counts(read_validated_requests(spark, data_dir, settings))
