"""Load JSON files that each contain a single claim or a ``claims`` array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsieve.columns import ATTRIBUTES, ISSUE_COLUMNS
from claimsieve.operators import requests
from claimsieve.settings import DEFAULTS, Limits
from claimsieve.sources.storage import materialize


def read_claims(
    spark: SparkSession, path: str, limits: Limits = DEFAULTS.limits
) -> tuple[DataFrame, DataFrame]:
    """Validate the files at ``path`` as requests and return the accepted claims and the rejection reasons.

    As with batch requests, one invalid claim rejects the whole file. Both DataFrames use the same schemas
    as the CSV loader, with ``line_no`` holding the claim's position in the array. Issue columns are set to 0.
    """
    raw_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name", "value AS body"
    )
    validated_df = materialize(
        requests.nullify_accepted_bodies(requests.validate_requests(raw_df, limits))
    )
    exploded_df = validated_df.selectExpr(
        "file_name", "status", "body", "posexplode_outer(claims) AS (place, claim)"
    )
    id_cols = (
        "xxhash64(file_name, place) AS line_id",
        "file_name",
        "nvl(place, 0) + 1 AS line_no",
    )
    issue_defaults = dict.fromkeys(ISSUE_COLUMNS, lit(0))
    claims_df = (
        exploded_df.filter("status = 'accepted'")
        .select("*", "claim.*")
        .withColumns(issue_defaults)
    )
    rejected_df = exploded_df.filter(
        "claim IS NULL OR size(claim.failures) > 0"
    ).selectExpr(
        *id_cols,
        "nvl(array_join(claim.failures.message, '; '), status) AS reason",
        "nvl(to_json(claim), body) AS line"
    )
    return claims_df.selectExpr(*id_cols, *ATTRIBUTES), rejected_df
