"""Duplicate detection for ledger claims that were filed more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from claimsieve.operators.ordering import running_totals
from claimsieve.sources.storage import materialize

# Rows that match on all of these columns (null-safe equality) are filings of the same claim.
DEDUP_COLUMNS = (
    "customer_id",
    "service_center",
    "product_type",
    "purchase_date",
    "claim_date",
    "claim_amount",
)


def find_duplicate_filings(claims_df: DataFrame) -> DataFrame:
    """Return duplicate filings with ``original_claim_id``, ``filing_no`` and ``filings``.

    The filing with the lowest id is the original and is excluded. Counts are partially aggregated before
    the shuffle and rows are numbered in range partitions, so even a heavily skewed key never lands in one task.
    """
    keyed_df = claims_df.select("claim_id", struct(*DEDUP_COLUMNS).alias("facts"))
    counts_df = keyed_df.groupBy("facts").agg(
        F.min("claim_id").alias("original_claim_id"), count("*").alias("filings")
    )
    duplicate_keys_df = materialize(counts_df.filter("filings > 1"))
    duplicates_df = materialize(
        keyed_df.join(duplicate_keys_df, "facts").filter(
            "claim_id <> original_claim_id"
        )
    )
    duplicates_df = duplicates_df.withColumn("rows", lit(1))
    ranked_df = running_totals(
        duplicates_df,
        group_by=["original_claim_id"],
        order_by=["claim_id"],
        measures=["rows"],
    )
    return ranked_df.selectExpr(
        "claim_id",
        "original_claim_id",
        "running_rows + 1 AS filing_no",
        "filings",
        "facts.*",
    )
