"""Lookup joins against fitted tables, with handling for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimsieve.sources.storage import materialize

# Maximum size of a broadcast table, and the per-row overhead on top of its string data.
BROADCAST_BYTES = 64 * 2**20
ROW_BYTES = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, lookup_bytes: int
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``join_key`` and a measured size of ``lookup_bytes``.

    A small lookup table is broadcast in full. For a large one, only the entries for hot keys are broadcast.
    A key is hot if its share of ``df`` is at least its entry's share of the broadcast limit, so the hot
    entries always fit. Only rows with rare keys are shuffled, which avoids skew.
    """
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), join_key, "left")
    df = materialize(df)
    share_of_limit = (
        f"(octet_length(string({join_key})) + {ROW_BYTES}) / {BROADCAST_BYTES}"
    )
    hot_keys = (
        df.groupBy(join_key)
        .count()
        .filter(f"count >= {df.count()} * ({share_of_limit})")
    )
    hot_lookup_df = materialize(
        hot_keys.select(join_key).join(lookup_df, join_key, "left")
    )
    rare_rows = df.filter(f"{join_key} IS NOT NULL").join(
        broadcast(hot_lookup_df.select(join_key)), join_key, "anti"
    )
    return (
        df.join(broadcast(hot_lookup_df), join_key)
        .unionByName(rare_rows.join(lookup_df, join_key, "left"))
        .unionByName(df.filter(f"{join_key} IS NULL"), allowMissingColumns=True)
    )
