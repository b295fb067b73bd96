"""A persistent cache of token counts, keyed by tokenizer and content hash."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from claimsieve.llm.staging import (
    Corpus,
    broadcast_if_small,
    or_empty,
    store,
    materialize_result,
)
from claimsieve.llm.tokenizing import Tokenizer
from claimsieve.sources.storage import exists, create_local_df

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit`` for every row of ``docs``.

    ``normalise`` is applied to ``text``, and null is treated as empty. The cache key is the SHA-256 of
    the same content that is tokenized, so a cached count is always exact. ``cache_dir`` holds one table
    per tokenizer digest. One document per missing digest is tokenized, and the new counts are appended
    before this returns. An interrupted or concurrent run can at worst write duplicate entries, which
    are deduplicated on read.

    Rows with null or duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest}"
    content = or_empty(normalise(col("text")) if normalise else "text")
    texts = Corpus.of(docs).select("doc_id", "text").withColumn("text", content)
    digests = store(
        texts.select(
            "key",
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").cast("long").alias("n_bytes"),
        )
    )
    # Deduplicate before joining to the cache so that a frequent text does not become a hot key.
    unique_digests = digests.groupBy("digest").agg(F.min("key").alias("key"))
    lookups = store(
        unique_digests.join(
            _lookup_cached_counts(cache_path, unique_digests), "digest", "left"
        )
    )

    def tokenize_misses() -> DataFrame:
        misses = broadcast_if_small(
            lookups.filter("n_tokens IS NULL").drop("n_tokens"), octet_length("digest")
        )
        return texts.join(misses, "key").select(
            "digest", tokenizer.count("text").alias("n_tokens")
        )

    new_counts = materialize_result(spark, tokenize_misses)
    if not new_counts.isEmpty():
        new_counts.write.parquet(cache_path, mode="append")
    hits = lookups.filter("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", lit(True).alias("cache_hit")
    )
    counts = hits.unionByName(new_counts.withColumn("cache_hit", lit(False)))
    return digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )


def _lookup_cached_counts(cache_path: str, lookup_keys: DataFrame) -> DataFrame:
    """Return one count per cached digest in ``lookup_keys``. For a small batch, only the hits are shuffled."""
    spark = lookup_keys.sparkSession
    if not exists(spark, cache_path):
        return create_local_df(spark, [], CACHE_SCHEMA)
    digests = broadcast_if_small(
        store(lookup_keys.select("digest")), octet_length("digest")
    )
    hits = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .join(digests, "digest", "semi")
    )
    return hits.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
