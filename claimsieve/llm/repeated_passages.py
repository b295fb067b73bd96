"""Exact substring deduplication: remove long strings that occur more than once in a corpus (Lee et al., 2022).

Documents are added to a ``SuffixIndex`` in batches. The index returns candidate passages whose sampled
suffixes share a prefix, and only those are extracted and compared window by window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    md5,
    octet_length,
    size,
    sort_array,
    struct,
    unhex,
)

from claimsieve.llm.staging import (
    Corpus,
    broadcast_if_small,
    random_bucket,
    or_empty,
    store,
    materialize_result,
    union_all,
)
from claimsieve.llm.suffix_index import MATCH_BYTES, SuffixIndex
from claimsieve.llm.suffixes import find_repeated_windows
from claimsieve.sources.storage import scratch_path

# An anchor's distinct passages are compared in a single task up to this total size, and across tasks above it.
ANCHOR_BYTES = 4 * 2**20


def remove_repeated_passages(
    docs: DataFrame, length: int = MATCH_BYTES, batches: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``remaining`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs at
    another position, including an overlapping one in the same document. All occurrences are removed, and
    matches never cross document boundaries. ``spans`` lists the maximal removed ranges by ``start`` and
    exclusive ``end``. ``remaining`` is binary because a span boundary can split a multi-byte character.

    Null text is treated as empty. Rows with null or duplicate ids are separate documents, so duplicate
    rows match each other. Other columns are ignored, and empty input yields empty output.
    """
    spark = docs.sparkSession
    texts = (
        Corpus.of(docs)
        .select("doc_id", "text")
        .withColumn("text", or_empty("text").cast("binary"))
    )

    def find_candidates() -> DataFrame:
        index = SuffixIndex(spark, scratch_path(spark), length)
        return union_all(
            [
                index.add(texts.filter(random_bucket(batches, "key") == batch))
                for batch in range(batches)
            ]
        )

    spans = materialize_result(
        spark,
        lambda: find_repeated_spans(
            materialize_result(spark, find_candidates), texts, length
        ),
    )
    remaining_segments_sql = """zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, octet_length(bytes)),
        (first, last) -> string(substring(bytes, first + 1, last - first))
    )"""
    return (
        texts.join(broadcast_if_small(spans, 32 * size("spans")), "key", "left")
        .withColumn("spans", coalesce("spans", array()))
        .selectExpr(
            "doc_id",
            "bigint(octet_length(text)) AS n_bytes",
            "spans",
            f"binary(array_join({_bind_text_bytes(remaining_segments_sql)}, '')) AS remaining",
        )
    )


def find_repeated_spans(
    candidates: DataFrame, texts: DataFrame, length: int = MATCH_BYTES
) -> DataFrame:
    """Verify candidates from ``SuffixIndex.add`` and return the repeated ``spans`` for each ``key``."""
    candidates_by_key = candidates.groupBy("key").agg(
        collect_set(struct("start", "end", "anchor")).alias("wanted")
    )
    extract_passages_sql = """transform(
        sort_array(wanted), it -> (it.anchor, it.start, substring(bytes, it.start + 1, it.end - it.start))
    )"""
    occurrences = store(
        texts.join(candidates_by_key.hint("shuffle_hash"), "key")
        .selectExpr(
            "key",
            f"inline({_bind_text_bytes(extract_passages_sql)}) AS (anchor, start, passage)",
        )
        .withColumn("digest", unhex(md5("passage")))
    )
    # Map-side aggregation combines duplicates first, so a frequent passage does not become a hot key.
    passages = store(
        occurrences.groupBy("anchor", "digest", "passage").agg(
            count("*").alias("copies")
        )
    )
    full_matches = passages.filter("copies > 1").selectExpr(
        "digest", "0 AS first", "octet_length(passage) AS last"
    )
    ranges = occurrences.join(
        full_matches.unionByName(_find_partial_matches(passages, length)), "digest"
    )
    return _merge_ranges(
        ranges.selectExpr(
            "key", "int(start + first) AS start", "int(start + last) AS end"
        )
    )


def _bind_text_bytes(expression: str) -> str:
    """Bind the text to ``bytes`` in a SQL expression to avoid copying it for every extracted substring."""
    return f"transform(array(binary(text)), bytes -> {expression})[0]"


def _find_partial_matches(passages: DataFrame, length: int) -> DataFrame:
    """Find the ranges (``first`` to ``last``) shared by distinct passages with the same anchor."""
    anchor_stats = passages.groupBy("anchor").agg(
        expr("count(*) > 1 AND min(copies) = 1 AS undecided"),
        F.sum(octet_length("passage")).alias("size"),
    )
    candidates = passages.join(
        broadcast_if_small(store(anchor_stats.filter("undecided"))), "anchor"
    )
    small_anchor_matches = (
        candidates.filter(col("size") <= ANCHOR_BYTES)
        .repartition("anchor")
        .groupBy("anchor")
        .agg(collect_list(struct("digest", "passage")).alias("passages"))
        .mapInArrow(
            lambda batches: find_repeated_windows(batches, length),
            "digest binary, first bigint, last bigint",
        )
    )
    # Skewed anchors, such as those in boilerplate lines, are distributed across tasks by window digest.
    windows = (
        candidates.filter(col("size") > ANCHOR_BYTES)
        .selectExpr(
            "digest",
            "passage",
            f"explode(sequence(0, octet_length(passage) - {length})) AS first",
        )
        .selectExpr(
            "digest",
            "first",
            f"unhex(md5(substring(passage, first + 1, {length}))) AS content",
        )
    )
    repeated_windows = windows.join(
        windows.groupBy("content").count().filter("count > 1"), "content", "semi"
    )
    return small_anchor_matches.unionByName(
        repeated_windows.selectExpr("digest", "first", f"first + {length} AS last")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = ranges.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    merged = runs.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
