"""Jobs that run each corpus operator on the stored tables with its production parameters.

Tables are read from ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from claimsieve.llm import (
    decontamination,
    near_duplicates,
    packing,
    pii,
    quality,
    repeated_passages,
    repetition,
    sharding,
    token_cache,
    warc_reader,
    warc_writer,
)
from claimsieve.llm.staging import or_empty, store
from claimsieve.llm.tokenizing import Tokenizer
from claimsieve.sources.storage import output_folder
from claimsieve.sources.tables import repartition_if_small, table_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_COUNT = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's base PII spans and list all spans, including those added by the classifier."""
    docs = _read_documents(spark, data_dir)
    spans_df = docs.select(
        "doc_id", pii.PiiModel.fit(docs).spans("text").alias("found")
    )
    spans_df = spans_df.withColumn("base", F.filter("found", lambda span: span["base"]))

    def filter_by_kind(spans: str, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: str) -> Column:
        ordered = concat(*(filter_by_kind(spans, kind) for kind in pii.KIND_NAMES))
        return array_join(
            transform(
                ordered,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences of the allowed lengths."""
    n_tokens = Tokenizer.from_file(tokenizer_file).count("text") + 1
    return packing.pack_sequences(
        docs.select("doc_id", n_tokens.alias("n_tokens")),
        packing.sequence_costs(SEQUENCE_LENGTHS),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Assign each document, or chunk of a long document, to a position in a training sequence."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_file)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition filter."""
    rules = repetition.RepetitionRules()
    metrics = col("measures")
    metrics_df = _read_documents(spark, data_dir).select(
        "doc_id", repetition.measure_repetition("text").alias("measures")
    )
    count_fields = [
        name
        for name in repetition.REPETITION_METRICS
        if name not in repetition.COVERAGE_LIMITS
    ]
    return metrics_df.select(
        "doc_id",
        *(metrics[name].alias(name) for name in count_fields),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in repetition.COVERAGE_LIMITS),
        array_join(rules.exceeded(metrics), ",").alias("exceeded"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Count each document's tokens. Without ``cache_dir``, the cache starts empty in a new directory."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    counts = token_cache.count_tokens(
        _read_documents(spark, data_dir), tokenizer, output_folder(spark, cache_dir)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "cache_hit"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    matches_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("max_containment"),
        "matches",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    files = warc_writer.write_archives(
        pages, f"{output_folder(spark, out_dir)}/archives"
    )
    headers = col("headers")
    records = store(
        warc_reader.read_archives(files).select(
            headers[warc_writer.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.filter("record_type = 'response'")
    payloads = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    return responses.unionByName(
        revisits.join(payloads, "response", "left"), allowMissingColumns=True
    ).drop("response")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report how much was removed from each document."""
    return repeated_passages.remove_repeated_passages(
        _read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Assign each document a shard and slot in id order, balancing the shards by byte size."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        crc32(or_empty("text").cast("binary")).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        doc_sizes, col("size"), ["doc_id", "size", "text_crc32"], shard_count
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first in each group as kept."""
    return near_duplicates.near_duplicate_groups(_read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document by perplexity, using a model trained on those labelled high quality."""
    return quality.classify(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
