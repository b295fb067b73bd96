"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but
the last return only the ``documents`` columns. Every column is nullable, duplicate rows count as
separate documents, and empty input produces empty output. Each result is materialized as Parquet on
shared storage, so losing an executor does not recompute completed stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimsieve.llm import decontamination, jobs, near_duplicates, pii, quality
from claimsieve.llm.staging import store
from claimsieve.sources.storage import scratch_path, scratch_scope
from claimsieve.sources.tables import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a quality model trained on documents trusted in ``labels``."""
    return quality.drop_low_quality(
        _prepare_documents(docs), jobs.read_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return near_duplicates.drop_near_duplicates(_prepare_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Texts with no words are always kept."""
    return decontamination.drop_contaminated(
        _prepare_documents(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted_df = pii.redact_documents(_prepare_documents(docs))
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. Null or empty text contributes only its EOS token."""
    return jobs.pack_documents(_prepare_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_path = scratch_path(spark)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), result_path)
    return docs
