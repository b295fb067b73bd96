"""Perplexity-based quality filtering with a language model trained on trusted text."""

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, greatest, lit, when

from claimsieve.llm import kneser_ney
from claimsieve.llm.perplexity import cross_entropy
from claimsieve.llm.staging import Corpus, broadcast_if_small, store, materialize_result

# Histogram resolution. Quantiles use all documents, with scores rounded up to 1 / BINS_PER_BIT bits per token.
BINS_PER_BIT = 256


@dataclass(frozen=True)
class QualityRules:
    """Language model and perplexity threshold settings.

    Each language's threshold is the midpoint, in bits, between the median and the ``tail_quantile`` of its
    documents. It is at least ``min_ratio`` times the median perplexity, so a clean corpus loses almost no
    documents. Scores of short texts are noisy, so each text is smoothed with a prior of ``prior_tokens``
    tokens at the median perplexity.
    """

    order: int = 2
    min_count: int = 2
    tail_quantile: float = 0.95
    min_ratio: float = 2.5
    prior_tokens: int = 20


def classify(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``kept`` for each row.

    The model is trained on documents labeled with ``quality`` 1 and not ``toxic``; documents with
    conflicting labels are not trusted. Quantiles exclude the training documents, whose perplexity is
    biased low, and use distinct scores so that duplicates cannot skew them. The threshold is inclusive.

    Null and blank texts are rejected. A null language is treated as a separate language. A language with
    no trusted documents, or only trusted ones, has no threshold, and its documents are kept. Rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    corpus = Corpus.of(docs)
    return materialize_result(
        docs.sparkSession, lambda: _classify_corpus(corpus, labels, rules).drop("key")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``classify`` marks as kept, unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(
        materialize_result(
            docs.sparkSession,
            lambda: _classify_corpus(corpus, labels, rules).filter("NOT kept"),
        )
    )


def _classify_corpus(
    corpus: Corpus, labels: DataFrame, rules: QualityRules
) -> DataFrame:
    docs = corpus.select("doc_id", "lang", "text")
    trust_flags = labels.groupBy("doc_id").agg(
        expr("every(quality <=> 1 AND NOT toxic <=> 1) AS trusted")
    )
    trusted_keys = store(
        docs.join(trust_flags.filter("trusted"), "doc_id").select("key", "trusted")
    )
    model = kneser_ney.train(
        corpus.among(trusted_keys).select("lang", "text"), rules.order, rules.min_count
    )
    scores = store(
        cross_entropy(docs, model).join(broadcast_if_small(trusted_keys), "key", "left")
    )

    quantiles = broadcast_if_small(
        store(
            _compute_quantiles(scores.filter("trusted IS NULL AND n_tokens > 1"), rules)
        )
    )
    margin = greatest(expr("(tail - median) / 2"), lit(log2(rules.min_ratio)))
    threshold = col("median") + margin * (1 + rules.prior_tokens / col("n_tokens"))
    return (
        docs.join(scores, "key")
        .join(quantiles, "language", "left")
        .select(
            "key",
            "doc_id",
            "lang",
            "n_tokens",
            F.pow(2.0, "bits").alias("perplexity"),
            F.pow(2.0, threshold).alias("max_perplexity"),
            (
                (col("n_tokens") > 1) & coalesce(col("bits") <= threshold, lit(True))
            ).alias("kept"),
        )
    )


def _compute_quantiles(scores: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``median`` and ``tail`` bits per language from a histogram that does not grow with the corpus."""
    distinct_scores = scores.select("language", "bits").dropna().distinct()
    histogram = distinct_scores.groupBy(
        "language", (ceil(col("bits") * BINS_PER_BIT) / BINS_PER_BIT).alias("bits")
    ).count()
    window = Window.partitionBy("language")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bits")) / F.sum("count").over(window),
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("bits")))

    return cdf.groupBy("language").agg(
        quantile(0.5).alias("median"), quantile(rules.tail_quantile).alias("tail")
    )
