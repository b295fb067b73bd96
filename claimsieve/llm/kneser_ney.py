"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) for each language.

The model is stored so that scoring takes a single join. An n-gram's weight is its log probability
gain over backing off, plus the log of its own back-off factor as the context of the next token.
A document's log probability is then the sum of the weights of its n-grams of every order that are
in the model, plus the unknown-word log probability for each token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    log2,
    rint,
    try_divide,
    when,
)

from claimsieve.llm.ngrams import ngram_key, language_id, tokenise_batches
from claimsieve.llm.staging import broadcast_if_small, session_option, store, union_all
from claimsieve.llm.text_arrays import run_bounds
from claimsieve.sources.storage import scratch_path, scratch_scope

# Weights are fixed-point integers at this scale, so sums do not depend on aggregation order.
UNITS_PER_BIT = 2**20
# Number of passes used to count and score n-grams. Each pass frees its shuffle files before the
# next one starts, which keeps scratch space usage below the size of the corpus.
WAVES = 4
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, stored as ``weights`` (gram, weight) and ``languages`` (language, unknown_bits)."""

    order: int
    weights: DataFrame
    languages: DataFrame


def train(docs: DataFrame, order: int = 2, min_count: int = 2) -> LanguageModel:
    """Train on all rows of ``docs``, which has columns ``lang`` and ``text``. Null text is treated as empty.

    N-grams of two or more tokens seen fewer than ``min_count`` times are pruned, and their probability
    mass goes to the next lower order. A ``min_count`` of 1 gives the standard unpruned model.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    spark = docs.sparkSession
    weights_path = scratch_path(spark)
    languages_path = scratch_path(spark)
    with scratch_scope(spark), session_option(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        counts = {order: _count_ngrams(docs, order)}
        for n in range(order - 1, 0, -1):
            counts[n] = store(
                counts[n + 1].groupBy("language", *_word_columns(n)).count()
            )

        weights, lower_order_probs = [], None
        for n in range(1, order + 1):
            meets_min_count = col("count") >= (min_count if n > 1 else 1)
            probs, contexts = _estimate_probabilities(
                counts[n], n, meets_min_count, lower_order_probs
            )
            # A pruned n-gram has no weight, but higher-order n-grams with that suffix still need its probability.
            lower_order_probs = store(
                probs if n < order else probs.filter(meets_min_count)
            )
            gain = log2(expr("probability / backed_off"))
            weights.append(
                lower_order_probs.filter(meets_min_count).select(
                    ngram_key(_word_columns(n)).alias("gram"), gain.alias("bits")
                )
            )
            if n == 1:
                unknown_bits = contexts.selectExpr(
                    "language", "-log2(back_off / (types + 1)) AS unknown_bits"
                )
                languages = store(unknown_bits, languages_path)
            else:
                context_key = ngram_key(_word_columns(n)[:-1]).alias("gram")
                weights.append(
                    contexts.select(context_key, log2("back_off").alias("bits"))
                )
        total_weight = F.sum(rint(col("bits") * UNITS_PER_BIT).cast("long")).alias(
            "weight"
        )
        return LanguageModel(
            order,
            store(union_all(weights).groupBy("gram").agg(total_weight), weights_path),
            languages,
        )


def _word_columns(order: int) -> list[str]:
    """Return an n-gram's column names in reading order, numbered by distance from the predicted token."""
    return [f"word_{lag}" for lag in reversed(range(order))]


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    key_columns = ["language", *_word_columns(order)]

    def count_for_pass(texts: DataFrame, pass_index: int) -> DataFrame:
        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, tokens in tokenise_batches(batches, order):
                positions, doc_indices = tokens.places()
                ngrams = tokens.grams(positions, order)
                selected = np.flatnonzero(ngrams % WAVES == pass_index)
                selected = selected[np.argsort(ngrams[selected])]
                bounds = run_bounds(ngrams[selected])
                unique_indices = selected[bounds[:-1]]
                words = [
                    tokens.hashes[positions[unique_indices] - lag].view(np.int64)
                    for lag in reversed(range(order))
                ]
                values = [
                    batch["language"].take(doc_indices[unique_indices]),
                    *words,
                    np.diff(bounds),
                ]
                yield pa.record_batch(values, [*key_columns, "count"])

        partial_counts = texts.mapInArrow(
            compute_partial_counts,
            ", ".join(f"{name} bigint" for name in [*key_columns, "count"]),
        )
        return partial_counts.groupBy(*key_columns).agg(F.sum("count").alias("count"))

    paths = [scratch_path(docs.sparkSession) for _ in range(WAVES)]
    with scratch_scope(docs.sparkSession):
        texts = store(docs.select(language_id("lang").alias("language"), "text"))
        return union_all(
            [
                store(count_for_pass(texts, pass_index), path)
                for pass_index, path in enumerate(paths)
            ]
        )


def _estimate_probabilities(
    counts: DataFrame,
    order: int,
    meets_min_count: Column,
    lower_order_probs: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the n-grams with ``probability`` and its ``backed_off`` term, and the contexts with ``back_off``."""
    discount = when(meets_min_count, expr("discounts[least(count, 3) - 1]")).otherwise(
        col("count")
    )
    discounted_df = counts.join(
        broadcast_if_small(store(_compute_discounts(counts))), "language"
    ).withColumn("discount", discount)
    context_columns = ["language", *_word_columns(order)[:-1]]
    contexts = store(
        discounted_df.groupBy(*context_columns).agg(
            F.sum("count").alias("total"),
            count("*").alias("types"),
            (F.sum("discount") / F.sum("count")).alias("back_off"),
        )
    )
    ngrams = discounted_df.drop("discounts").join(contexts, context_columns)
    if lower_order_probs is None:
        ngrams = ngrams.withColumn("lower", expr("1 / (types + 1)"))
    else:
        suffix_columns = ["language", *_word_columns(order - 1)]
        ngrams = ngrams.join(
            lower_order_probs.select(
                *suffix_columns, col("probability").alias("lower")
            ),
            suffix_columns,
        )
    probs = ngrams.selectExpr(
        "language",
        *_word_columns(order),
        "count",
        "back_off * lower AS backed_off",
        "(count - discount) / total + back_off * lower AS probability",
    )
    return probs, contexts


def _compute_discounts(counts: DataFrame) -> DataFrame:
    """Estimate each language's three ``discounts`` from the number of n-grams seen one to four times."""

    def count_with_frequency(frequency: int) -> Column:
        return count_if(col("count") == frequency)

    def estimate_discount(frequency: int, fallback: float) -> Column:
        ratio = try_divide(
            count_with_frequency(1),
            count_with_frequency(1) + 2 * count_with_frequency(2),
        ) * try_divide(
            count_with_frequency(frequency + 1), count_with_frequency(frequency)
        )
        estimate = frequency - (frequency + 1) * ratio
        return when((estimate > 0) & (estimate < frequency), estimate).otherwise(
            fallback
        )

    discounts = [
        estimate_discount(frequency, fallback)
        for frequency, fallback in enumerate(FALLBACK_DISCOUNTS, 1)
    ]
    return counts.groupBy("language").agg(array(*discounts).alias("discounts"))
