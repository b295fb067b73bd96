import random
from collections import Counter, defaultdict
from itertools import groupby
from math import log2

import pytest

from claimsieve.llm import jobs, kneser_ney, perplexity, quality
from claimsieve.llm.staging import Corpus
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int, min_count: int):
        self.order, self.min_count = order, min_count
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.seen = {n: Counter(counts.values()) for n, counts in self.counts.items()}
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discount(n, count)

    def grams(self, text: str | None) -> list[tuple]:
        words = [
            token
            for _, run in groupby((text or "").encode().split())
            for token in enumerate(run)
        ]
        tokens = [*["begin"] * (self.order - 1), *words, "end"]
        return [
            tuple(tokens[start : start + self.order]) for start in range(len(words) + 1)
        ]

    def discount(self, n: int, count: int) -> float:
        if count == 0 or (n > 1 and count < self.min_count):
            return count
        count_of_counts = self.seen[n]
        capped_count = min(count, 3)
        divisor = (count_of_counts[1] + 2 * count_of_counts[2]) * count_of_counts[
            capped_count
        ]
        estimate = (
            capped_count
            - (capped_count + 1)
            * count_of_counts[1]
            * count_of_counts[capped_count + 1]
            / divisor
            if divisor
            else 0
        )
        return estimate if 0 < estimate < capped_count else capped_count / 2

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return backoff_prob
        return (
            count
            - self.discount(len(ngram), count)
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def bits(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return -sum(log2(self.probability(ngram)) for ngram in ngrams) / len(ngrams)


@pytest.mark.parametrize(("order", "min_count"), [(2, 2), (3, 1), (4, 2)])
def test_cross_entropy_matches_reference(spark, monkeypatch, order, min_count):
    monkeypatch.setattr(perplexity, "PROBE_ONE_IN", 5)
    train_texts = {
        "en": [generate_text(seed % 25, 150) for seed in range(30)] + [""],
        None: [generate_text("other", 200).upper()],
    }
    eval_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150),
        generate_text("new", 5000),
        "bababa " * 30,
        generate_text("other", 50).upper(),
    ]
    langs = [lang for lang, texts in train_texts.items() for _ in texts]
    model = kneser_ney.train(
        make_documents(spark, sum(train_texts.values(), []), langs=langs),
        order,
        min_count,
    )
    docs = make_documents(
        spark,
        [*eval_texts, *eval_texts, "unknown"],
        langs=[*["en"] * len(eval_texts), *[None] * len(eval_texts), "xx"],
    )
    scores = collect_sorted_by_id(
        perplexity.cross_entropy(Corpus.of(docs).select("lang", "text"), model), "key"
    )

    reference_models = [
        ReferenceKneserNey(texts, order, min_count) for texts in train_texts.values()
    ]
    assert [row.bits for row in scores[:-1]] == pytest.approx(
        [ref.bits(t) for ref in reference_models for t in eval_texts], abs=1e-4
    )
    assert scores[-1].bits is None
    context = reference_models[0].grams(generate_text(0, 150))[9][:-1]
    vocabulary = [*reference_models[0].counts[1], ("unseen",)]
    assert sum(
        reference_models[0].probability(context + word) for word in vocabulary
    ) == pytest.approx(1)


def test_predicts_held_out_labels(spark, medium_dir):
    labels = jobs.read_table(spark, medium_dir, "labels")
    predictions = quality.classify(
        jobs.read_table(spark, medium_dir, "documents"),
        labels.filter("doc_id % 3 != 0"),
    )
    held_out = predictions.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out)
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.85 * (confusion_matrix[0, False] + confusion_matrix[0, True])
        > 0
    )


def test_handles_edge_case_rows_and_heavily_duplicated_gibberish(spark, large_lookups):
    rng = random.Random(7)
    gibberish = " ".join("".join(rng.choices("qwxj#%", k=8)) for _ in range(200))
    clean = [generate_text(seed, 200) for seed in range(60)]
    texts = [*clean, *[gibberish] * 70, None, " ", clean[0], "ba", gibberish]
    ids = [*range(60), *[100] * 70, 200, 201, None, 202, 203]
    docs = make_documents(spark, texts, ids, langs=["en"] * (len(texts) - 1) + [None])
    labels = [
        *((doc_id, 1, None) for doc_id in range(30)),
        (100, 1, 0),
        (100, 0, 0),
        (203, 1, 1),
        (None, 1, 0),
    ]
    filtered_df = quality.drop_low_quality(
        docs, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        *range(60),
        202,
        203,
        None,
    ]


def test_keeps_documents_unscored_when_labels_are_empty(spark):
    prediction = quality.classify(
        make_documents(spark, ["some text"]), create_local_df(spark, [], LABEL_SCHEMA)
    ).first()
    assert (prediction.n_tokens, prediction.perplexity, prediction.kept) == (
        3,
        None,
        True,
    )
