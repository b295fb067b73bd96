import random
import re
from collections import Counter

from claimsieve.llm import jobs, repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]
    ]
    measures = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in WORD.findall(line)
        ),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts, first_positions = Counter(ngrams), {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        target_ngrams = (
            set(counts) if n > 4 else {max(counts, key=counts.get, default=None)}
        )
        repeat_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if ngram in target_ngrams and start != first_positions[ngram]
        ]
        covered_positions = {
            start + offset for start in repeat_starts for offset in range(n)
        }
        measures[f"{'dup' if n > 4 else 'top'}_{n}gram_chars"] = sum(
            len(words[position]) for position in covered_positions
        )
        if n == 8:
            recurring_starts = [
                start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
            ]
            measures["n_repeat_words"] = len(
                {start + offset for start in recurring_starts for offset in range(8)}
            )
    return measures


def test_measures_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "é ", "\n", "longer-than-eight "]
    random_texts = ["".join(rng.choices(parts, k=size)) for size in range(0, 400, 7)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "same " * 5000,
        "a b\na b\n\n\n \n \na b \na b",
        *[generate_text(1, 300_000)] * 2,
    ]
    measures_df = make_documents(spark, texts).select(
        "doc_id", repetition.measure_repetition("text").alias("measures")
    )
    assert [
        row.measures.asDict() for row in collect_sorted_by_id(measures_df)[:-1]
    ] == [reference_measures(text) for text in texts[:-1]]


def test_drops_short_and_repetitive_texts_and_preserves_other_rows(spark):
    clean = generate_text(2, 200)
    passage = generate_text(3, 40)
    texts = [
        clean,
        clean,
        generate_text(4, 20),
        generate_text(4, 19),
        None,
        f"{passage} {generate_text(5, 200)} {passage}",
        "spam " * 50,
    ]
    docs = make_documents(spark, texts, ids=[1, 1, None, 2, 3, 4, 5])
    filtered_df = repetition.drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [1, 1, None]
    assert repetition.drop_repetitive(make_documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, small_dir):
    for row, text in zip(
        collect_sorted_by_id(jobs.repetition_report(spark, small_dir)),
        read_sample_texts(small_dir),
        strict=True,
    ):
        expected = reference_measures(text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and not row.exceeded)
