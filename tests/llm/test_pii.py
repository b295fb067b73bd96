"""All addresses, numbers, names and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from claimsieve.llm import jobs, pii
from claimsieve.llm.weak_supervision import LabelModel, fit_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    parts = [
        "a@b.c",
        *"@.. -_+(1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "4111111111111111",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(parts, k=size % 30)) for size in range(1500)),
        "a@b.c_d@e.f 99999999999.1.1.1 1.2.3.4.5.6.7.8 +4111 1111 1111 1111",
        "é 10.0.0.1, x@y.zz, " * 2000,
    ]
    pathological_texts = [
        "x" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    docs = make_documents(spark, texts + pathological_texts)
    rows = collect_sorted_by_id(
        docs.select("doc_id", pii.PiiModel.fit(docs).spans("text").alias("found"))
    )
    actual = [
        sorted((span.kind, span.start, span.end) for span in row.found if span.base)
        for row in rows
    ]
    assert actual == [
        *(sorted(reference_spans(text)) for text in texts),
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_redacts_base_and_model_detected_spans_and_preserves_clean_text(spark):
    filler = generate_text(1, 600)
    redactions = {
        "Mail jo@example.org from 192.0.2.7.": "Mail [EMAIL] from [IP].",
        f"🙂 {filler} +1 (202) 555-0143 {filler} 4111-1111-1111-1111": f"🙂 {filler} [PHONE] {filler} [CARD]",
        "root@192.0.2.7 and +12 345 192.0.2.7@example.org!": "[EMAIL] and [PHONE][EMAIL]!",
        "Call me at (202) 555-0199 today": "Call me at [NUMBER] today",
        "paid by 4111111111111111 12/28": "paid by [PAYMENT] 12/28",
        "Amex card 3782 822463 10005 expires soon": "Amex card [CARD] expires soon",
        'password=n0tAreal0ne and token = "0123456789abcdef0123"': 'password=[SECRET] and token = "[SECRET]"',
        "Dear Maria Example, as Mr. Quill Madeupson said": "Dear [NAME], as Mr. [NAME] said",
    }
    hard_negatives = [
        "the Apache License, Version 2.0",
        "order 1234567 of 2026-01-02",
        "commit 0a1b2c3d4e5f",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        filler,
        *hard_negatives,
        "with a wrong check digit 4111111111111112",
    ]
    docs = make_documents(
        spark,
        [*redactions, *clean, *redactions],
        ids=[*range(len(redactions) + len(clean)), *[None] * 8],
    )
    redacted_df = pii.redact_documents(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *redactions.values(),
        *clean,
        *redactions.values(),
    ]


def test_empty_input(spark):
    assert pii.redact_documents(make_documents(spark, [])).count() == 0


def test_label_model_recovers_reliabilities_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(9)
    reliabilities = np.array([0.97, 0.85, 0.62, 0.6])
    y_true = np.where(rng.random(40_000) < 0.3, 1, -1)
    is_correct, has_vote = (
        rng.random((2, len(y_true), 4)) < np.array([reliabilities, [0.7] * 4])[:, None]
    )
    votes = np.where(is_correct, 1, -1) * y_true[:, None] * has_vote
    vote_patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    label_model = LabelModel.fit(vote_patterns, counts)
    assert label_model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    assert label_model.share == pytest.approx(0.3, abs=0.03)

    weight_tables = fit_classifier(
        label_model, vote_patterns, np.zeros((len(vote_patterns), 0), int), 1, counts
    )
    held_out = votes[30_000:]
    y_true = y_true[30_000:] > 0
    features = np.column_stack([held_out + 1, held_out.any(axis=1)])
    log_odds = sum(
        np.array(weights)[column]
        for weights, column in zip(weight_tables, features.T, strict=True)
    )
    assert (
        np.mean((log_odds > 0) == y_true)
        > np.mean((held_out.sum(axis=1) > 0) == y_true) + 0.03
    )


def test_job_matches_reference_on_sample_data_without_python_udfs(
    spark, medium_dir, capsys
):
    result_df = jobs.personal_data(spark, medium_dir)
    for row, text in zip(
        collect_sorted_by_id(result_df), read_sample_texts(medium_dir), strict=True
    ):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [span[0] for span in spans].count(k) for k in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9@]|AKIA", text) or not row.spans
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
