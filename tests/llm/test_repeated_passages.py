import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from claimsieve.llm import jobs, repeated_passages, suffix_index
from claimsieve.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_spans,
)
from claimsieve.llm.suffix_index import SuffixIndex
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    read_sample_texts,
)


def reference_passage_removal(
    texts: list, window_size: int = 200
) -> list[tuple[list, bytes]]:
    """Compute each text's removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removal_mask)], remaining)
        )
    return results


@pytest.mark.parametrize("crowded", [False, True])
def test_removal_matches_brute_force(spark, monkeypatch, request, crowded):
    if crowded:
        request.getfixturevalue("large_lookups")
        monkeypatch.setattr(repeated_passages, "ANCHOR_BYTES", 1500)
        monkeypatch.setattr(suffix_index, "ENTRIES_PER_FILE", 400)
    rng = random.Random(4)
    shared_text = generate_text("shared", 120)
    letters = "".join(rng.choices("abcdefgh", k=400))
    excerpts = [
        shared_text[rng.randrange(200) :][: rng.randrange(150, 400)] for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 40)}{excerpt}{generate_text(-seed, 40)}"
            for seed, excerpt in enumerate(excerpts)
        ),
        *(
            replace_random_words(generate_text("near", 400), seed, 4)
            for seed in range(5)
        ),
        *(f"{delimiter}{letters[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{letters[201:]}{delimiter}" for delimiter in "<>"),
        letters[:100],
        letters[100:200],
        "y" * 200,
        "z" * 201,
        *(
            generate_text("period", 50)[:period] * (1000 // period)
            for period in (2, 7, 60, 150, 190, 260)
        ),
        f"{generate_text('long', 20_000)} {generate_text('twice', 60)} and {generate_text('twice', 60)}",
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts), batches=3 + crowded)
    )
    assert [
        (list(map(tuple, row.spans)), row.remaining) for row in rows
    ] == reference_passage_removal(texts)


def test_duplicate_and_null_ids_are_treated_as_separate_documents(spark):
    duplicate = generate_text(1, 50)
    unique = generate_text(2, 50)
    docs = make_documents(
        spark, [duplicate, duplicate, unique, None], ids=[1, 1, 1, None]
    )
    rows = remove_repeated_passages(docs, batches=1).collect()
    remaining = Counter((row.doc_id, row.remaining) for row in rows)
    assert remaining == {(1, b""): 2, (1, unique.encode()): 1, (None, b""): 1}


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, []), batches=2).count() == 0


def test_index_merges_equal_sized_levels_and_finds_existing_text_after_reopening(
    spark, out_dir
):
    texts = [
        *(generate_text(seed, 200) for seed in range(4)),
        f"new start {generate_text(0, 200)[300:700]}",
    ]
    df = create_local_df(spark, enumerate(texts), "key bigint, text string").coalesce(1)
    index = SuffixIndex(spark, out_dir)
    level_sizes = []
    for key in range(4):
        index.add(df.filter(df.key == key))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert [level_dir.name for level_dir in Path(out_dir).glob("level-*")] == [
        index.levels[0].name
    ]

    spans_df = find_repeated_spans(
        SuffixIndex(spark, out_dir).add(df.filter("key = 4")), df
    )
    expected = {
        key: spans
        for key, (spans, _) in enumerate(reference_passage_removal(texts))
        if spans
    }
    assert {
        row.key: list(map(tuple, row.spans)) for row in spans_df.collect()
    } == expected
    assert set(expected) == {0, 4}
    with pytest.raises(ValueError, match="as many as"):
        SuffixIndex(spark, out_dir, length=100)


def test_job_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for spans, remaining in reference_passage_removal(read_sample_texts(small_dir))
    ]
    assert [
        tuple(row)[2:]
        for row in collect_sorted_by_id(jobs.passage_removal(spark, small_dir))
    ] == expected
