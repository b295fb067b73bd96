import re

import pytest

from claimsieve.llm import decontamination, jobs
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    read_sample_texts,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_matches(texts: list, items: list, threshold: float) -> list[list[tuple]]:
    item_shingles = [
        (item_id, item) for item_id, item in enumerate(map(shingles, items)) if item
    ]
    containment = [
        [(item_id, len(item & doc) / len(item)) for item_id, item in item_shingles]
        for doc in map(shingles, texts)
    ]
    return [[match for match in row if match[1] >= threshold] for row in containment]


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.75, 2**20), (0.4, 6000)])
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, threshold, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [generate_text(f"item {size}", size) for size in range(5, 160, 6)]
    texts_with_items = [
        f"{generate_text(seed, 20 * seed)}\n{replace_random_words(items[seed % len(items)], seed, seed % 4)} {generate_text(-seed, 50)}"
        for seed in range(150)
    ]
    reformatted = f"“{items[9].upper().replace(' ', ', ')}” and «{items[3]}»"
    split_item = f"{items[20][:400]} {generate_text(0, 100_000)} {items[20][400:]}"
    texts, items = [*texts_with_items, reformatted, split_item, *EDGE_CASE_TEXTS], [
        *items,
        None,
        "",
        "two words",
    ]
    result_df = decontamination.find_contamination(
        make_documents(spark, texts),
        create_local_df(spark, enumerate(items), ITEM_SCHEMA),
        threshold,
    )
    expected = reference_matches(texts, items, threshold)
    assert [
        list(map(tuple, row.matches)) for row in collect_sorted_by_id(result_df)
    ] == expected
    assert (
        expected[150] == [(3, 1), (9, 1)] and expected[151] and not all(expected[:150])
    )


def test_drop_contaminated_filters_rows_independently(spark, large_lookups):
    item = generate_text("item", 30)
    clean = generate_text("clean", 80)
    items = create_local_df(spark, [(None, item), (None, item)], ITEM_SCHEMA)
    docs = make_documents(
        spark,
        [clean, f"{clean} {item}", item, item, item, None],
        ids=[1, 1, 2, 2, None, None],
    )
    filtered_df = decontamination.drop_contaminated(docs, items)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(filtered_df)] == [
        (1, clean),
        (None, None),
    ]


def test_empty_input(spark):
    items = create_local_df(spark, [(1, "a b c d e")], ITEM_SCHEMA)
    assert (
        decontamination.find_contamination(make_documents(spark, []), items).count()
        == 0
    )
    assert (
        decontamination.find_contamination(
            make_documents(spark, ["a b c d e"]), items.limit(0)
        )
        .first()
        .matches
        == []
    )


def test_job_matches_reference_on_sample_data(spark, medium_dir):
    expected = reference_matches(
        read_sample_texts(medium_dir), read_sample_texts(medium_dir, "benchmark"), 0.75
    )
    rows = collect_sorted_by_id(jobs.benchmark_contamination(spark, medium_dir))
    assert [(row.contaminated, row.n_items) for row in rows] == [
        (bool(matches), len(matches)) for matches in expected
    ]
    assert any(expected)
