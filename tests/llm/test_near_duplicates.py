import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from claimsieve.llm import near_duplicates
from claimsieve.llm.components import connected_components
from claimsieve.llm.minwise import Similarity
from claimsieve.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from claimsieve.llm.staging import union_all
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
)


def reference_components(texts: list) -> list[tuple[int, int]]:
    """Compute each text's distinct shingle count and component ID by comparing all pairs."""
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingles), components, strict=True))


def make_numbered_words(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{number}" for number in range(start, stop))


def assert_matches_brute_force(spark, texts: list, similarity: Similarity) -> None:
    random.Random(5).shuffle(texts)
    rows = collect_sorted_by_id(
        near_duplicate_groups(make_documents(spark, texts), similarity)
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == reference_components(
        texts
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.fixture
def sent_leaves(monkeypatch) -> list[list[list[int]]]:
    """Record, per inspected depth, the keys of each leaf whose sketches are shuffled for comparison."""
    leaves_by_depth = []
    original_clusters = near_duplicates._clusters

    def spy_clusters(leaves, similarity):
        keys_by_leaf = defaultdict(list)
        for row in union_all(leaves).collect():
            keys_by_leaf[row.node, row.block].append(row.key)
        leaves_by_depth.append(sorted(map(sorted, keys_by_leaf.values())))
        return original_clusters(leaves, similarity)

    monkeypatch.setattr(near_duplicates, "_clusters", spy_clusters)
    return leaves_by_depth


def test_groups_match_brute_force(spark):
    # A Jaccard similarity of 30/40 is exactly at the threshold; 29/40 is just below it.
    at_threshold = [
        make_numbered_words(pair, 0, n_words)
        for pair in range(150)
        for n_words in (34, 44)
    ]
    below_threshold = [
        make_numbered_words(f"below{pair}", 0, n_words)
        for pair in range(30)
        for n_words in (33, 44)
    ]
    chain = [
        make_numbered_words("chain", start, start + 80) for start in range(0, 300, 10)
    ]
    long_texts = [
        replace_random_words(generate_text("long", 50_000), seed, n_edits)
        for seed, n_edits in enumerate((0, 500, 5000))
    ]
    case_variants = ["ONE", "two\nWORDS", "Ünïcödé", "ünïcödé"]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            *at_threshold,
            *below_threshold,
            *chain,
            *long_texts,
            *case_variants,
        ],
        Similarity(),
    )


@pytest.mark.parametrize("depths", [(1, 4, 7), (1,)])
def test_oversized_nodes_preserve_all_matches(
    spark, monkeypatch, large_lookups, depths
):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 15_000)
    variants = [
        replace_random_words(generate_text("family", 150), seed, 1 + seed % 7)
        for seed in range(150)
    ]
    template = generate_text("template", 60)
    templated = [
        f"{template} {make_numbered_words(seed // 2, 0, 11 + seed % 2)}"
        for seed in range(100)
    ]
    texts = [*variants, *templated, *[generate_text("copy", 30)] * 100]
    assert_matches_brute_force(spark, texts, Similarity(leaf_size=16, depths=depths))


def test_leaf_shared_across_trees_is_shuffled_once(spark, sent_leaves):
    texts = [
        make_numbered_words(pair, 0, n_words)
        for pair in range(20)
        for n_words in (100, 101)
    ]
    rows = collect_sorted_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert sent_leaves == [[[key, key + 1] for key in range(0, 40, 2)]]
    assert [(row.n_shingles, row.component_id) for row in rows] == reference_components(
        texts
    )


def test_splitting_oversized_nodes_skips_singleton_leaves_and_preserves_edge_case_groups(
    spark, sent_leaves
):
    template = generate_text("template", 30)
    texts = [
        *(
            f"{template} {make_numbered_words(seed // 2, 0, 30 + seed % 2)}"
            for seed in range(120)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = [
        None if position % 5 == 0 else position // 3 for position in range(len(texts))
    ]
    rows = near_duplicate_groups(
        make_documents(spark, texts, ids), Similarity(leaf_size=16, depths=(1, 4))
    ).collect()
    assert len(sent_leaves) == 2 and min(map(len, sent_leaves[1])) > 1

    groups = reference_components(texts)
    min_id_by_group = {
        group: min(
            (
                doc_id
                for doc_id, (_, doc_group) in zip(ids, groups)
                if doc_group == group and doc_id is not None
            ),
            default=None,
        )
        for _, group in groups
    }
    expected = [
        (doc_id, size, min_id_by_group[group])
        for doc_id, (size, group) in zip(ids, groups, strict=True)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        min_id_by_group.values()
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    docs = make_documents(
        spark,
        [text, text, other_text, replace_random_words(text, 1, 1), text, None, None],
        ids=[4, 4, 4, None, 7, 8, 8],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated_df.collect()) == {
        (4, text): 1,
        (4, other_text): 1,
        (8, None): 2,
    }


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_higher_recall_requires_more_trees():
    assert (
        Similarity(recall=0.9).trees
        < Similarity(recall=0.99).trees
        < Similarity().trees
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (path[1], path[0]),
    ]
    components = connected_components(
        create_local_df(spark, edges, "key bigint, other bigint")
    ).collect()
    assert sorted(components) == [(key, 0) for key in range(1, 60)] + [
        (key, 100) for key in range(101, 200)
    ]
