import pytest

from claimsieve.llm.staging import Corpus
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import collect_sorted_by_id, make_documents

EDGE_IDS = [-(2**63), -(2**63) + 1, *range(-130, 130), 2**40, 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize("shuffled", [False, True])
def test_key_filters_split_corpus_into_matched_and_unmatched_rows(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("large_lookups")
    selected_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    keys_df = create_local_df(
        spark, [(key,) for key in [*selected_ids, 63, 5000, None]], "key bigint"
    )
    docs = make_documents(spark, ["text"] * len(EDGE_IDS), EDGE_IDS).selectExpr(
        "*", "1 AS word", "2 AS bits"
    )
    corpus = Corpus.of(docs)
    unmatched_df = corpus.without(keys_df)
    assert unmatched_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(unmatched_df)] == [
        key for key in EDGE_IDS if key not in selected_ids
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(corpus.among(keys_df).select("doc_id"))
    ] == selected_ids


def test_texts_are_not_shuffled_when_key_count_exceeds_broadcast_limit(
    spark, large_lookups, capsys
):
    corpus = Corpus.of(make_documents(spark, ["text"] * 192))
    unmatched_df = corpus.without(spark.range(0, 192, 2).toDF("key"))
    unmatched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [row.doc_id for row in collect_sorted_by_id(unmatched_df)] == list(
        range(1, 192, 2)
    )
