import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import trim

from claimsieve.llm import jobs
from claimsieve.llm.token_cache import count_tokens
from claimsieve.llm.tokenizing import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def reference_token_counts(tokenizer: Tokenizer, texts: list) -> list[int]:
    if tokenizer.library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.vocabulary)
        return [len(model.encode(text or "")) for text in texts]
    model = tokenizers.Tokenizer.from_buffer(tokenizer.vocabulary)
    return [len(model.encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_match_reference_library(spark, file):
    rng = random.Random(2)
    parts = [
        " ",
        " ",
        " ",
        "▁",
        "\n",
        "the",
        "ing",
        "Á",
        "漢",
        "🙂",
        "1",
        ".",
        "<s>",
        "\x00",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *("".join(rng.choices(parts, k=size % 25)) for size in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(file)
    counts_df = make_documents(spark, texts).select(
        "doc_id", tokenizer.count("text").alias("tokens")
    )
    assert [
        row.tokens for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(tokenizer, texts)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, out_dir, large_lookups
):
    tokenizer = Tokenizer.from_file(jobs.TOKENIZER_FILE)
    first_df = count_tokens(
        make_documents(spark, ["a b", "a b", None, "", "c"], ids=[1, 1, 2, 3, None]),
        tokenizer,
        out_dir,
    )
    assert [tuple(row) for row in collect_sorted_by_id(first_df)] == [
        (1, 3, 2, False),
        (1, 3, 2, False),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (None, 1, 1, False),
    ]
    assert spark.read.parquet(out_dir).count() == 3

    # Simulate the duplicate cache entries that two concurrent runs would write.
    cache_path = f"{out_dir}/tokenizer={tokenizer.digest}"
    spark.read.parquet(cache_path).write.parquet(cache_path, mode="append")
    second_df = count_tokens(
        make_documents(spark, [" a b ", "new text here"]),
        tokenizer,
        out_dir,
        normalise=trim,
    )
    assert [
        (row.n_tokens, row.cache_hit) for row in collect_sorted_by_id(second_df)
    ] == [(2, True), (3, False)]
    assert spark.read.parquet(out_dir).count() == 7

    other_tokenizer_df = count_tokens(
        make_documents(spark, ["a b"]),
        Tokenizer.from_file("byte_bpe_50k.json"),
        out_dir,
    )
    assert not other_tokenizer_df.first().cache_hit


def test_count_tokens_handles_empty_input(spark, out_dir):
    assert (
        count_tokens(
            make_documents(spark, []), Tokenizer.from_file(jobs.TOKENIZER_FILE), out_dir
        ).count()
        == 0
    )


def test_token_counts_job_matches_reference_on_sample_data(spark, small_dir):
    texts = read_sample_texts(small_dir)
    counts = reference_token_counts(Tokenizer.from_file(jobs.TOKENIZER_FILE), texts)
    expected = [
        (len(text.encode()), count, count > 4096)
        for text, count in zip(texts, counts, strict=True)
    ]
    assert [
        tuple(row)[1:4]
        for row in collect_sorted_by_id(jobs.token_counts(spark, small_dir))
    ] == expected
