import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, lit

from claimsieve.llm import jobs, sharding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def reference_shard_positions(sizes: list[int], n_shards: int) -> list[tuple[int, int]]:
    shards = [
        (2 * end - size) * n_shards // (2 * sum(sizes))
        for end, size in zip(accumulate(sizes), sizes, strict=True)
    ]
    return [
        (shard, position - shards.index(shard)) for position, shard in enumerate(shards)
    ]


def test_job_balances_shards_by_cumulative_size(spark, medium_dir):
    texts = [text.encode() for text in read_sample_texts(medium_dir)]
    sizes = [len(text) + 8 for text in texts]
    rows = collect_sorted_by_id(jobs.balanced_shards(spark, medium_dir))
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert [(row.shard, row.slot) for row in rows] == reference_shard_positions(
        sizes, 24
    )
    for shard in range(24):
        assert abs(
            sum(row.size for row in rows if row.shard == shard) - sum(sizes) / 24
        ) <= max(sizes)


def test_duplicate_rows_with_null_sizes_are_distributed_evenly(spark):
    docs = make_documents(spark, [None] * 60, ids=[None] * 10 + [7] * 50).withColumn(
        "shard", lit("stale")
    )
    rows = sharding.assign_shards(docs, col("n_chars"), ["doc_id"], 4).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(rank, 15) for rank in range(60)
    ]
    assert {row.shard for row in rows if row.doc_id is None} == {0}
    assert {row["size"] for row in rows} == {"mine"}


def test_writes_every_document_exactly_once(spark, out_dir):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 900) for seed in range(30))]
    rows = collect_sorted_by_id(
        sharding.write_shards(make_documents(spark, texts), out_dir, 5)
    )
    assert [row.text for row in rows] == texts
    assert [(row.shard, row.slot) for row in rows] == reference_shard_positions(
        [len((t or "").encode()) + 8 for t in texts], 5
    )


def test_fewer_rows_than_shards_and_empty_input(spark):
    size_col = sharding.record_size("text")
    sharded_df = sharding.assign_shards(
        make_documents(spark, ["a", "b"]), size_col, ["doc_id"], 24
    )
    assert Counter((row.shard, row.slot) for row in sharded_df.collect()) == {
        (6, 0): 1,
        (18, 0): 1,
    }
    assert (
        sharding.assign_shards(
            make_documents(spark, []), size_col, ["doc_id"], 24
        ).count()
        == 0
    )
