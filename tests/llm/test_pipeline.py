from pyspark.sql import DataFrame

import corpus_pipeline
from claimsieve.sources.storage import create_local_df, materialize
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, data_dir: str, docs: DataFrame) -> None:
    labels = create_local_df(
        spark,
        [(doc_id, 1, 0) for doc_id in range(25)],
        "doc_id bigint, quality int, toxic int",
    )
    benchmark = create_local_df(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_affects_only_targeted_documents(spark, out_dir):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(50)} | {
        50: generate_text("long", 30_000),
        None: generate_text("?", 90),
    }
    # The low-quality text and the email address are synthetic.
    cases = {
        60: " ".join(
            f"{word}!!" for word in generate_text("junk", 200).upper().split()
        ),
        61: None,
        62: "",
        63: clean[30],
        64: replace_random_words(clean[31], 1, 2),
        65: f"{generate_text('host', 300)} {BENCHMARK_ITEM}",
        66: f"{generate_text('contact', 100)} jo@example.org",
    }
    rows = [*clean.items(), *cases.items(), (40, clean[40])]
    docs = make_documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    write_tables(spark, out_dir, docs)

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, out_dir))
        rows_by_stage[name] = collect_sorted_by_id(docs)
        assert (
            name == "packing" or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality_classifier"] == [
        *range(41),
        *range(40, 51),
        63,
        64,
        65,
        66,
        None,
    ]
    assert ids_by_stage["near_dedup"] == [*range(51), 65, 66, None]
    assert (
        ids_by_stage["decontamination"] == ids_by_stage["pii"] == [*range(51), 66, None]
    )
    assert {row.doc_id: row.text for row in rows_by_stage["pii"]} == clean | {
        66: f"{generate_text('contact', 100)} [EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["pii"])
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["pii"])


def test_empty_input(spark, out_dir):
    write_tables(spark, out_dir, make_documents(spark, []))
    result_df = corpus_pipeline.run(spark, out_dir)
    assert "sequence_id" in result_df.columns and result_df.count() == 0
