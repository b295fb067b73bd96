"""Small test corpora. All texts are synthetic, including deliberate edge cases and corrupted text."""

import random
from itertools import accumulate, product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsieve.sources.storage import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "document",
    "row",
    "size",
    "count",
    "digest",
    "kept",
    "spans",
    "n_tokens",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  words",
    " lone spaces at both ends ",
    "tab\tvertical\x0bform\x0cfeed\rreturn\nline",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}space\x85next\x1cseparator",
    "zero\x00byte zero\x00 zero",
    "Ünïcödé 漢字 🙂🙂 e\N{COMBINING ACUTE ACCENT} ÉCOLE",
    "# * $ % & | < > <s> </s> <|endoftext|> ▁ ▁mark",
    "x" * 70_000,
]

_WORDS = [
    "".join(parts)
    for parts in product(
        ("ba", "ke", "li", "mo", "nü", "ra", "so", "té", "vu", "zi"), repeat=3
    )
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic text with Zipf-distributed words, deterministic for a given seed."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Build a three-partition document DataFrame with extra columns to test for name collisions."""
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    df = create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))


def read_sample_texts(data_dir: str, table_name: str = "documents") -> list[str]:
    """Read the texts of a sample table, ordered by ID."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])["text"].to_pylist()
