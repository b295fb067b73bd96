import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from claimsieve.llm.warc_reader import list_archives, read_archives
from claimsieve.llm.warc_writer import write_archives
from claimsieve.sources.storage import create_local_df
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(name: str, block: bytes, content_length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nName: {name}\r\nContent-Length: {content_length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress, large_lookups):
    # The pages, their URLs and the archive embedded in one of them are synthetic.
    embedded_archive = (record("quoted", b"not a record") * 40).decode()
    pages = [
        *(
            (page_id, "https://example.org/copy", "é" * 500)
            for page_id in (3, 9, 9, None)
        ),
        *((page_id, "https://example.org/small", "x" * 999) for page_id in (10, 11)),
        (12, None, None),
        (13, "https://example.org/a b\r\nWARC-Type: forged", ""),
        (14, "https://example.org/quoting", embedded_archive),
        (15, "https://example.org/long", generate_text(1, 3000)),
    ]
    pages_df = (
        create_local_df(spark, pages, PAGE_SCHEMA)
        .coalesce(2)
        .withColumns({"key": lit(0), "record": lit(0)})
    )
    files = write_archives(
        pages_df, str(tmp_path / "with space"), compress=compress, file_bytes=5000
    )
    records = read_archives(files, split_bytes=2000).collect()

    by_record_id = {row.headers["warc-record-id"]: row for row in records}
    assert len(by_record_id) == len(pages)
    actual = []
    for row in records:
        response = by_record_id[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert response.headers["warc-type"] == "response"
        assert row is response or (
            row.headers["warc-type"],
            response.headers["warc-page-id"],
        ) == ("revisit", "9")
        actual.append(
            (row.headers.get("warc-page-id", "None"), response.payload.decode())
        )
    assert sorted(actual) == sorted(
        (str(page_id), html or "") for page_id, _, html in pages
    )
    assert sum(row.headers["warc-type"] == "revisit" for row in records) == 3


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    # Synthetic payloads with false record boundaries: a full archive, and one whose last record ends with the outer
    # record and so realigns with the real boundaries. Compression level 0 also exposes the nested gzip members.
    embedded_archive = record("decoy", b"x" * 30) * 12
    blocks = [
        b"first",
        embedded_archive,
        embedded_archive[:-4],
        gzip.compress(record("decoy", b"x")) * 12,
        record("decoy", b"", 10**9),
        b"",
    ]
    records = [record(f"real {index}", block) for index, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, compresslevel=0) for raw_record in records)
    )
    (tmp_path / "empty.warc").touch()
    rows = read_archives(list_archives(spark, str(tmp_path)), split_bytes=333).collect()
    for name in ("plain.warc", "packed.warc.gz"):
        file_rows = sorted(
            (row for row in rows if Path(row.path).name == name),
            key=lambda row: row.offset,
        )
        assert [(row.headers["name"], row.payload) for row in file_rows] == [
            (f"real {n}", b) for n, b in enumerate(blocks)
        ]


def test_rejects_truncated_archive(spark, tmp_path):
    complete_record = record("whole", b"x" * 100)
    (tmp_path / "cut.warc").write_bytes(complete_record * 3 + complete_record[:-20])
    with pytest.raises(
        ValueError, match=f"byte {3 * len(complete_record)} of .*cut.warc"
    ):
        read_archives(list_archives(spark, str(tmp_path)), split_bytes=400)


def test_empty_input_round_trips(spark, out_dir):
    assert (
        read_archives(
            write_archives(create_local_df(spark, [], PAGE_SCHEMA), out_dir)
        ).count()
        == 0
    )
