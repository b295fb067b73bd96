"""Write web pages as WARC 1.1 archives (ISO 28500), deduplicating payloads with revisit records."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    unhex,
    when,
)

from claimsieve.llm.staging import Corpus, broadcast_if_small, or_empty, store
from claimsieve.llm.task_files import qualified_uri, resolve_filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header field that holds the page id.
PAGE_ID_FIELD = "WARC-Page-ID"
MIN_REVISIT_BYTES = 1000
# Target file size recommended by the WARC standard.
FILE_BYTES = 10**9


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return each file's ``path`` and ``length``.

    The payload is the UTF-8 HTML, or empty for null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the page with the largest id is the response, and the others are revisits that
    refer to it. Rows with null or duplicate ids each get a record; a null id ranks lowest and is omitted
    from the header. Spaces, tabs and line breaks in a URL are percent-encoded, and a null URL becomes
    ``about:blank``. Other columns are ignored, and empty input writes no files.

    Each task attempt uses unique file names. A lost executor can therefore leave orphaned files in
    ``output_dir``, but the returned files contain each record exactly once.
    """
    uri = qualified_uri(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        Corpus.of(pages, "page_id")
        .select("page_id", "url", "html")
        .withColumn("html", or_empty("html"))
    )
    revisits = broadcast_if_small(store(_find_revisits(captures, min_revisit_bytes)))
    records = captures.join(revisits, "key", "left").select(
        _serialize_record(date, uuid.uuid4().hex).alias("record")
    )
    files = records.mapInArrow(
        lambda rows: _write_files(rows, uri, compress, file_bytes),
        "path string, length bigint",
    )
    return store(files)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``key`` and the key of its ``response``. Shuffles digests rather than payloads."""
    candidates = captures.filter(octet_length("html") >= min_bytes)
    digests = store(
        candidates.select("key", "page_id", unhex(sha2("html", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        expr("max((page_id, key)).key AS response"), count("*").alias("copies")
    )
    responses = broadcast_if_small(
        store(groups.filter("copies > 1")), octet_length("digest")
    )
    return (
        digests.join(responses, "digest")
        .filter("key != response")
        .select("key", "response")
    )


def _serialize_record(date: str, run_id: str) -> Column:
    def make_record_id(key_col: str) -> Column:
        digest = md5(concat(lit(run_id), col(key_col).cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        lines = [
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))

    url = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    is_revisit = col("response").isNotNull()
    body = when(is_revisit, "").otherwise(col("html"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("html"),
    }
    http_head = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": make_record_id("key"),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("html")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": make_record_id("response"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    return concat(
        format_header("WARC/1.1", warc_fields), http_head, body, lit("\r\n\r\n")
    ).cast("binary")


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, compress: bool, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write records, rolling over to a new file at ``file_bytes``. Compression uses one gzip member per record.

    Each file is written under a temporary name and renamed once complete.
    """
    file_system, output_dir = resolve_filesystem(uri)
    records = (record.as_py() for batch in batches for record in batch["record"])
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc{'.gz' * compress}"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            f"{output_dir}/_{filename}", compression=None
        ) as stream:
            for record in chain([first_record], records):
                stream.write(
                    gzip.compress(record, compresslevel=1, mtime=0)
                    if compress
                    else record
                )
                if (length := stream.tell()) >= file_bytes:
                    break
        file_system.move(f"{output_dir}/_{filename}", f"{output_dir}/{filename}")
        yield pa.record_batch({"path": [f"{uri}/{filename}"], "length": [length]})
