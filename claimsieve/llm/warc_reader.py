"""Read WARC archives in parallel byte-range splits, without misreading archives nested in payloads.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload by
validating its header. Tasks therefore only emit candidates, each with the offset of its successor. The
real records form the chain that starts at offset 0. Each task applies path compression within its own
split, and pointer jumping across splits then finds the chain in a logarithmic number of joins.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, greatest, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from claimsieve.llm.staging import store
from claimsieve.llm.task_files import resolve_filesystem

SPLIT_BYTES = 8 * 2**20

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_LINK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    successor: int


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files at ``path``."""
    return spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "length")


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read ``files`` into one row per record: ``path``, ``offset``, ``headers``, ``http_head`` and ``payload``.

    A ``.gz`` file must have one gzip member per record. Header names are lowercased, and repeated
    fields are joined with commas. For an HTTP message the payload is the raw body; otherwise it is
    the whole content block. An empty file has no records. Raises ``ValueError`` with the path and
    offset if a record chain ends before the end of its file, as in a corrupt or truncated archive.
    """
    files = store(files.select("path", "length").where("length > 0").distinct())
    splits = files.withColumn(
        "start", explode(expr(f"sequence(0, length - 1, {split_bytes})"))
    )
    split_count, last_start = splits.agg(
        greatest(count("*"), lit(1)), zeroifnull(F.max("start"))
    ).first()
    splits = splits.withColumn(
        "end", expr(f"least(start + {split_bytes}, length)")
    ).repartition(split_count)
    links = store(
        splits.mapInArrow(_scan_candidate_links, from_arrow_schema(_LINK_SCHEMA))
    )

    runs = store(
        _find_reachable_offsets(
            links, steps=(last_start // split_bytes).bit_length()
        ).join(files, "path")
    )
    chain_ends = runs.groupBy("path").agg(F.max("exit").alias("end"))
    if (
        corrupt_file := files.join(chain_ends, "path", "left")
        .where("NOT end <=> length")
        .first()
    ):
        raise ValueError(
            f"No valid WARC record starts at byte {corrupt_file.end or 0} of {corrupt_file.path}."
        )
    return runs.repartition(split_count).mapInArrow(
        _read_runs, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_reachable_offsets(links: DataFrame, steps: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of each split on the record chain from each file's start.

    After n steps, ``jump`` points 2**n splits ahead and all entries closer to the start are marked ``reached``.
    """
    exits = links.selectExpr("path", "explode(array(0, exit)) AS offset").distinct()
    nodes = links.join(exits, ["path", "offset"]).selectExpr(
        "*", "exit AS jump", "offset = 0 AS reached"
    )
    for _ in range(steps):
        nodes = store(nodes)
        jump_targets = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        nodes = (
            nodes.join(jump_targets, ["path", "offset"], "left")
            .join(next_jumps, ["path", "jump"], "left")
            .selectExpr(
                "path",
                "offset",
                "exit",
                "further AS jump",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return nodes.where("reached").select("path", "offset", "exit")


def _scan_candidate_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate records in each split. ``exit`` is the offset where a chain leaves the split or ends."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, start = split["path"], split["start"]
        magic = _GZIP_MAGIC if path.endswith(".gz") else _PLAIN_MAGIC
        successors = {}
        with _open(path) as stream:
            stream.seek(start)
            for match in re.finditer(
                re.escape(magic), stream.read(split["end"] - start + len(magic) - 1)
            ):
                if record := _read_record_at(
                    stream, start + match.start(), split, with_block=False
                ):
                    successors[start + match.start()] = record.successor
        exits, links = {}, []
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
            links.append(
                {
                    "path": path,
                    "offset": offset,
                    "successor": successor,
                    "exit": exits[offset],
                }
            )
        yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (row for batch in batches for row in batch.to_pylist()):
        offset = run["offset"]
        rows = []
        buffered_bytes = 0
        with _open(run["path"]) as stream:
            while offset < run["exit"]:
                headers, block, successor = _read_record_at(
                    stream, offset, run, with_block=True
                )
                row = {
                    "path": run["path"],
                    "offset": offset,
                    "headers": headers,
                    "payload": block,
                }
                if headers.get("content-type", "").startswith("application/http"):
                    http_head, _, row["payload"] = block.partition(_BLANK_LINE)
                    row["http_head"] = http_head.decode("latin-1")
                rows.append(row)
                offset, buffered_bytes = successor, buffered_bytes + len(block)
                if buffered_bytes >= _BATCH_BYTES or offset == run["exit"]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0


def _open(uri: str) -> BinaryIO:
    file_system, path = resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), 2**18)


def _read_record_at(
    stream: BinaryIO, offset: int, file_info: dict, with_block: bool
) -> _Record | None:
    """Return the record at ``offset``, or None if malformed. ``file_info`` holds the file's ``path`` and ``length``."""
    stream.seek(offset)
    if not file_info["path"].endswith(".gz"):
        return _parse_record(stream, file_info["length"], with_block)
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS + 16)
    decompressed = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(8192)):
            decompressed.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    length = decompressed.tell()
    decompressed.seek(0)
    record = _parse_record(decompressed, length, with_block)
    if not (decompressor.eof and record and record.successor == length):
        return None
    return record._replace(successor=stream.tell() - len(decompressor.unused_data))


def _parse_record(stream: BinaryIO, length: int, with_block: bool) -> _Record | None:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    block_end = stream.tell() + int(headers["content-length"])
    if block_end + len(_BLANK_LINE) > length:
        return None
    block = stream.read(block_end - stream.tell()) if with_block else b""
    stream.seek(block_end)
    return (
        _Record(headers, block, stream.tell())
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )
