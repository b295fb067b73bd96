"""I/O helpers for tables, small JSON documents and scratch folders on any Hadoop-compatible file system."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.parallel import run_concurrently
from claimsieve.sources.tables import CATALOG_PREFIX

MANIFEST = "_manifest.json"

_scratch_name: ContextVar[str] = ContextVar(
    "scratch_name", default=f"scratch-{uuid.uuid4().hex}"
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    resolved = (resolve_hadoop_path(spark, path) for path in (left_path, right_path))
    left, right = (fs.makeQualified(hadoop_path) for fs, hadoop_path in resolved)
    return left.equals(right)


def session_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``, which every executor sees.

    Only a local session may leave the setting out; it then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="claimsieve-")
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/claimsieve-{sc.applicationId}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique output path on shared storage."""
    return out_dir or f"{session_folder(spark)}/output/{uuid.uuid4().hex}"


def fitted_folder(
    spark: SparkSession, out_dir: str | None, source: str, *cache_key_parts: object
) -> str:
    """Return ``out_dir`` if set, otherwise this application's folder for artifacts fitted on ``source``.

    The default path is keyed by the source files' metadata and ``cache_key_parts``, so a job never
    loads saved models that were trained on different data or settings.
    """
    if out_dir:
        return out_dir
    if source.startswith(CATALOG_PREFIX):
        raise ValueError(
            "Name an output folder for what is learned from catalog tables."
        )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    source_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return (
        f"{session_folder(spark)}/fitted/{fingerprint(source_hash, *cache_key_parts)}"
    )


def fingerprint(*values: object) -> str:
    """Return a short, deterministic hash of the values' ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the enclosing ``scratch_scope`` or application exits."""
    scratch_dir = f"{session_folder(spark)}/{_scratch_name.get()}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default at a ``scratch_path``, and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics and column pruning.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit."""
    name = f"scratch-{uuid.uuid4().hex}"
    token = _scratch_name.set(name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, f"{session_folder(spark)}/{name}")
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage on shared storage like ``materialize``, but preserve partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(session_folder(df.sparkSession))
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it does not trigger a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a local relation. Use only for results whose row count is independent of the data."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_cols)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently and return the written DataFrames by name.

    If building a DataFrame triggers Spark jobs, pass it as a callable so those also run concurrently.
    """

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), f"{folder}/{name}"
        )

    written_dfs = run_concurrently(spark, [partial(write, name) for name in tables])
    return dict(zip(tables, written_dfs, strict=True))


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines dataset at ``path`` and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_json_document(spark: SparkSession, path: str, document: object) -> None:
    """Write a small value as a single JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str):
    """Parse a single JSON file, returning None if it is missing or empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes() or b"null")
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[dict]:
    """Mark ``folder`` as incomplete on entry and commit the yielded manifest on success.

    This prevents a failed run from leaving a mix of old and new files that appears complete.
    """
    manifest = {"complete": True}
    write_json_document(spark, f"{folder}/{MANIFEST}", {"complete": False})
    yield manifest
    write_json_document(spark, f"{folder}/{MANIFEST}", manifest)


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return the folder's manifest, or None if it is missing or marked incomplete."""
    manifest = read_json_document(spark, f"{folder}/{MANIFEST}")
    return manifest if manifest and manifest["complete"] else None


def require_manifest(spark: SparkSession, folder: str) -> dict:
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"Nothing has been completely saved in {folder}.")
    return manifest


def require_row_count(table: str, actual: int, expected: int) -> None:
    """Raise if a lookup table's row count changed, since joining it would silently duplicate or mislabel rows."""
    if actual != expected:
        raise ValueError(f"{table} has {actual} rows, but was saved with {expected}.")
