"""Access files on shared storage from Python tasks, where Spark's readers are unavailable."""

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from claimsieve.sources.storage import resolve_hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "s3a":
        scheme = "s3"
    return FileSystem.from_uri(f"{scheme}:{rest}")
