"""Input table schemas and readers.

A table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a folder of files. If
``data_dir`` is ``catalog:`` or ``catalog:<database>``, it resolves to a table or view in the session catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimsieve.columns import ATTRIBUTE_TYPES

CATALOG_PREFIX = "catalog:"
# Approximate minimum input size for which Spark creates a separate task.
BYTES_PER_TASK = 4 * 2**20

_ATTRIBUTES_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in ATTRIBUTE_TYPES.items()
)

SCHEMAS = {
    "claims": (
        "claim_id string, customer_id bigint, service_center string, product_type string, "
        "purchase_date date, claim_date date, claim_amount decimal(12,2), fraud_label string"
    ),
    "claim_scores": "claim_id string, score decimal(4,3)",
    "score_updates": "update_id bigint, claim_id string, score decimal(4,3), scored_at timestamp",
    "warranty": f"row_id bigint, {_ATTRIBUTES_DDL}, fraud int",
    "new_claims": f"intake_id bigint, {_ATTRIBUTES_DDL}",
    "warranty_csv": "line_id bigint, file_name string, line_no int, line string",
    "claim_requests": "request_id bigint, received_at timestamp, endpoint string, body string",
    "model_predictions": (
        "case_id bigint, model_name string, fold int, label int, prediction int, probability double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _catalog_name(data_dir: str, name: str) -> str:
    database = data_dir.removeprefix(CATALOG_PREFIX)
    return f"{database}.{name}" if database else name


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including any undeclared columns."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(_catalog_name(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Files are listed once, so every action sees the same snapshot."""
    if data_dir.startswith(CATALOG_PREFIX):
        return _cast_to_schema(read_all_columns(spark, data_dir, name), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from storage if it is too small for Spark to use all cores.

    Useful before expensive per-row work such as parsing. Larger tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism) if size_bytes < parallelism * BYTES_PER_TASK else df
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    if data_dir.startswith(CATALOG_PREFIX):
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return _cast_to_schema(reader.table(_catalog_name(data_dir, name)), name)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)
