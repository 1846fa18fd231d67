"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from routetally.storage import Location
from routetally.validation import OptionError, validate_integer


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, either a file or a directory, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's streaming source path. File streams require a directory or glob, not a single file."""
    path = f"{data_dir}/{name}.parquet"
    return f"{data_dir}/{{{name}.parquet}}" if Location(spark, path).is_file() else path


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**(file_stream_options() | options))
        .parquet(folder)
    )


def file_stream_options(
    files_per_batch: int | None = None, batch_bytes: int | None = None
) -> dict[str, int | bool]:
    """Build options to stream new files oldest first, optionally limiting each batch by file count or bytes."""
    if files_per_batch is not None and batch_bytes is not None:
        raise OptionError("a batch is limited either by its files or by its bytes")
    options = {"recursiveFileLookup": True}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = validate_integer(
            "files_per_batch", files_per_batch
        )
    if batch_bytes is not None:
        options["maxBytesPerTrigger"] = validate_integer("batch_bytes", batch_bytes)
    return options


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not Location(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.format(file_format).options(**options).schema(schema).load(path)
