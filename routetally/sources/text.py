"""Raw text readers for jobs that validate lines and files before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from routetally.sources.tables import file_stream_options


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_id`` and ``raw_line``. IDs are unique but not consecutive."""
    lines_df = spark.read.text(path)
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("raw_line")
    )


def read_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of small files as one row per file: ``file_id``, ``file_name`` and ``file_text``.

    The ID is the file's path. Spark does not list hidden or zero-byte files.
    """
    return _select_file_columns(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    )


def stream_small_files(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream files from a directory, with the same schema as :func:`read_small_files`."""
    return _select_file_columns(
        spark.readStream.options(**(file_stream_options() | options)).text(
            folder, wholetext=True
        )
    )


def _select_file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("file_text"),
    )
