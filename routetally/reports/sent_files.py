"""Validation and parsing of small route files from many senders, each with its own header.

The input has one row per file: ``file_id``, ``file_name`` and ``file_text``. Spark's CSV reader
applies one column order to a whole directory, so these files are read as text and their columns
are mapped per file. None of these functions triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, size, when

from routetally.functions.routes import (
    has_all_route_columns,
    find_route_positions,
    extract_route_values,
)
from routetally.functions.text import parse_csv_line, split_lines
from routetally.schemas import ROUTE_COLUMNS

IGNORED = "ignored"
EMPTY = "empty"
STANDARD = "standard"
MAPPABLE = "mappable"
REJECTED = "refused"


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, data line count, and count of lines with the wrong number of fields.

    A file is ``ignored`` unless its name ends in ``.csv``, and ``empty`` if it has no header. A
    ``standard`` header matches the route columns in order, and a ``mappable`` header contains each
    of them exactly once. Any other header is ``refused``.
    """
    ragged_lines = F.filter(
        "lines", lambda line: size(parse_csv_line(line)) != size("header")
    )
    return _classify_files(files).select(
        "file_id",
        "status",
        size("lines").cast("long").alias("data_lines"),
        size(ragged_lines).cast("long").alias("ragged_lines"),
    )


def parse_routes_by_header(
    files: DataFrame, accepted_statuses: Sequence[str] = (STANDARD, MAPPABLE)
) -> DataFrame:
    """Parse each data line of the accepted files into ``file_id`` and route columns, mapped by header name."""
    return _parse_files(
        files, when(col("status").isin(*accepted_statuses), col("lines"))
    ).select("file_id", *ROUTE_COLUMNS)


def parse_routes_with_rejects(
    files: DataFrame, accepted_statuses: Sequence[str]
) -> DataFrame:
    """Return accepted files' routes and an all-null route per rejected ``.csv``, with ``status``, in one pass."""
    status = col("status")
    return _parse_files(
        files,
        when(status.isin(*accepted_statuses), col("lines")).when(
            status != IGNORED, array(lit(None))
        ),
    )


def get_rejected_files(
    files: DataFrame, accepted_statuses: Sequence[str] = (STANDARD, MAPPABLE)
) -> DataFrame:
    """Return the ``.csv`` files that are not accepted, with their status."""
    # A filter would be pushed down below the parsing and re-split the file for each reference to its header.
    status_if_rejected = when(
        ~col("status").isin(IGNORED, *accepted_statuses), array("status")
    )
    return _classify_files(files).select(
        "file_id", "file_name", explode(status_if_rejected).alias("status")
    )


def _parse_files(files: DataFrame, lines: Column) -> DataFrame:
    metadata_columns = ["file_id", "file_name", "status"]
    return (
        _classify_files(files)
        .withColumn("positions", find_route_positions(col("header")))
        .select(*metadata_columns, "positions", explode(lines).alias("line"))
        .withColumn("fields", parse_csv_line(col("line")))
        .select(*metadata_columns, *extract_route_values("fields", "positions"))
    )


def _classify_files(files: DataFrame) -> DataFrame:
    """Split each file into a ``header`` array of column names and data ``lines``, and assign its ``status``."""
    is_csv = col("file_name").endswith(".csv")
    header = col("header")
    status = (
        when(~is_csv, IGNORED)
        .when(header.isNull(), EMPTY)
        .when(header == lit(list(ROUTE_COLUMNS)), STANDARD)
        .when(has_all_route_columns(header), MAPPABLE)
        .otherwise(REJECTED)
    )
    data_lines = F.slice("lines", 2, size("lines"))
    return (
        files.withColumn(
            "lines", split_lines(when(is_csv, col("file_text")).otherwise(""))
        )
        .withColumn("header", parse_csv_line(get("lines", 0)))
        .select(
            "file_id",
            "file_name",
            "header",
            data_lines.alias("lines"),
            status.alias("status"),
        )
    )
