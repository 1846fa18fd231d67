"""Reader for route files of any size that maps columns using each file's own header.

Spark's CSV reader applies one column order to a whole directory, so these files are read as splittable text instead.
The first scan finds each file's header without parsing the data; the second uses it to map fields to columns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    left,
    length,
    monotonically_increasing_id,
    row_number,
    when,
)

from routetally.functions.routes import (
    has_all_route_columns,
    find_route_positions,
    extract_route_values,
)
from routetally.functions.text import parse_csv_line, is_blank
from routetally.schemas import ROUTE_COLUMNS, to_camel_case
from routetally.storage import materialize


class HeaderMappedCsvSource:
    """Reads a directory's ``*.csv`` files. A file is valid if its first non-blank line names each route column once."""

    def __init__(self, spark: SparkSession, folder: str, camel_case: bool = False):
        column_names = [
            to_camel_case(name) if camel_case else name for name in ROUTE_COLUMNS
        ]
        text = col("value")
        self._lines = spark.read.text(
            folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            when(text.endswith("\r"), left(text, length(text) - 1))
            .otherwise(text)
            .alias("line"),
        )
        header = parse_csv_line(col("header"))
        positions = when(
            has_all_route_columns(header, column_names),
            find_route_positions(header, column_names),
        )
        blocks_df = _extract_headers(self._lines, telltale=max(column_names, key=len))
        self._blocks = materialize(
            blocks_df.withColumn("positions", positions), "headers"
        )

    def routes(self) -> DataFrame:
        """Return the route columns of every data line in the valid files. Empty and missing fields are null."""
        valid_blocks_df = self._blocks.filter(isnotnull("positions"))
        # Include the block in the join key so a large file is not shuffled to a single task.
        data_df = (
            self._lines.filter(~is_blank(col("line")))
            .join(valid_blocks_df, ["file", "block"])
            .filter("line != header")
        )
        # Repeated header lines count as data, so add them back.
        repeats_df = valid_blocks_df.select(
            "positions", explode(array_repeat("header", "repeats")).alias("line")
        )
        lines_df = data_df.select("positions", "line").unionByName(repeats_df)
        return lines_df.withColumn("fields", parse_csv_line(col("line"))).select(
            *extract_route_values("fields", "positions")
        )

    def refused(self) -> DataFrame:
        """Return the paths of rejected files in the ``file`` column. Spark does not list zero-byte files."""
        return self._blocks.filter(isnull("positions")).select("file").distinct()


def _extract_headers(lines_df: DataFrame, telltale: str) -> DataFrame:
    """Return, per block, the file's ``header`` (null unless it contains ``telltale``) and its ``repeats`` count."""
    line = col("line")
    numbered_df = lines_df.withColumn("row", monotonically_increasing_id())
    candidates_df = numbered_df.groupBy(
        "file", "block", when(line.contains(telltale), line).alias("text")
    ).agg(
        F.min(when(~is_blank(line), col("row"))).alias("first_row"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file").orderBy(
        isnull("first_row"), "block", "first_row"
    )
    header_flag = (row_number().over(file_window) == 1).cast("int")
    headers_df = candidates_df.withColumns(
        {"header": first("text").over(file_window), "lines": col("lines") - header_flag}
    )
    repeat_count = F.sum(when(col("text") == col("header"), col("lines"))).cast("int")
    return headers_df.groupBy("file", "block", "header").agg(
        repeat_count.alias("repeats")
    )
