"""Ingest raw downloads and sender-supplied files into a directory of standardized route files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from routetally.functions.text import is_blank
from routetally.reports import sent_files
from routetally.reports.downloads import ACCEPTED, BLANK_LINE, validate_lines
from routetally.schemas import ROUTE_SCHEMA, ROUTE_COLUMNS
from routetally.sinks.csv import write_csv
from routetally.sources.csv import read_csv, read_headerless_csv
from routetally.storage import materialize, require_disjoint_paths
from routetally.validation import ReconciliationError

FILE_COUNT = 6


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    file_count: int | None = FILE_COUNT,
    camel_case_output: bool = False,
) -> DataFrame:
    """Convert the headerless CSV at ``source`` into similarly sized files with headers, overwriting ``target``.

    Each file is written by one task, so scale ``file_count`` with the input size, or pass ``None`` to write
    one file per input split without a shuffle. Returns the written rows.
    """
    require_disjoint_paths(spark, source, target)
    write_csv(
        read_headerless_csv(spark, source, ROUTE_SCHEMA),
        target,
        file_count=file_count,
        camel_case=camel_case_output,
    )
    return read_csv(spark, target, ROUTE_SCHEMA, camel_case_output)


def validate_ingested_row_count(
    spark: SparkSession, source: str, target: str, camel_case: bool = False
) -> None:
    """Raise ``ReconciliationError`` unless ``target`` has as many rows as ``source`` has non-blank lines."""
    line_count = (
        spark.read.text(source, lineSep="\n").filter(~is_blank(col("value"))).count()
    )
    row_count = read_csv(spark, target, ROUTE_SCHEMA, camel_case).count()
    if row_count != line_count:
        raise ReconciliationError(
            f"{source} has {line_count} lines, but {target} has {row_count} rows"
        )


def ingest_validated(
    lines: DataFrame, target: str, file_count: int | None = None
) -> DataFrame:
    """Split raw lines into valid routes and quarantined lines, then reconcile the input and output counts.

    Overwrites ``routes`` (CSV) and ``quarantine`` (Parquet, raw lines unchanged) under ``target``. Returns
    every line's ``line_id``, ``field_count`` and ``outcome``.
    """
    spark = lines.sparkSession
    routes_dir = f"{target}/routes"
    quarantine_dir = f"{target}/quarantine"
    outcome = col("outcome")
    is_rejected = ~outcome.isin(ACCEPTED, BLANK_LINE)
    metrics = Observation()
    validated = validate_lines(lines).withColumn(
        "raw_line", when(is_rejected, col("raw_line"))
    )
    validated = validated.observe(
        metrics,
        count("*").alias("lines"),
        count_if(outcome == BLANK_LINE).alias("blank"),
    )
    validated = materialize(validated, "judged-lines")

    write_csv(
        validated.filter(outcome == ACCEPTED).select(*ROUTE_COLUMNS),
        routes_dir,
        file_count=file_count,
    )
    validated.filter(is_rejected).select(
        "line_id", "outcome", "raw_line"
    ).write.parquet(quarantine_dir, mode="overwrite")

    written_count = (
        read_csv(spark, routes_dir, ROUTE_SCHEMA).count()
        + spark.read.parquet(quarantine_dir).count()
    )
    if written_count + metrics.get["blank"] != metrics.get["lines"]:
        raise ReconciliationError(
            f"{written_count} lines were stored, but the input had {metrics.get}"
        )
    return validated.select("line_id", "field_count", "outcome")


def compact_files(
    files: DataFrame, target: str, file_count: int | None = FILE_COUNT
) -> DataFrame:
    """Compact many small files into a few standardized route files, mapping columns by header name.

    Overwrites ``routes`` and ``refused`` (the list of rejected files) under ``target``, both as CSV. Returns the
    accepted rows, each with its source file id.
    """
    routes = materialize(sent_files.parse_routes_by_header(files), "sent-routes")
    write_csv(sent_files.get_rejected_files(files), f"{target}/refused")
    write_csv(routes.select(*ROUTE_COLUMNS), f"{target}/routes", file_count=file_count)
    return routes
