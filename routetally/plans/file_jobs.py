"""Queries that run the file jobs on stored tables. Tables are staged as files for jobs that need file input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routetally.jobs import exports, ingest, rankings
from routetally.reports import quality, sent_files
from routetally.sources.csv import read_text_columns
from routetally.sources.staging import as_download, as_route_files
from routetally.sources.tables import read_table
from routetally.storage import create_scratch_dir


def ingest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the headerless download into six CSV files with headers, and return their rows."""
    with as_download(read_table(spark, data_dir, "route_lines")) as source:
        return ingest.ingest(spark, source, create_scratch_dir(spark, "routes"))


def top_airports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten source airports with the most routes in a directory of route files."""
    with as_route_files(read_table(spark, data_dir, "routes")) as source:
        return rankings.rank_batch(spark, source, create_scratch_dir(spark, "report"))


def top_airports_stream_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the route files once and report the ten busiest airports in the run's time window."""
    with as_route_files(read_table(spark, data_dir, "routes")) as source:
        return rankings.rank_stream_once(
            spark, source, create_scratch_dir(spark, "report")
        )


def download_to_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the download, then run both the batch and streaming ranking jobs."""
    with as_download(read_table(spark, data_dir, "route_lines")) as source:
        return rankings.ingest_and_rank(
            spark, source, create_scratch_dir(spark, "rankings")
        )


def camel_case_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and rank the download with camelCase headers, and return control totals for every output column."""
    output_dir = create_scratch_dir(spark, "rankings")
    with as_download(read_table(spark, data_dir, "route_lines")) as source:
        rankings.ingest_and_rank(spark, source, output_dir, camel_case_output=True)
    control_totals = (
        quality.column_control_totals(
            read_text_columns(spark, f"{output_dir}/{name}")
        ).select(lit(name).alias("folder"), "*")
        for name in ("routes", "batch", "stream")
    )
    return reduce(DataFrame.unionByName, control_totals)


def read_route_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small incoming files, in any column order, into six files with the standard schema."""
    return ingest.compact_files(
        read_table(spark, data_dir, "route_files"),
        create_scratch_dir(spark, "compacted"),
    )


def route_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming file against the route schema before a job reads it."""
    return sent_files.audit_files(read_table(spark, data_dir, "route_files"))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the download's valid lines, quarantine the rest, and return every line's outcome."""
    return ingest.ingest_validated(
        read_table(spark, data_dir, "route_lines"),
        create_scratch_dir(spark, "validated"),
    )


def routes_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-string routes table as a typed Parquet table."""
    return exports.store_typed(
        read_table(spark, data_dir, "routes"), create_scratch_dir(spark, "typed")
    )


def export_routes_sorted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's route columns as CSV, with columns sorted by name in descending order."""
    return exports.export_sorted_columns(
        read_table(spark, data_dir, "route_feed"), create_scratch_dir(spark, "export")
    )
