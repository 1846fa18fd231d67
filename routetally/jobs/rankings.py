"""Build CSV reports of the busiest airports from a directory of route files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routetally.jobs.ingest import FILE_COUNT, validate_ingested_row_count, ingest
from routetally.operators.ranks import top_n_per_group
from routetally.options import TOP_N
from routetally.reports.popularity import airport_ranking_order, top_airports
from routetally.schemas import AIRPORT_KEY, AIRPORT_COUNT_SCHEMA, ROUTE_SCHEMA
from routetally.sinks.csv import write_csv, write_ranking
from routetally.sources.by_header import HeaderMappedCsvSource
from routetally.sources.csv import VERBATIM_OPTIONS, read_csv, stream_csv
from routetally.storage import ScratchFolder, passing_scratch, require_disjoint_paths
from routetally.streaming.csv_reports import ProcessingTimeTopN
from routetally.validation import validate_integer


def rank_batch(
    spark: SparkSession,
    source: str,
    target: str,
    top_n: int = TOP_N,
    camel_case: bool = False,
    camel_case_output: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Overwrite the report in ``target`` with the top airports by number of routes that have a destination.

    The job fails if a file's header does not match the route columns in order. With ``by_header``, files may have
    reordered or extra columns; files missing a column are skipped and listed in ``_refused`` under the target.
    """
    validate_integer("top_n", top_n)
    require_disjoint_paths(spark, source, target)
    if by_header:
        with passing_scratch():
            csv_source = HeaderMappedCsvSource(spark, source, camel_case)
            write_ranking(
                top_airports(csv_source.routes(), top_n), target, camel_case_output
            )
            csv_source.refused().write.text(f"{target}/_refused")
    else:
        write_ranking(
            top_airports(read_csv(spark, source, ROUTE_SCHEMA, camel_case), top_n),
            target,
            camel_case_output,
        )
    return read_csv(
        spark, target, AIRPORT_COUNT_SCHEMA, camel_case_output, **VERBATIM_OPTIONS
    )


def rank_stream_once(
    spark: SparkSession,
    source: str,
    target: str,
    top_n: int = TOP_N,
    camel_case: bool = False,
    camel_case_output: bool = False,
) -> DataFrame:
    """Overwrite the report in ``target`` with the top airports by row count and the run's processing-time window.

    All available files are read in one micro-batch and so share a timestamp. Every run starts from a new
    checkpoint and reprocesses all files.
    """
    require_disjoint_paths(spark, source, target)
    with ScratchFolder(spark, "stream-once") as scratch_dir:
        job = ProcessingTimeTopN(spark, scratch_dir.path, top_n)
        write_csv(
            job.drain(stream_csv(spark, source, ROUTE_SCHEMA, camel_case)),
            target,
            camel_case=camel_case_output,
        )
    return read_csv(
        spark, target, job.report_schema, camel_case_output, **VERBATIM_OPTIONS
    )


def ingest_and_rank(
    spark: SparkSession,
    source: str,
    target: str,
    top_n: int = TOP_N,
    file_count: int | None = FILE_COUNT,
    camel_case_output: bool = False,
) -> DataFrame:
    """Ingest a download and, only if the row counts reconcile, run the batch and streaming rankings.

    Overwrites ``routes``, ``batch`` and ``stream`` under ``target``, and returns both rankings.
    """
    validate_integer("top_n", top_n)
    require_disjoint_paths(spark, source, target)
    routes_dir = f"{target}/routes"
    ingest(spark, source, routes_dir, file_count, camel_case_output)
    validate_ingested_row_count(spark, source, routes_dir, camel_case_output)
    case_options = {
        "camel_case": camel_case_output,
        "camel_case_output": camel_case_output,
    }
    batch_ranking, stream_ranking = (
        rank_fn(spark, routes_dir, f"{target}/{job}", top_n, **case_options).select(
            lit(job).alias("job"), *AIRPORT_COUNT_SCHEMA.names
        )
        for job, rank_fn in (("batch", rank_batch), ("stream", rank_stream_once))
    )
    ranked = top_n_per_group(
        batch_ranking.unionByName(stream_ranking),
        top_n,
        ["job"],
        airport_ranking_order(),
    )
    return ranked.select("job", "place", *AIRPORT_KEY, "count_routes")
