"""Registry of CLI commands, each wrapping a job as a function of a Spark session, paths and options."""

import inspect
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routetally.jobs import exports, ingest, rankings
from routetally.jobs.backfill import repair_counts
from routetally.jobs.compaction import compact_archive
from routetally.jobs.streams import follow
from routetally.options import SlidingOptions
from routetally.plans import named_queries
from routetally.schemas import FEED_SCHEMA, ROUTE_SCHEMA
from routetally.sinks.upsert_table import find_obsolete_paths
from routetally.sources.csv import read_csv
from routetally.sources.text import read_lines, read_small_files
from routetally.storage import require_disjoint_paths
from routetally.streaming import (
    csv_reports,
    estimates,
    monitoring,
    route_tables,
    sliding,
)
from routetally.streaming.job import StreamJob
from routetally.streaming.rankings import CountryRankings
from routetally.streaming.resends import CountsWithoutResends
from routetally.streaming.route_history import RouteHistory
from routetally.streaming.route_updates import CurrentListRanking, RouteListUpdates
from routetally.streaming.sent_files import SentFileCounts
from routetally.streaming.sessions import AirportSessions

_WINDOW_OPTIONS = ("window", "slide", "delay")


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. ``run(spark, **kwargs)`` takes one keyword argument per entry in ``paths`` and ``options``."""

    description: str
    options: tuple[str, ...]
    run: Callable[..., object]
    paths: tuple[str, ...] = ("source", "target")


def format_query_list() -> str:
    """Format the names and descriptions of the built-in queries for the help text."""
    return "\n".join(
        f"{name}\n    {_get_job_description(query)}"
        for name, query in sorted(named_queries().items())
    )


def _get_job_description(job: object) -> str:
    """Return a job's docstring with reST roles and backticks removed."""
    return re.sub(r":\w+:|`", "", inspect.getdoc(job))


def _make_path_command(job: Callable, *options: str) -> Command:
    """Create a command for a job that reads the source path itself."""
    return Command(_get_job_description(job), options, job)


def _make_maintenance_command(job: Callable, *options: str) -> Command:
    """Create a target-only command for a job that maintains another job's output."""
    return Command(_get_job_description(job), options, job, paths=("target",))


def _make_table_command(
    job: Callable, reader: Callable[[SparkSession, str], DataFrame], *options: str
) -> Command:
    """Create a command for a job that takes its source as a DataFrame."""

    def run(spark, source, target, **kwargs):
        require_disjoint_paths(spark, source, target)
        job(reader(spark, source), target, **kwargs)

    return Command(_get_job_description(job), options, run)


def _make_stream_command(job_class: type[StreamJob], *options: str) -> Command:
    """Create a command for a streaming job that runs until stopped or, with ``drain``, until no files are pending."""
    stream_options = ("interval", "files-per-batch", "batch-bytes", "drain")
    return Command(
        _get_job_description(job_class),
        (*options, *stream_options),
        partial(follow, job_class),
    )


def _read_routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, ROUTE_SCHEMA)


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, FEED_SCHEMA, recursiveFileLookup=True)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _repair_counts(
    spark: SparkSession, source: str, target: str, parquet: bool, **windows: int
) -> None:
    """Add the late records in the source to the counts that the job current-counts has stored in the target."""
    feed = _read_parquet(spark, source) if parquet else _read_feed(spark, source)
    repair_counts(
        sliding.CurrentWindowCounts(spark, target, SlidingOptions(**windows)), feed
    )


def _list_superseded(spark: SparkSession, target: str, versions_kept: int) -> None:
    """Print the paths in a streaming job's table that no retained version references and that can be deleted."""
    for path in find_obsolete_paths(spark, target, versions_kept):
        print(path)


def _run_and_save_query(
    spark: SparkSession, source: str, target: str, name: str
) -> None:
    """Run a built-in query on a directory of Parquet tables and write the result as a new Parquet table."""
    named_queries()[name](spark, source).write.parquet(target)


COMMANDS = {
    "ingest": _make_path_command(ingest.ingest, "file-count", "camel-case-output"),
    "top-airports": _make_path_command(
        rankings.rank_batch, "top-n", "camel-case", "camel-case-output", "by-header"
    ),
    "top-airports-once": _make_path_command(
        rankings.rank_stream_once, "top-n", "camel-case", "camel-case-output"
    ),
    "sliding-log-read-clock": _make_stream_command(
        sliding.ProcessingTimeLog, "top-n", *_WINDOW_OPTIONS, "camel-case"
    ),
    "ingest-and-rank": _make_path_command(
        rankings.ingest_and_rank, "top-n", "file-count", "camel-case-output"
    ),
    "ingest-validated": _make_table_command(
        ingest.ingest_validated, read_lines, "file-count"
    ),
    "compact": _make_table_command(
        ingest.compact_files, read_small_files, "file-count"
    ),
    "store-typed": _make_table_command(exports.store_typed, _read_routes),
    "export": _make_table_command(exports.export_sorted_columns, _read_parquet, "mode"),
    "summarize-destinations": _make_table_command(
        exports.store_destination_summaries, _read_feed
    ),
    "sliding-log": _make_stream_command(
        sliding.SlidingLog, "top-n", *_WINDOW_OPTIONS, "parquet"
    ),
    "sliding-final": _make_stream_command(
        sliding.ClosedWindowRankings, "top-n", *_WINDOW_OPTIONS, "parquet"
    ),
    "closed-counts": _make_stream_command(
        sliding.ClosedWindowCounts, *_WINDOW_OPTIONS, "parquet"
    ),
    "current-counts": _make_stream_command(
        sliding.CurrentWindowCounts, *_WINDOW_OPTIONS, "parquet"
    ),
    "repair-counts": _make_path_command(_repair_counts, *_WINDOW_OPTIONS, "parquet"),
    "late-rows": _make_stream_command(monitoring.LateRows, *_WINDOW_OPTIONS, "parquet"),
    "delivery-report": _make_stream_command(
        monitoring.DeliveryReport, *_WINDOW_OPTIONS, "parquet"
    ),
    "all-time-top": _make_stream_command(csv_reports.AllTimeTopN, "top-n", "parquet"),
    "earliest-windows-top": _make_stream_command(
        csv_reports.EarliestWindowsTop, "top-n", "parquet"
    ),
    "top-countries": _make_stream_command(
        CountryRankings, "airports", "top-n", "parquet"
    ),
    "approximate-top": _make_stream_command(
        estimates.ApproximateWindowTop, "top-n", "parquet"
    ),
    "active-airports": _make_stream_command(
        estimates.ActiveAirports, "forget-after", "parquet"
    ),
    "counts-without-resends": _make_stream_command(CountsWithoutResends, "parquet"),
    "sessions": _make_stream_command(AirportSessions, "gap", "parquet"),
    "archive": _make_stream_command(route_tables.FeedArchive, "parquet"),
    "compact-archive": _make_maintenance_command(compact_archive, "file-bytes"),
    "update-routes": _make_stream_command(
        RouteListUpdates, "routes", "buckets", "parquet"
    ),
    "current-top": _make_stream_command(
        CurrentListRanking, "routes", "top-n", "buckets", "parquet"
    ),
    "route-history": _make_stream_command(RouteHistory, "buckets", "parquet"),
    "new-routes": _make_stream_command(
        route_tables.NewRoutes, "routes", "buckets", "parquet"
    ),
    "sent-file-counts": _make_stream_command(SentFileCounts, "buckets"),
    "list-superseded": _make_maintenance_command(_list_superseded, "versions-kept"),
    "query": _make_path_command(_run_and_save_query, "name"),
}
