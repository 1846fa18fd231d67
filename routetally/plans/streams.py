"""Run the streaming jobs over stored tables. Window bounds are formatted as UTC strings.

Jobs read the table's files directly, as the CLI does with ``--parquet``. The table is staged as separate
input files only when the file format or arrival time matters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routetally.functions.times import HOUR, MINUTE, Windows
from routetally.jobs.backfill import repair_counts
from routetally.jobs.compaction import compact_archive
from routetally.jobs.streams import follow
from routetally.operators.ranks import top_n
from routetally.operators.records import conform_to_schema, format_timestamps
from routetally.schemas import AIRPORT_KEY, AIRPORT_DDL, FEED_SCHEMA
from routetally.sinks.batch_table import BatchTable
from routetally.sources.staging import as_route_files
from routetally.sources.tables import read_table, table_stream_path
from routetally.storage import create_scratch_dir
from routetally.streaming.csv_reports import AllTimeTopN, EarliestWindowsTop
from routetally.streaming.estimates import ActiveAirports, ApproximateWindowTop
from routetally.streaming.job import StreamJob
from routetally.streaming.monitoring import DeliveryReport, LateRows
from routetally.streaming.rankings import (
    CountryRankings,
    LiveLeaderboard,
    WindowRankings,
)
from routetally.streaming.replay import Replay
from routetally.streaming.resends import CountsWithoutResends
from routetally.streaming.route_history import RouteHistory
from routetally.streaming.route_tables import FeedArchive, NewRoutes
from routetally.streaming.route_updates import CurrentListRanking, RouteListUpdates
from routetally.streaming.sent_files import SentFileCounts
from routetally.streaming.sessions import AirportSessions
from routetally.streaming.sliding import (
    ClosedWindowCounts,
    ClosedWindowRankings,
    CurrentWindowCounts,
    ProcessingTimeLog,
    SlidingLog,
)


def top_airports_stream_once_event_time(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the first ten two-hour event-time window counts, ordered by window, then by descending count."""
    return _run_on_table(EarliestWindowsTop(spark, _create_target_dir(spark)), data_dir)


def top_airports_sliding_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the top ten of each updated sliding window after each delivery of CSV files."""
    with Replay(_read_feed(spark, data_dir), as_csv=True) as replay:
        replay.deliver(*replay.waiting())
        return follow(
            SlidingLog, spark, replay.folder, _create_target_dir(spark), drain=True
        )


def top_airports_sliding_log_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sliding-window log with custom options, restarting the job after half of the deliveries."""
    options = {"top_n": 2, "window_seconds": 25, "slide_seconds": 7, "delay_seconds": 1}
    target = _create_target_dir(spark)
    with Replay(_read_feed(spark, data_dir), as_csv=True) as replay:
        replay.deliver(*replay.waiting()[: len(replay.waiting()) // 2])
        follow(SlidingLog, spark, replay.folder, target, drain=True, **options)
        replay.deliver(*replay.waiting())
        return follow(SlidingLog, spark, replay.folder, target, drain=True, **options)


def top_airports_sliding_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports in each closed sliding window."""
    return format_timestamps(
        _run_on_table(ClosedWindowRankings(spark, _create_target_dir(spark)), data_dir)
    )


def top_airports_sliding_read_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sliding-window log on processing time, reading untimestamped route files in bounded micro-batches."""
    with as_route_files(read_table(spark, data_dir, "routes")) as source:
        return follow(
            ProcessingTimeLog, spark, source, _create_target_dir(spark), drain=True
        )


def top_airports_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery and return a snapshot of the all-time top ten from each run."""
    target = _create_target_dir(spark)
    history = BatchTable(
        spark,
        f"{target}/history",
        f"delivery_no int, place int, {AIRPORT_DDL}, count_routes long",
    )
    with Replay(
        _read_feed(spark, data_dir).select("delivery_no", *AIRPORT_KEY)
    ) as replay:
        for batch_id, delivery_no in enumerate(replay.waiting()):
            replay.deliver(delivery_no)
            job = AllTimeTopN(spark, target)
            report = top_n(job.drain(replay.stream), job.top_n, job.order())
            history.append(report.withColumn("delivery_no", lit(delivery_no)), batch_id)
    return history.read()


def stream_route_files_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per airport in the incoming files that have the standard header."""
    return _run_on_table(
        SentFileCounts(spark, _create_target_dir(spark)), data_dir, "route_files"
    )


def stream_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by hour and summarize what each delivery wrote to each hourly partition."""
    job = FeedArchive(spark, _create_target_dir(spark))
    _run_on_table(job, data_dir)
    return job.inventory()


def compact_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed one delivery at a time, then compact and deduplicate past hourly partitions."""
    job = FeedArchive(spark, _create_target_dir(spark))
    with Replay(_read_feed(spark, data_dir)) as replay:
        replay.play(job)
    return compact_archive(spark, job.target).select(
        "record_id", "delivery_no", "event_hour", "copies"
    )


def stream_current_list_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports after each delivery is upserted into the route list."""
    return _run_on_table(
        CurrentListRanking(
            spark, _create_target_dir(spark), read_table(spark, data_dir, "routes")
        ),
        data_dir,
    )


def stream_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each route's attributes with its validity interval (SCD Type 2)."""
    return _run_on_table(RouteHistory(spark, _create_target_dir(spark)), data_dir)


def merge_feed_into_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route list after upserting the latest feed record for each route."""
    job = RouteListUpdates(
        spark, _create_target_dir(spark), read_table(spark, data_dir, "routes")
    )
    return _run_on_table(job, data_dir)


def late_row_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the window counts, backfill them with a full recount, and return the corrections."""
    job = CurrentWindowCounts(spark, _create_target_dir(spark))
    _run_on_table(job, data_dir)
    return format_timestamps(repair_counts(job, _read_feed(spark, data_dir)))


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per airport in each closed sliding window."""
    return format_timestamps(
        _run_on_table(ClosedWindowCounts(spark, _create_target_dir(spark)), data_dir)
    )


def stream_window_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sliding-window counts, each with its number of updates and the last delivery to update it."""
    return format_timestamps(
        _run_on_table(CurrentWindowCounts(spark, _create_target_dir(spark)), data_dir)
    )


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports per two-hour window from the view that the running job refreshes."""
    return _run_on_table(LiveLeaderboard(spark, _create_target_dir(spark)), data_dir)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records dropped from some or all of their sliding windows, with the reason."""
    quarantine = _run_on_table(LateRows(spark, _create_target_dir(spark)), data_dir)
    return quarantine.select(
        "record_id", "delivery_no", "reason", "windows_missed", "behind_micros"
    )


def stream_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows read, the rows dropped and the watermark in effect for each delivery."""
    return format_timestamps(
        _run_on_table(DeliveryReport(spark, _create_target_dir(spark)), data_dir)
    )


def stream_counts_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated records per airport and two-hour window."""
    return format_timestamps(
        _run_on_table(CountsWithoutResends(spark, _create_target_dir(spark)), data_dir)
    )


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest countries in each ten-minute window."""
    job = CountryRankings(
        spark, _create_target_dir(spark), read_table(spark, data_dir, "airports")
    )
    return format_timestamps(_run_on_table(job, data_dir))


def stream_airport_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each airport's records, starting a new session after more than a minute of inactivity."""
    return _run_on_table(AirportSessions(spark, _create_target_dir(spark)), data_dir)


def stream_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed record for each route that is missing from the stored route list."""
    return _run_on_table(
        NewRoutes(
            spark, _create_target_dir(spark), read_table(spark, data_dir, "routes")
        ),
        data_dir,
    )


def stream_top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three event types in the events stream per one-hour window, sliding every 30 minutes."""
    windows = Windows(width=HOUR, slide=30 * MINUTE)
    job = WindowRankings(
        spark,
        _create_target_dir(spark),
        windows,
        top_n=3,
        keys=["event_type"],
        time="ts",
        count="count_events",
    )
    return format_timestamps(_run_on_table(job, data_dir, "events"))


def stream_approx_window_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten busiest airports in each ten-minute window, using one sketch per window."""
    return format_timestamps(
        _run_on_table(ApproximateWindowTop(spark, _create_target_dir(spark)), data_dir)
    )


def stream_approx_active_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active airports in each sliding window."""
    return format_timestamps(
        _run_on_table(ActiveAirports(spark, _create_target_dir(spark)), data_dir)
    )


def _create_target_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(read_table(spark, data_dir, "route_feed"), FEED_SCHEMA)


def _run_on_table(
    job: StreamJob, data_dir: str, table: str = "route_feed"
) -> DataFrame:
    if table != "route_feed":
        job.source_schema = read_table(job.spark, data_dir, table).schema
    return job.drain(
        job.read(table_stream_path(job.spark, data_dir, table), parquet=True)
    )
