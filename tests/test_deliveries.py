"""Streaming results depend on deliveries, not on how they are split across files, runs and micro-batches."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from routetally.cli import main
from routetally.operators.records import format_timestamps
from routetally.options import SlidingOptions
from routetally.plans import streams_sql
from routetally.plans.shared_sql import empty_as_null
from routetally.reports.traffic import window_counts
from routetally.sinks.csv import write_csv
from routetally.sources.tables import read_table
from routetally.streaming.estimates import ActiveAirports
from routetally.streaming.monitoring import DeliveryReport, LateRows
from routetally.streaming.replay import replay
from routetally.streaming.resends import CountsWithoutResends
from routetally.streaming.route_tables import NewRoutes
from routetally.streaming.route_updates import CurrentListRanking
from routetally.streaming.sliding import (
    ClosedWindowCounts,
    ClosedWindowRankings,
    CurrentWindowCounts,
    SlidingLog,
)
from tests.support import MIDNIGHT, to_multiset, make_feed_df, run_sql, tuples

COMMANDS = [
    ("sliding-log", SlidingLog, streams_sql.TOP_AIRPORTS_SLIDING_LOG),
    (
        "sliding-log --top-n 2 --window 25 --slide 7 --delay 1",
        SlidingLog,
        streams_sql.TOP_AIRPORTS_SLIDING_LOG_RESUMED,
    ),
    ("sliding-final", ClosedWindowRankings, streams_sql.TOP_AIRPORTS_SLIDING_FINAL),
    ("closed-counts", ClosedWindowCounts, streams_sql.STREAM_CLOSED_WINDOW_COUNTS),
    ("current-counts", CurrentWindowCounts, streams_sql.STREAM_WINDOW_COUNTS_UPSERT),
    (
        "counts-without-resends",
        CountsWithoutResends,
        streams_sql.STREAM_COUNTS_WITHOUT_RESENDS,
    ),
    ("late-rows", LateRows, streams_sql.STREAM_LATE_ROWS),
    ("delivery-report", DeliveryReport, streams_sql.STREAM_DELIVERY_REPORT),
    ("new-routes --routes {routes}", NewRoutes, streams_sql.STREAM_NEW_ROUTES),
    (
        "current-top --routes {routes}",
        CurrentListRanking,
        streams_sql.STREAM_CURRENT_LIST_RANKING,
    ),
]


@pytest.fixture(scope="module")
def sent(spark, odd_tables, tmp_path_factory):
    """Write the routes table and four deliveries (split into 1, 2, 5 and 2 files) as CSV and return the directory."""
    staging_dir = tmp_path_factory.mktemp("sent")
    feed_df = read_table(spark, odd_tables, "route_feed")
    write_csv(read_table(spark, odd_tables, "routes"), str(staging_dir / "routes"))
    for index, (delivery_no, file_count) in enumerate(
        {-1: 1, 2: 2, 9: 5, 10: 2}.items()
    ):
        write_csv(
            feed_df.filter(col("delivery_no") == delivery_no),
            str(staging_dir / "feed" / str(index)),
            file_count=file_count,
        )
    return staging_dir


@pytest.mark.parametrize(
    ("command", "job_class", "sql"), COMMANDS, ids=[command[0] for command in COMMANDS]
)
def test_restart_mid_delivery_with_backlog_matches_sql(
    spark, odd_tables, sent, tmp_path, command, job_class, sql
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "out")
    files = sorted(sent.glob("feed/*/*.csv"))
    job_name, *options = command.format(routes=sent / "routes").split()
    input_dir.mkdir()
    for new_files in ([*sent.glob("feed/*/_VALUES*"), *files[:5]], reversed(files[5:])):
        for path in new_files:
            (input_dir / path.name).write_bytes(path.read_bytes())
        main([job_name, str(input_dir), target, *options, "--drain"])

    ctes = ", ".join(
        f"{table} AS {empty_as_null(f'main.{table}')}"
        for table in ("routes", "route_feed")
    )
    expected = run_sql(odd_tables, f"WITH {ctes} SELECT * FROM ({sql})")
    lookup_dfs = (
        [read_table(spark, odd_tables, "routes")] if "--routes" in options else []
    )
    actual_df = format_timestamps(job_class(spark, target, *lookup_dfs).result())
    assert to_multiset(actual_df.select(*expected.column_names)) == to_multiset(
        expected
    )


def test_single_file_batches_keep_all_rows_and_assign_late_file_to_current_delivery(
    spark, tmp_path
):
    feed_df = make_feed_df(spark, [(900, "A"), (1, "A"), (2, "A")], [(901, "B")])
    input_dir = str(tmp_path / "inbox")
    for record_id in (0, 1, 3, 2):
        write_csv(
            feed_df.filter(col("record_id") == record_id),
            input_dir,
            mode="append",
            file_count=1,
        )
    main(
        [
            "delivery-report",
            input_dir,
            str(tmp_path / "out"),
            "--files-per-batch",
            "1",
            "--drain",
        ]
    )
    report_df = DeliveryReport(spark, str(tmp_path / "out")).result()
    assert (tmp_path / "out" / "_checkpoint" / "commits" / "3").exists()
    assert sorted(
        tuples(report_df.select("delivery_no", "count_rows", "late_rows"))
    ) == [(1, 2, 0), (2, 2, 1)]


def test_multiline_values_first_seen_mid_run_fail_job_instead_of_splitting_records(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = CurrentWindowCounts(spark, str(tmp_path / "out"))
    input_dir.mkdir()
    existing_stream = job.read(str(input_dir))
    write_csv(make_feed_df(spark, [(1, "A\nB")]), str(input_dir / "first"))
    with pytest.raises(StreamingQueryException, match="start the job again"):
        job.drain(existing_stream)
    assert to_multiset(job.drain(str(input_dir)).select("source_airport")) == {
        ("A\nB",): 2
    }


def test_counts_events_at_and_before_unix_epoch(spark, tmp_path):
    epoch_offset = (datetime(1970, 1, 1, tzinfo=UTC) - MIDNIGHT).total_seconds()
    feed_df = make_feed_df(
        spark,
        [(epoch_offset - 9e6, "A"), (epoch_offset - 900.5, "A")],
        [(epoch_offset - 915, "A"), (epoch_offset, "B"), (0, "B")],
    )
    options = SlidingOptions(window_seconds=25, slide_seconds=7, delay_seconds=1)

    def replay_and_sum(job, column):
        return sum(value for (value,) in tuples(replay(job, feed_df).select(column)))

    batch_total = sum(
        count for *_, count in tuples(window_counts(feed_df, options.windows))
    )
    stream_total = replay_and_sum(
        CurrentWindowCounts(spark, str(tmp_path / "counts"), options), "count_routes"
    )
    assert (
        0
        < replay_and_sum(
            LateRows(spark, str(tmp_path / "late"), options), "windows_missed"
        )
        == batch_total - stream_total
        < 4
    )
    assert (
        replay_and_sum(
            CountsWithoutResends(spark, str(tmp_path / "records")), "count_routes"
        )
        == 5
    )
    assert (
        replay_and_sum(
            ActiveAirports(spark, str(tmp_path / "active"), options.windows, 1),
            "count_rows",
        )
        == stream_total
    )
