"""Check that each streaming job, restarted partway through a multi-batch feed, matches an uninterrupted run."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from routetally.operators.records import format_timestamps
from routetally.plans import streams, streams_sql
from routetally.sources.tables import read_table
from routetally.streaming.csv_reports import EarliestWindowsTop
from routetally.streaming.estimates import ActiveAirports, ApproximateWindowTop
from routetally.streaming.monitoring import DeliveryReport, LateRows
from routetally.streaming.rankings import CountryRankings, LiveLeaderboard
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
    SlidingLog,
)
from tests.support import HEADER, assert_matches_sql, to_multiset, run_sql, tuples

# (job class, optional lookup table, reference SQL for the expected result)
JOBS = [
    (SlidingLog, None, streams_sql.TOP_AIRPORTS_SLIDING_LOG),
    (ClosedWindowRankings, None, streams_sql.TOP_AIRPORTS_SLIDING_FINAL),
    (CurrentWindowCounts, None, streams_sql.STREAM_WINDOW_COUNTS_UPSERT),
    (EarliestWindowsTop, None, streams_sql.TOP_AIRPORTS_STREAM_ONCE_EVENT_TIME),
    (LiveLeaderboard, None, streams_sql.STREAM_LIVE_LEADERBOARD),
    (LateRows, None, streams_sql.STREAM_LATE_ROWS),
    (DeliveryReport, None, streams_sql.STREAM_DELIVERY_REPORT),
    (CountsWithoutResends, None, streams_sql.STREAM_COUNTS_WITHOUT_RESENDS),
    (AirportSessions, None, streams_sql.STREAM_AIRPORT_SESSIONS),
    (CountryRankings, "airports", streams_sql.STREAM_TOP_COUNTRIES),
    (NewRoutes, "routes", streams_sql.STREAM_NEW_ROUTES),
    (RouteListUpdates, "routes", streams_sql.MERGE_FEED_INTO_ROUTES),
    (CurrentListRanking, "routes", streams_sql.STREAM_CURRENT_LIST_RANKING),
    (RouteHistory, None, streams_sql.STREAM_ROUTE_HISTORY),
]


def inject_failure_after_batch(job, failing_batch_id):
    """Patch the job to fail after writing the given batch, so that Spark replays that batch on restart."""
    write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("power cut")

    job.write_batch = write_and_fail
    return job


def replay_with_failure(feed, make_job):
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.play(inject_failure_after_batch(make_job(), 2))
    return feed.play(make_job())


@pytest.fixture
def feed(spark, odd_tables):
    return Replay(read_table(spark, odd_tables, "route_feed"))


@pytest.mark.parametrize(
    ("job_class", "lookup", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_batch_replay_is_idempotent(
    spark, odd_tables, tmp_path, job_class, lookup, sql
):
    # The reference SQL for SlidingLog assumes CSV input, where empty strings are read as null.
    feed = Replay(
        read_table(spark, odd_tables, "route_feed"), as_csv=job_class is SlidingLog
    )
    lookup_dfs = [read_table(spark, odd_tables, lookup)] if lookup else []
    result_df = replay_with_failure(
        feed, lambda: job_class(spark, str(tmp_path), *lookup_dfs)
    )
    actual_df = (
        result_df
        if job_class in (AirportSessions, RouteHistory)
        else format_timestamps(result_df)
    )
    expected = run_sql(odd_tables, sql)
    assert len(expected) > 0
    assert to_multiset(actual_df.select(*expected.column_names)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("job_class", "single_run"),
    [
        (ApproximateWindowTop, streams.stream_approx_window_top),
        (ActiveAirports, streams.stream_approx_active_airports),
    ],
)
def test_sketches_are_recovered_after_restart(
    spark, odd_tables, feed, tmp_path, job_class, single_run
):
    result_df = replay_with_failure(feed, lambda: job_class(spark, str(tmp_path)))
    assert to_multiset(format_timestamps(result_df)) == to_multiset(
        single_run(spark, odd_tables)
    )


def test_corrupt_state_file_fails_job(spark, feed, tmp_path):
    feed.play(EarliestWindowsTop(spark, str(tmp_path / "first")), feed.waiting()[:2])
    shutil.copytree(tmp_path / "first", tmp_path / "copy")
    # Simulate corruption by flipping one bit in the largest changelog file.
    state_file = max(
        (tmp_path / "copy").rglob("*.changelog"), key=lambda path: path.stat().st_size
    )
    content = bytearray(state_file.read_bytes())
    content[len(content) // 2] ^= 1
    state_file.write_bytes(content)
    with pytest.raises(
        StreamingQueryException, match="(?i)checksum|stream is corrupted"
    ):
        feed.play(EarliestWindowsTop(spark, str(tmp_path / "copy")))


def test_closed_window_counts_are_preserved_after_restart(
    spark, odd_tables, feed, tmp_path
):
    counts_before_restart = to_multiset(
        feed.play(ClosedWindowCounts(spark, str(tmp_path)), feed.waiting()[:2])
    )
    result_df = feed.play(ClosedWindowCounts(spark, str(tmp_path)))
    assert counts_before_restart and counts_before_restart <= to_multiset(result_df)
    assert_matches_sql(
        format_timestamps(result_df),
        odd_tables,
        streams_sql.STREAM_CLOSED_WINDOW_COUNTS,
    )


def test_archive_stores_each_record_exactly_once(spark, odd_tables, feed, tmp_path):
    archive_df = replay_with_failure(feed, lambda: FeedArchive(spark, str(tmp_path)))
    assert to_multiset(archive_df.drop("event_hour", "copies")) == to_multiset(
        read_table(spark, odd_tables, "route_feed")
    )
    assert list(tmp_path.glob("archive/*/slice=unknown"))


def test_rejected_files_do_not_block_counting(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{HEADER}\nXA,1,A,7\n")
    (input_dir / "b.csv").write_text(f"remark,{HEADER}\nok,XA,1,A,7\n")
    SentFileCounts(spark, target).drain(str(input_dir))
    (input_dir / "c.csv").write_text(f"{HEADER}\nXA,1,A,7\nXA\n")
    with pytest.raises(StreamingQueryException, match="power cut"):
        inject_failure_after_batch(SentFileCounts(spark, target), 1).drain(
            str(input_dir)
        )
    job = SentFileCounts(spark, target)
    assert to_multiset(job.drain(str(input_dir))) == to_multiset(
        [("A", "7", 2), (None, None, 1)]
    )
    assert tuples(job.refused.read().select("file_name", "status")) == [
        ("b.csv", "mappable")
    ]
