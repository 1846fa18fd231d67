"""Tests for streaming job behavior across micro-batches, using small feeds with hand-computed results."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from routetally import storage
from routetally.jobs.backfill import repair_counts
from routetally.options import SlidingOptions
from routetally.plans import streams
from routetally.reports.traffic import window_counts
from routetally.sinks import upsert_table
from routetally.sinks.csv import write_csv
from routetally.streaming.csv_reports import AllTimeTopN
from routetally.streaming.estimates import ActiveAirports
from routetally.streaming.monitoring import DeliveryReport, LateRows
from routetally.streaming.rankings import LiveLeaderboard
from routetally.streaming.replay import Replay, replay
from routetally.streaming.resends import CountsWithoutResends
from routetally.streaming.route_updates import RouteListUpdates
from routetally.streaming.sessions import AirportSessions
from routetally.streaming.sliding import (
    ClosedWindowRankings,
    CurrentWindowCounts,
    ProcessingTimeLog,
    SlidingLog,
)
from routetally.validation import ReconciliationError
from tests.support import (
    timestamp_at,
    to_multiset,
    csv_lines,
    make_feed_df,
    make_route,
    make_routes_df,
    rows_read,
    task_metrics,
    tuples,
    write_tables,
)


def state_rows_after_each_delivery(job, feed_df):
    feed, state_row_counts = Replay(feed_df), []
    query = job.start(feed.stream, interval_seconds=0)
    try:
        for delivery_no in feed.waiting():
            feed.deliver(delivery_no)
            query.processAllAvailable()
            state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    finally:
        query.stop()
    return state_row_counts


@pytest.mark.parametrize(
    "options",
    [
        {"top_n": 0},
        {"delay_seconds": -1},
        {"slide_seconds": 0},
        {"slide_seconds": 11},
        {"window_seconds": "10"},
    ],
    ids=str,
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        SlidingOptions(**options)


def test_streaming_window_counts_match_batch(spark):
    feed_df = make_feed_df(
        spark,
        [(2, "A"), (2, "A")],
        [(7, "A"), (700, "B"), (None, "B")],
        [(3, "A"), (12, None)],
    )
    feed = Replay(feed_df)
    writer = window_counts(feed.stream).writeStream.outputMode("complete")
    query = writer.format("memory").queryName("counts_in_memory").start()
    try:
        for delivery_no in feed.waiting():
            feed.deliver(delivery_no)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(spark.sql("SELECT * FROM counts_in_memory")) == to_multiset(
        window_counts(feed_df)
    )


def test_log_ranks_only_updated_counts_and_drops_late_rows_using_previous_watermark(
    spark, tmp_path
):
    # After the first delivery, windows that end by 00:00:10 are closed.
    deliveries = [(7, "A"), (7, "A"), (7, "A"), (7, None), (25, "B")], [(8, None)]
    for delivery_no in (1, 2):
        delivery_df = make_feed_df(spark, *deliveries).filter(
            f"delivery_no = {delivery_no}"
        )
        write_csv(delivery_df, str(tmp_path / "inbox"), mode="append", file_count=1)

    SlidingLog(spark, str(tmp_path / "out"), SlidingOptions(top_n=1)).drain(
        str(tmp_path / "inbox")
    )

    def read_log_lines(delivery_no):
        files = tmp_path.glob(f"out/log/*/delivery_no={delivery_no}/*.txt")
        return sorted(line for path in files for line in path.read_text().splitlines())

    assert read_log_lines(1) == [
        "2025-03-09 00:00:00,2025-03-09 00:00:10,1,A,3",
        "2025-03-09 00:00:05,2025-03-09 00:00:15,1,A,3",
        "2025-03-09 00:00:20,2025-03-09 00:00:30,1,B,1",
        "2025-03-09 00:00:25,2025-03-09 00:00:35,1,B,1",
    ]
    assert read_log_lines(2) == ["2025-03-09 00:00:05,2025-03-09 00:00:15,1,null,2"]


def test_small_batch_with_many_windows_writes_one_sorted_log_file(spark, tmp_path):
    replay(
        SlidingLog(spark, str(tmp_path)),
        make_feed_df(spark, [(second, "A") for second in range(0, 100, 5)]),
    )
    (log_file,) = (tmp_path / "log").rglob("*.txt")
    lines = log_file.read_text().splitlines()
    assert len(lines) == 21 and lines == sorted(lines)


def test_identically_formatted_airports_produce_one_log_line(spark, tmp_path):
    job = SlidingLog(spark, str(tmp_path), SlidingOptions(slide_seconds=10))
    log_df = replay(job, make_feed_df(spark, [(1, None), (1, "null")]))
    assert tuples(log_df) == [(1, "2025-03-09 00:00:00,2025-03-09 00:00:10,1,null,1")]


def test_processing_time_log_monitors_directory_until_stopped(spark, tmp_path):
    write_csv(
        make_routes_df(spark, [make_route("A"), make_route("A", None), make_route("")]),
        str(tmp_path / "inbox"),
        file_count=1,
    )
    job = ProcessingTimeLog(spark, str(tmp_path / "out"))
    started_at = time.time()
    query = job.start(str(tmp_path / "inbox"), interval_seconds=1)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_log_uses_processing_time(job.result(), started_at)


def test_processing_time_query_logs_stored_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, routes=[make_route("A"), make_route("A", None), make_route("")]
    )
    started_at = time.time()
    assert_log_uses_processing_time(
        streams.top_airports_sliding_read_clock(spark, data_dir), started_at
    )


def assert_log_uses_processing_time(log_df, started_at):
    lines = [line.split(",") for _, line in tuples(log_df)]
    assert (
        sorted(fields[2:] for fields in lines)
        == [["1", "A", "2"]] * 2 + [["1", "null", "1"]] * 2
    )
    for fields in lines:
        start, end = (
            datetime.fromisoformat(bound).replace(tzinfo=UTC).timestamp()
            for bound in fields[:2]
        )
        assert (
            end - start == 10
            and start % 5 == 0
            and start <= time.time()
            and started_at < end
        )


@pytest.mark.parametrize(("files", "batches"), [(2, 1), (6, 3)])
def test_processing_time_batch_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, files, batches
):
    monkeypatch.setattr(ProcessingTimeLog, "batch_bytes_per_partition", 120)
    write_csv(
        make_routes_df(spark, [make_route("A")] * files).coalesce(1),
        str(tmp_path / "inbox"),
        file_count=files,
    )
    log_df = ProcessingTimeLog(spark, str(tmp_path / "out")).drain(
        str(tmp_path / "inbox")
    )
    assert len(to_multiset(log_df.select("batch_id"))) == batches


def test_window_is_emitted_exactly_when_watermark_reaches_its_end(spark, tmp_path):
    feed = Replay(
        make_feed_df(
            spark, [(1, "A"), (19.999999, "B")], [(2, "A"), (20, "B")], [(3, "A")]
        )
    )
    job = ClosedWindowRankings(spark, str(tmp_path))
    assert tuples(feed.play(job, [1])) == []
    assert (
        to_multiset(feed.play(job, [2]))
        == to_multiset(feed.play(job))
        == to_multiset([(timestamp_at(-5), timestamp_at(5), 1, "A", "1", 2)])
    )


@pytest.mark.parametrize(
    ("job_class", "rows_per_record"), [(SlidingLog, 2), (CountsWithoutResends, 1)]
)
def test_state_size_stays_bounded(spark, tmp_path, job_class, rows_per_record):
    feed_df = make_feed_df(spark, *([(hour * 3600, "A")] for hour in range(4)))
    job = job_class(spark, str(tmp_path))
    replay(job, feed_df)
    assert job.open.read().count() == 2 * rows_per_record
    assert len(list(tmp_path.glob("open/v*"))) == 1


def test_large_top_n_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    feed = Replay(make_feed_df(spark, [(1, "A")], [(2, "B")]))
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(scratch_dir))
    assert (
        feed.play(
            SlidingLog(spark, str(tmp_path / "out"), SlidingOptions(top_n=1001))
        ).count()
        == 4
    )
    assert list(scratch_dir.iterdir()) == []


def test_optional_watermark_evicts_old_windows_from_state(spark, tmp_path):
    feed_df = make_feed_df(spark, *([(hour * 3600, "A")] for hour in range(3)))
    job = ActiveAirports(spark, str(tmp_path), delay_seconds=60)
    assert max(state_rows_after_each_delivery(job, feed_df)) == 4
    assert job.result().count() == 6


def test_large_table_is_streamed_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AllTimeTopN, "batch_bytes_per_partition", 1)
    make_feed_df(spark, [(0, "A")] * 6).coalesce(1).write.option(
        "maxRecordsPerFile", 2
    ).parquet(f"{tmp_path}/feed.parquet")
    job = AllTimeTopN(spark, str(tmp_path / "out"))
    report_df = job.drain(job.read(f"{tmp_path}/feed.parquet", parquet=True))
    assert tuples(report_df) == [("A", "1", 6)]
    assert (tmp_path / "out" / "_checkpoint" / "commits" / "2").exists()


def test_late_rows_match_rows_dropped_by_sliding_job(spark, tmp_path):
    options = SlidingOptions(window_seconds=25, slide_seconds=7, delay_seconds=1)
    feed_df = make_feed_df(
        spark, [(100, "A")], [(second, "B") for second in range(60, 105)]
    )
    counts_df = replay(
        CurrentWindowCounts(spark, str(tmp_path / "counts"), options), feed_df
    )
    late_df = replay(LateRows(spark, str(tmp_path / "late"), options), feed_df)

    def sum_column(df, column):
        return sum(value for (value,) in tuples(df.select(column)))

    batch_total = sum_column(window_counts(feed_df, options.windows), "count_routes")
    assert (
        0
        < sum_column(late_df, "windows_missed")
        == batch_total - sum_column(counts_df, "count_routes")
    )
    assert to_multiset(late_df.select(*feed_df.columns)) <= to_multiset(feed_df)


@pytest.mark.parametrize(
    ("job_class", "column"),
    [(LateRows, "windows_missed"), (DeliveryReport, "late_rows")],
)
def test_empty_delivery_leaves_watermark_unchanged(spark, tmp_path, job_class, column):
    feed_df = make_feed_df(spark, [(100, "A")], [], [(1, "A")])
    for delivery_no in (1, 2, 3):
        write_csv(
            feed_df.filter(f"delivery_no = {delivery_no}"),
            str(tmp_path / "inbox"),
            mode="append",
            file_count=1,
        )
    job = job_class(spark, str(tmp_path / "out"))
    result_df = job.drain(job.read(str(tmp_path / "inbox"), files_per_batch=1))
    assert (tmp_path / "out" / "_checkpoint" / "commits" / "2").exists()
    assert tuples(result_df.filter(f"{column} > 0").select("delivery_no")) == [(3,)]


def test_scheduled_runs_accumulate_counts_and_skip_report_rewrite_without_input(
    spark, tmp_path
):
    feed = Replay(
        make_feed_df(spark, [(0, "A"), (0, "A"), (0, "B")], [(None, "B"), (-9999, "B")])
    )
    for delivery_no in feed.waiting():
        feed.deliver(delivery_no)
        AllTimeTopN(spark, str(tmp_path)).drain(feed.stream)
    files = sorted((tmp_path / "report").iterdir())
    AllTimeTopN(spark, str(tmp_path)).drain(feed.stream)
    assert sorted((tmp_path / "report").iterdir()) == files
    assert csv_lines(tmp_path / "report") == [
        ["source_airport,source_airport_id,count_routes", "B,1,3", "A,1,2"]
    ]


def test_leaderboard_view_is_queryable_while_stream_runs(spark, tmp_path):
    feed = Replay(make_feed_df(spark, [(0, "A")] * 9 + [(0, "B")] * 8, [(1, "B")] * 2))
    query = LiveLeaderboard(spark, str(tmp_path), view="board", top_n=1).start(
        feed.stream, interval_seconds=0
    )
    try:
        assert tuples(spark.sql("SELECT * FROM board")) == []
        for delivery_no, leader in [(1, ("A", "9")), (2, ("B", "10"))]:
            feed.deliver(delivery_no)
            query.processAllAvailable()
            assert tuples(
                spark.sql("SELECT source_airport, count_text FROM board")
            ) == [leader]
    finally:
        query.stop()


def test_late_record_merges_sessions_across_hour_boundary(spark, tmp_path):
    feed_df = make_feed_df(spark, [(3590, "A"), (3710, "A"), (100, "A")], [(3650, "A")])
    sessions_df = replay(AirportSessions(spark, str(tmp_path)), feed_df)
    assert to_multiset(sessions_df) == to_multiset(
        [
            ("A", "1", timestamp_at(100), timestamp_at(100), 1),
            ("A", "1", timestamp_at(3590), timestamp_at(3710), 3),
        ]
    )


def test_route_updates_keep_latest_record_and_quarantine_incomplete_records(
    spark, tmp_path
):
    initial_df = make_routes_df(
        spark,
        [
            make_route("A"),
            make_route("A"),
            make_route("B"),
            make_route("B"),
            make_route(None),
        ],
    )
    job = RouteListUpdates(spark, str(tmp_path), initial_df)
    routes_df = replay(
        job,
        make_feed_df(
            spark, [(5, "A"), (5, "A"), (None, "B")], [(4, "A"), (4, None), (4, "C")]
        ),
    )
    expected = [("A", 1), ("B", None), ("B", None), (None, None), ("C", 5)]
    assert to_multiset(routes_df.select("source_airport", "record_id")) == to_multiset(
        expected
    )
    assert sorted(tuples(job.quarantine.read().select("record_id"))) == [(2,), (4,)]
    assert to_multiset(
        job.routes.read().select("source_airport", "record_id")
    ) == to_multiset(expected)


def test_failed_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    monkeypatch.setattr(upsert_table, "_MAX_PARTS", 1)
    initial_df = make_routes_df(spark, [make_route("A"), make_route("B")])
    feed = Replay(make_feed_df(spark, [(5, "A")], [(4, "A"), (4, "C")]))
    job = RouteListUpdates(spark, str(tmp_path), initial_df)
    monkeypatch.setattr(job.routes, "_of_like_size", list)
    monkeypatch.setattr(job.routes, "rewrite", simulate_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.play(job)
    assert to_multiset(
        job.result().select("source_airport", "record_id")
    ) == to_multiset([("A", 0), ("B", None)])
    routes_df = feed.play(RouteListUpdates(spark, str(tmp_path), initial_df))
    assert to_multiset(routes_df.select("source_airport", "record_id")) == to_multiset(
        [("A", 0), ("B", None), ("C", 2)]
    )


def test_repair_restores_full_counts_and_is_idempotent(spark, tmp_path):
    feed_df = make_feed_df(spark, [(1, "A"), (9000, "B")], [(1, "A"), (1, None)])
    job = CurrentWindowCounts(spark, str(tmp_path), SlidingOptions(slide_seconds=10))
    replay(job, feed_df)
    assert to_multiset(repair_counts(job, feed_df)) == to_multiset(
        [
            ("A", "1", timestamp_at(0), timestamp_at(10), 1, 2),
            (None, "1", timestamp_at(0), timestamp_at(10), 0, 1),
        ]
    )
    repaired_counts = to_multiset(job.result())
    assert repaired_counts == to_multiset(
        [
            ("A", "1", timestamp_at(0), timestamp_at(10), 2, 1, 1),
            (None, "1", timestamp_at(0), timestamp_at(10), 1, 0, None),
            ("B", "1", timestamp_at(9000), timestamp_at(9010), 1, 1, 1),
        ]
    )
    assert tuples(repair_counts(job, feed_df)) == []
    assert to_multiset(job.result()) == repaired_counts
    with pytest.raises(ReconciliationError):
        repair_counts(job, feed_df.filter("delivery_no = 2"))
    with pytest.raises(ReconciliationError, match="does not hold"):
        repair_counts(job, make_feed_df(spark, [(1, "C")]))
    assert to_multiset(job.result()) == repaired_counts


def test_closed_windows_in_backlog_are_written_once(spark, tmp_path):
    feed = Replay(
        make_feed_df(
            spark, [(1, f"A{n}") for n in range(500)] + [(9000, "B")], [(9001, "B")]
        )
    )
    feed.deliver(1, 2)
    with task_metrics(spark, tmp_path) as tasks:
        counts_df = CurrentWindowCounts(spark, str(tmp_path / "job")).drain(feed.stream)
    assert counts_df.count() == 1000 + 2
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in tasks) == 1000 + 2 * 2
    )
    assert rows_read(tasks) == 2 * 502 + 2


@pytest.mark.parametrize(
    "start", [0, -60 * 365 * 86400], ids=["after 1970", "before 1970"]
)
@pytest.mark.parametrize("meanwhile", ["nothing", "failure", "repair"])
def test_last_backlog_delivery_can_continue_in_later_run(
    spark, tmp_path, start, meanwhile
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    def append_deliveries(*deliveries):
        make_feed_df(spark, *deliveries).write.mode("append").parquet(input_dir)

    input_dir = str(tmp_path / "inbox")
    job = CurrentWindowCounts(spark, str(tmp_path / "job"))
    # Second 597 falls in two windows. Only the later one, the last in its partition, is still open for delivery 2.
    early_record = (start + 597, None)
    append_deliveries(
        [early_record, early_record, (None, "A"), (start + 619, "B")],
        [early_record, (start + 9000, "B")],
    )
    if meanwhile == "failure":
        failing_job = CurrentWindowCounts(spark, job.target)
        failing_job.open._commit = simulate_crash
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.drain(failing_job.read(input_dir, parquet=True))
    job.drain(job.read(input_dir, parquet=True))
    append_deliveries([], [early_record], [early_record])
    if meanwhile == "repair":
        repair_counts(job, spark.read.parquet(input_dir))
    counts_df = job.drain(job.read(input_dir, parquet=True)).filter(
        "source_airport IS NULL"
    )
    closed_window_count, open_window_count = (5, 5) if meanwhile == "repair" else (2, 4)
    assert to_multiset(
        counts_df.select(
            "window_start", "count_routes", "count_updates", "last_delivery_no"
        )
    ) == to_multiset(
        [
            (timestamp_at(start + 590), closed_window_count, 1, 1),
            (timestamp_at(start + 595), open_window_count, 2, 2),
        ]
    )


def test_repair_detects_count_written_under_wrong_key(spark, tmp_path, monkeypatch):
    feed_df = make_feed_df(spark, [(1, None)])
    job = CurrentWindowCounts(spark, str(tmp_path))
    swapped_columns = {
        "source_airport": col("source_airport_id"),
        "source_airport_id": col("source_airport"),
    }
    rewrite = job.counts.rewrite
    monkeypatch.setattr(
        job.counts,
        "rewrite",
        lambda old_parts, df: rewrite(old_parts, df.withColumns(swapped_columns)),
    )
    with pytest.raises(ReconciliationError, match="still differs"):
        repair_counts(job, feed_df)


def test_resuming_target_requires_same_job_and_windows(spark, tmp_path):
    feed_df = make_feed_df(spark, [(1, "A")])
    target = str(tmp_path)
    feed = Replay(feed_df)
    counts = to_multiset(feed.play(CurrentWindowCounts(spark, target)))
    assert (
        to_multiset(
            feed.play(CurrentWindowCounts(spark, target, SlidingOptions(top_n=3)))
        )
        == counts
    )
    different_window_job = CurrentWindowCounts(
        spark, target, SlidingOptions(window_seconds=20)
    )
    for job in (different_window_job, SlidingLog(spark, target)):
        with pytest.raises(ValueError, match="cannot be continued"):
            feed.play(job)
    with pytest.raises(ValueError, match="cannot be continued"):
        repair_counts(different_window_job, feed_df)


@pytest.mark.parametrize("job_class", [LateRows, DeliveryReport, SlidingLog])
@pytest.mark.parametrize(
    "change", [{"window_seconds": 20}, {"delay_seconds": 60}], ids=str
)
def test_target_rejects_changed_window_or_watermark_delay(
    spark, tmp_path, job_class, change
):
    job_class(spark, str(tmp_path)).claim_target()
    with pytest.raises(ValueError, match="cannot be continued"):
        job_class(spark, str(tmp_path), SlidingOptions(**change)).claim_target()
