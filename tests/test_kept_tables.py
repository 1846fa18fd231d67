"""Test the stored results and write amplification of jobs that incrementally maintain large tables."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from routetally.cli import main
from routetally.jobs import compaction
from routetally.jobs.compaction import compact_archive
from routetally.schemas import FEED_SCHEMA
from routetally.streaming.replay import Replay, replay
from routetally.streaming.route_history import RouteHistory
from routetally.streaming.route_tables import FeedArchive, NewRoutes
from routetally.streaming.route_updates import CurrentListRanking, RouteListUpdates
from routetally.streaming.sent_files import SentFileCounts
from routetally.streaming.sessions import AirportSessions
from routetally.validation import ReconciliationError
from tests.support import (
    HEADER,
    arrow_table,
    timestamp_at,
    to_multiset,
    csv_lines,
    make_feed_df,
    make_route,
    make_routes_df,
    rows_read,
    task_metrics,
    tuples,
)


def make_records_df(spark, rows):
    return spark.createDataFrame(
        arrow_table("route_feed", [(i, *row) for i, row in enumerate(rows)]),
        FEED_SCHEMA,
    )


def rows_written_by(action, spark, output_dir):
    files_before = set(output_dir.rglob("*.parquet"))
    action()
    return sum(
        spark.read.parquet(str(path)).count()
        for path in set(output_dir.rglob("*.parquet")) - files_before
    )


@pytest.mark.parametrize(
    ("job_class", "rows"),
    [
        (RouteListUpdates, 1),
        (NewRoutes, 1),
        (CurrentListRanking, 1 + 1 + 10),
        (RouteHistory, 2),
        (AirportSessions, 11),
    ],
)
def test_single_late_record_updates_tables_incrementally(
    spark, tmp_path, job_class, rows
):
    feed = Replay(
        make_feed_df(spark, [(360 * i, f"A{i}") for i in range(200)], [(5, "new")])
    )
    routes_df = make_routes_df(spark, [make_route(f"B{i}") for i in range(200)])
    job_args = [] if job_class in (RouteHistory, AirportSessions) else [routes_df]
    feed.play(job_class(spark, str(tmp_path), *job_args), [1])
    assert (
        rows_written_by(
            lambda: feed.play(job_class(spark, str(tmp_path), *job_args)),
            spark,
            tmp_path,
        )
        == rows
    )


def test_single_input_line_writes_one_count_row(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = SentFileCounts(spark, str(tmp_path / "out"))
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, *(f"XA,1,A{i},7" for i in range(200))])
    )
    job.drain(str(input_dir))
    (input_dir / "b.csv").write_text(f"{HEADER}\nXA,1,A0,7")
    assert rows_written_by(lambda: job.drain(str(input_dir)), spark, tmp_path) == 1
    assert tuples(job.counts.read().filter("count_routes > 1")) == [("A0", "7", 2)]


def test_counts_decrease_when_updates_change_source_airport_id(spark, tmp_path):
    routes_df = make_routes_df(
        spark,
        [
            make_route("A"),
            make_route("A"),
            make_route("A", "Y"),
            make_route("B"),
            make_route("B", None, "5"),
        ],
    )
    updates = [
        (1, timestamp_at(5), *make_route("A", source_id="7")),
        (2, timestamp_at(4), *make_route("A")),
        (2, None, *make_route("C")),
    ]
    updates += [
        (3, timestamp_at(5), *make_route("A")),
        (3, timestamp_at(1), *make_route("B", source_id=None)),
    ]
    rankings_df = replay(
        CurrentListRanking(spark, str(tmp_path), routes_df, top_n=3),
        make_records_df(spark, updates),
    )
    updated_ranking = [(1, "A", "1", 1), (2, "A", "7", 1), (3, "B", "1", 1)]
    expected_by_delivery = {
        1: updated_ranking,
        2: updated_ranking,
        3: [(1, "A", "1", 2), (2, "B", None, 1), (3, "B", "5", 0)],
    }
    assert to_multiset(rankings_df) == to_multiset(
        [
            (delivery_no, *row)
            for delivery_no, rows in expected_by_delivery.items()
            for row in rows
        ]
    )
    assert [lines[1:] for lines in csv_lines(tmp_path / "report")] == [
        ["A,1,2", "B,,1", "B,5,0"]
    ]


@pytest.mark.parametrize("earlier", [[], [1]], ids=["first batch", "later batch"])
def test_ranking_looks_up_routes_once(spark, tmp_path, earlier):
    feed = Replay(
        make_records_df(
            spark,
            [
                (1, timestamp_at(1), *make_route("A", "0")),
                (2, timestamp_at(2), *make_route("A", "0", "7")),
            ],
        )
    )
    routes_df = make_routes_df(spark, [make_route("A", str(i)) for i in range(2000)])
    job = CurrentListRanking(spark, str(tmp_path / "ranking"), routes_df, buckets=1)
    feed.play(job, earlier)
    with task_metrics(spark, tmp_path) as tasks:
        rankings_df = feed.play(job, [2])
    assert to_multiset(rankings_df.filter("delivery_no = 2")) == to_multiset(
        [(2, 1, "A", "1", 1999), (2, 2, "A", "7", 1)]
    )
    # Allow three scans of the route table: the row count, hot key sampling and the join.
    assert 2000 <= rows_read(tasks) < 4 * 2000


def test_ranking_deduplicates_backlog_by_route_once(spark, tmp_path):
    records = [
        (delivery_no, timestamp_at(delivery_no), *make_route("A", str(i)))
        for delivery_no in range(40)
        for i in range(50)
    ]
    feed = Replay(make_records_df(spark, records))
    feed.deliver(*feed.waiting())
    job = CurrentListRanking(
        spark,
        str(tmp_path / "ranking"),
        make_routes_df(spark, [make_route("A")]),
        buckets=1,
    )
    with task_metrics(spark, tmp_path) as tasks:
        rankings_df = job.drain(feed.stream)
    assert to_multiset(rankings_df) == to_multiset(
        [(delivery_no, 1, "A", "1", 51) for delivery_no in range(40)]
    )
    # The batch and the table of latest records per delivery are each scanned twice.
    assert 2000 <= rows_read(tasks) < 5 * 2000


def test_upsert_replaces_duplicate_record_once_and_preserves_null_keys(spark, tmp_path):
    routes_df = make_routes_df(
        spark, 2 * [make_route("A"), make_route("A", airline=None), make_route(None)]
    )
    duplicates = [
        (1, delivery_no, timestamp_at(5), *make_route("A", source_id="7"))
        for delivery_no in (1, 1, 2)
    ]
    records = [
        *duplicates,
        (2, 3, timestamp_at(6), *make_route("A")),
        (3, 3, timestamp_at(7), *make_route("A", source_id="7", airline=None)),
    ]
    feed_df = spark.createDataFrame(arrow_table("route_feed", records), FEED_SCHEMA)
    rankings_df = replay(CurrentListRanking(spark, str(tmp_path), routes_df), feed_df)
    updated_ranking = [(1, None, "1", 2), (2, "A", "1", 2), (3, "A", "7", 1)]
    expected_by_delivery = {
        1: updated_ranking,
        2: updated_ranking,
        3: [(1, "A", "1", 3), (2, None, "1", 2)],
    }
    assert to_multiset(rankings_df) == to_multiset(
        [
            (delivery_no, *row)
            for delivery_no, rows in expected_by_delivery.items()
            for row in rows
        ]
    )


def test_late_records_split_and_shift_validity_intervals(spark, tmp_path):
    rng = random.Random(2)
    records = [
        (rng.randint(1, 3), rng.randrange(0, 900, 5), rng.choice([*[None] * 3, "Y"]))
        for _ in range(150)
    ]
    job = RouteHistory(spark, str(tmp_path), buckets=2)
    rows = [
        (delivery_no, timestamp_at(second), *make_route("A", code_share=code_share))
        for delivery_no, second, code_share in records
    ]
    versions_df = replay(job, make_records_df(spark, rows)).select(
        "valid_from", "valid_to", "code_share"
    )

    sorted_events = sorted(
        {second: code_share for _, second, code_share in records}.items()
    )
    changes = [
        next(run) for _, run in groupby(sorted_events, key=lambda record: record[1])
    ]
    intervals = pairwise([*changes, (None, None)])
    assert to_multiset(versions_df) == to_multiset(
        [
            (timestamp_at(start), timestamp_at(end), code_share)
            for (start, code_share), (end, _) in intervals
        ]
    )
    assert tuples(job.as_of(lit(timestamp_at(changes[1][0]))).select("code_share")) == [
        changes[1][1:]
    ]


@pytest.mark.parametrize("earlier", [[], [1]], ids=["first batch", "later batch"])
def test_history_does_not_reread_batch(spark, tmp_path, earlier):
    feed = Replay(
        make_feed_df(spark, [(5, "A")], [(second, "A") for second in range(2000)])
    )
    job = RouteHistory(spark, str(tmp_path / "history"))
    feed.play(job, earlier)
    with task_metrics(spark, tmp_path) as tasks:
        versions_df = feed.play(job, [2])
    assert to_multiset(versions_df.select("valid_from", "valid_to")) == to_multiset(
        [(timestamp_at(0), None)]
    )
    assert 2000 <= rows_read(tasks) < 2 * 2000


@pytest.mark.parametrize("table", ["records", "versions"])
def test_history_with_duplicates_and_nulls_recovers_from_failure_between_table_writes(
    spark, tmp_path, table
):
    def simulate_failure(*_):
        raise RuntimeError("power cut")

    first_delivery = [
        (1, 1, timestamp_at(10), *make_route("A")),
        (2, 1, timestamp_at(70), *make_route("A")),
        (3, 1, None, *make_route("A", code_share="Y")),
    ]
    second_delivery = [
        (1, 2, timestamp_at(10), *make_route("A")),
        (4, 2, timestamp_at(70), *make_route("A", code_share="")),
        (5, 2, timestamp_at(5), *make_route(None)),
    ]
    feed = Replay(
        spark.createDataFrame(
            arrow_table("route_feed", 2 * [*first_delivery, *second_delivery]),
            FEED_SCHEMA,
        )
    )
    for _ in feed.waiting():
        failing_job = RouteHistory(spark, str(tmp_path))
        getattr(failing_job, table).append = simulate_failure
        with pytest.raises(StreamingQueryException, match="power cut"):
            feed.play(failing_job)
        versions_df = feed.play(RouteHistory(spark, str(tmp_path)), [])
    intervals_df = versions_df.select("valid_from", "valid_to", "code_share")
    assert to_multiset(intervals_df) == to_multiset(
        [(timestamp_at(10), timestamp_at(70), None), (timestamp_at(70), None, "")]
    )


@pytest.fixture
def archived(spark, tmp_path):
    """Archive two deliveries and return the replay with a third still pending."""
    past_records = [(second, "A") for second in range(600)]
    feed = Replay(
        make_feed_df(
            spark,
            [*past_records, (3600, "B"), (None, "C")],
            [(0, "A"), (3600, "B"), (None, "C")],
            [(0, "A")],
        )
    )
    feed.play(FeedArchive(spark, str(tmp_path)), [1, 2])
    return feed


def test_compaction_deduplicates_past_hours_once_and_again_after_late_records(
    spark, tmp_path, archived
):
    files_before = set(tmp_path.rglob("*.parquet"))
    main(["compact-archive", str(tmp_path)])
    files_after = set(tmp_path.rglob("*.parquet"))
    (compacted_file,) = files_after - files_before
    assert files_after - {compacted_file} == {
        path for path in files_before if path.parent.name != compacted_file.parent.name
    }
    assert to_multiset(compact_archive(spark, str(tmp_path)).select("copies")) == {
        (1,): 603,
        (2,): 1,
    }
    assert set(tmp_path.rglob("*.parquet")) == files_after

    max_file_bytes = compacted_file.stat().st_size * 4 // 5
    archived.play(FeedArchive(spark, str(tmp_path)))
    archive_df = compact_archive(spark, str(tmp_path), file_bytes=max_file_bytes)
    assert tuples(
        archive_df.filter("copies > 1").select("record_id", "delivery_no", "copies")
    ) == [(0, 1, 3)]
    file_sizes = [
        path.stat().st_size for path in set(tmp_path.rglob("*.parquet")) - files_after
    ]
    assert max(file_sizes) <= max_file_bytes and len(file_sizes) == 2


def test_archive_write_tasks_use_no_execution_memory(spark, tmp_path):
    past_records = [(second, "A") for second in range(600)]
    job = FeedArchive(spark, str(tmp_path / "feed"))
    with task_metrics(spark, tmp_path) as tasks:
        replay(job, make_feed_df(spark, past_records, [*past_records, (3600, "B")]))
        archive_df = compact_archive(spark, job.target)
    assert to_multiset(archive_df.select("copies")) == {(2,): 600, (1,): 1}
    assert {
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    } == {0}


def test_compaction_leaves_archive_unchanged_on_reconciliation_failure(
    spark, tmp_path, archived, monkeypatch
):
    archive = FeedArchive(spark, str(tmp_path))
    rows_before = to_multiset(archive.result())
    files_before = set(tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(
        compaction, "fold_resends", lambda df: df.dropDuplicates(["event_ts"])
    )
    with pytest.raises(ReconciliationError):
        compact_archive(spark, str(tmp_path))
    assert (
        to_multiset(archive.result()) == rows_before
        and set(tmp_path.rglob("*.parquet")) == files_before
    )
