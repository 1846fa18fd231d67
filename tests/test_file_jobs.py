"""End-to-end tests for the file-based jobs. All routes, malformed lines and headers are synthetic."""

import time
from datetime import UTC, datetime, timedelta

import pytest

from routetally.cli import main
from routetally.jobs import exports, ingest, rankings
from routetally.reports.downloads import parse_lines
from routetally.reports.quality import routes_between
from routetally.schemas import ROUTE_SCHEMA, ROUTE_COLUMNS
from routetally.session import settings
from routetally.sinks.csv import write_csv
from routetally.sources.csv import read_csv
from routetally.sources.text import read_lines, read_small_files
from routetally.validation import ReconciliationError
from tests.support import (
    HEADER,
    to_multiset,
    csv_lines,
    make_route,
    make_routes_df,
    tuples,
)

LINE = "XA,0047,SIN,3316,DAD,3196,,0,738 319 320"
ROW = ("XA", "0047", "SIN", "3316", "DAD", "3196", None, "0", "738 319 320")
RANKING_JOBS = [rankings.rank_batch, rankings.rank_stream_once]


@pytest.fixture
def route_folder(tmp_path):
    """Create three CSV files with 15 routes for SIN, six duplicates for AAE, and one each for four other airports."""
    files = [
        [LINE, *(f"XA,1,SIN,3316,D{i},{i},,0,320" for i in range(6))],
        [f"XA,1,SIN,3316,E{i},\\N,,0,320" for i in range(8)],
        [f"XA,1,AA{letter},331{letter},F,7,,0,320" for letter in "DCBA"]
        + ["XA,1,AAE,331A,F,7,,0,320"] * 6,
    ]
    routes_dir = tmp_path / "routes"
    routes_dir.mkdir()
    for i, lines in enumerate(files):
        (routes_dir / f"{i}.csv").write_text("\r\n".join([HEADER, *lines]))
    (routes_dir / "0.csv.tmp").write_text("half an upload")
    return routes_dir


@pytest.fixture
def download(tmp_path):
    path = tmp_path / "download.txt"
    path.write_text(
        "".join(f"XA,007,A{i % 7},{i % 7},B,\\N,,0,738\n" for i in range(600))
    )
    return path


def test_ingest_overwrites_output_with_balanced_files_with_headers(
    spark, download, tmp_path
):
    output_dir = tmp_path / "out"
    ingest.ingest(spark, download.as_uri(), str(output_dir), file_count=4)
    assert len(csv_lines(output_dir)) == 4
    stored_df = ingest.ingest(spark, str(download), str(output_dir))
    assert [(lines[0], len(lines)) for lines in csv_lines(output_dir)] == [
        (HEADER, 101)
    ] * 6
    assert {(row[1], row[5]) for row in tuples(stored_df)} == {("007", "\\N")}


def test_ingest_and_parse_lines_agree_on_quotes_and_line_endings(spark, tmp_path):
    lines = [
        '"a ""b""", "c,d" ," e ","\\N","",,',
        "",
        " \t ",
        '#x,a"b,3,4,5,6,7,8,"9,9"',
        "1,2,3,4,5,6,7,8,9,10",
    ]
    (tmp_path / "in").write_text("\r\n".join(lines))
    expected = [
        ('a "b"', "c,d", "e", "\\N", *[None] * 5),
        ("#x", 'a"b', *"345678", "9,9"),
        tuple("123456789"),
    ]
    assert to_multiset(
        ingest.ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ) == to_multiset(expected)
    assert to_multiset(
        parse_lines(read_lines(spark, str(tmp_path / "in")))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "job", [ingest.ingest, *RANKING_JOBS, rankings.ingest_and_rank]
)
def test_job_rejects_output_dir_containing_source(spark, download, job):
    with pytest.raises(ValueError, match="holds the source"):
        job(spark, str(download), f"{download.parent.as_uri()}/")
    assert download.exists()


def test_separate_commands_match_full_pipeline_on_special_characters(tmp_path):
    codes = ["A", "A\rB", '"A,B"', '"A ""B"""']
    (tmp_path / "in").write_bytes(
        "".join(f"XA,1,{code},7,C,8,,0,738\r\n" for code in codes).encode()
    )
    main(["ingest-and-rank", str(tmp_path / "in"), str(tmp_path / "whole")])
    main(["ingest", str(tmp_path / "in"), str(tmp_path / "routes")])
    for command in ("top-airports", "top-airports-once"):
        main([command, str(tmp_path / "routes"), str(tmp_path / command)])
    for report_dir in (
        "whole/batch",
        "whole/stream",
        "top-airports",
        "top-airports-once",
    ):
        (report_file,) = (tmp_path / report_dir).glob("*.csv")
        lines = report_file.read_bytes().decode().split("\n")[1:-1]
        assert [line.split(",7,")[0].strip('"') for line in lines] == [
            "A",
            "A\rB",
            'A ""B',
            "A,B",
        ]
        assert all(line.endswith(",1") for line in lines)


@pytest.mark.parametrize(
    ("value", "split"), [('"a", b ', True), ("a\rb\r", True), ("a\r\nb\n", False)]
)
def test_csv_round_trips_and_is_splittable_unless_multiline(
    spark, tmp_path, value, split
):
    routes_df = make_routes_df(spark, [(value,) * 9] * 200)
    write_csv(routes_df, str(tmp_path), file_count=1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        stored_df = read_csv(spark, str(tmp_path), ROUTE_SCHEMA)
        assert (
            to_multiset(stored_df) == to_multiset(routes_df)
            and (stored_df.rdd.getNumPartitions() > 1) == split
        )


def test_ranking_applies_file_header_across_input_splits(spark, route_folder, tmp_path):
    header = ",".join(["remark", *reversed(ROUTE_COLUMNS)])
    lines = [
        *[" " * 50] * 30,
        header,
        *['"a,b",738,0,,8,B,7,"Q,Q"'] * 300,
        header,
        "short",
    ]
    (route_folder / "large.csv").write_bytes("\r\n".join(lines).encode())
    for name, text in {
        "headless.csv": f"{LINE}\n{HEADER}",
        "twice.csv": f"{HEADER},stops",
        "blank.csv": " \n",
    }.items():
        (route_folder / name).write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        report_df = rankings.rank_batch(
            spark, str(route_folder), str(tmp_path / "report"), by_header=True
        )
    counts = {code: count for code, _, count in tuples(report_df)}
    assert counts == {"Q,Q": 300, "SIN": 15, "AAE": 6, "source_airport": 1, None: 0} | {
        f"AA{x}": 1 for x in "ABCD"
    }
    rejected_paths = "".join(
        path.read_text() for path in (tmp_path / "report" / "_refused").glob("part-*")
    ).split()
    assert sorted(path.rpartition("/")[2] for path in rejected_paths) == [
        "blank.csv",
        "headless.csv",
        "twice.csv",
    ]


def test_read_csv_maps_fields_to_correct_columns(spark, route_folder):
    assert tuples(
        routes_between(read_csv(spark, str(route_folder), ROUTE_SCHEMA), "3316", "3196")
    ) == [ROW]


def test_batch_report_is_one_file_in_ranking_order(spark, route_folder, tmp_path):
    report_dir = tmp_path / "report"
    rankings.rank_batch(spark, str(route_folder), str(report_dir))
    rankings.rank_batch(spark, str(route_folder), str(report_dir), top_n=3)
    header = "source_airport,source_airport_id,count_routes"
    assert csv_lines(report_dir) == [
        [header, "SIN,3316,15", "AAE,331A,6", "AAA,331A,1"]
    ]


@pytest.mark.parametrize("rank", RANKING_JOBS)
@pytest.mark.parametrize(
    "columns", [ROUTE_COLUMNS[:-1], ROUTE_COLUMNS[::-1]], ids=["short", "reversed"]
)
def test_invalid_header_fails_job_and_preserves_existing_report(
    spark, route_folder, tmp_path, rank, columns
):
    report_dir = tmp_path / "report"
    rank(spark, str(route_folder), str(report_dir))
    original_report = csv_lines(report_dir)
    (route_folder / "wrong.csv").write_text(f"{','.join(columns)}\n{LINE}\n")
    with pytest.raises(Exception, match="wrong.csv"):
        rank(spark, str(route_folder), str(report_dir))
    assert csv_lines(report_dir) == original_report


@pytest.mark.parametrize("rank", RANKING_JOBS)
def test_empty_input_dir_clears_report(spark, route_folder, tmp_path, rank):
    (tmp_path / "nothing").mkdir()
    rank(spark, str(route_folder), str(tmp_path / "report"))
    assert (
        tuples(rank(spark, str(tmp_path / "nothing"), str(tmp_path / "report"))) == []
    )


@pytest.mark.parametrize("rank", [*RANKING_JOBS, rankings.ingest_and_rank])
@pytest.mark.parametrize("top_n", [0, 1.5, "ten"])
def test_invalid_top_n_is_rejected_before_writing(
    spark, route_folder, tmp_path, rank, top_n
):
    with pytest.raises(ValueError):
        rank(spark, str(route_folder), str(tmp_path / "report"), top_n)
    assert not (tmp_path / "report").exists()


def test_stream_once_counts_rows_in_processing_time_window(
    spark, route_folder, tmp_path
):
    (route_folder / "more.csv").write_text(f"{HEADER}\nXA,1,AAE,331A,,,,0,320\n")
    report_dir = tmp_path / "report"
    started_at = time.time()
    for _ in range(2):
        rankings.rank_stream_once(spark, str(route_folder), str(report_dir), top_n=2)
    ((header, first_row, second_row),) = csv_lines(report_dir)
    bounds = first_row.split(",")[2:4]
    assert (
        header
        == "source_airport,source_airport_id,window_start,window_end,count_routes"
    )
    assert (first_row, second_row) == (
        f"SIN,3316,{','.join(bounds)},15",
        f"AAE,331A,{','.join(bounds)},7",
    )
    start, end = (datetime.fromisoformat(bound).replace(tzinfo=UTC) for bound in bounds)
    assert end - start == timedelta(hours=2) and start.timestamp() % 7200 == 0
    assert start.timestamp() <= time.time() and started_at < end.timestamp()


def test_ingest_row_loss_fails_reconciliation_before_ranking(
    spark, download, tmp_path, monkeypatch
):
    write_csv = ingest.write_csv
    monkeypatch.setattr(
        ingest,
        "write_csv",
        lambda df, *args, **options: write_csv(df.limit(5), *args, **options),
    )
    with pytest.raises(ReconciliationError):
        rankings.ingest_and_rank(spark, str(download), str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["routes"]
    with pytest.raises(ReconciliationError):
        ingest.ingest_validated(
            read_lines(spark, str(download)), str(tmp_path / "validated")
        )


def test_validated_ingest_quarantines_invalid_lines_unchanged(
    spark, download, tmp_path
):
    invalid_lines = {
        " a;b ": "wrong_field_count",
        HEADER: "header",
        "a,b,\\N,d,e,f,g,0,i": "no_source",
    }
    invalid_lines |= {
        "a,b,c,d, ,f,g,0,i": "no_destination",
        "a,b,c,d,e,f,g,1234567890,i": "bad_stops",
    }
    (tmp_path / "in").write_text("\n".join([LINE, " ", *invalid_lines]))
    for source in (download, tmp_path / "in"):
        outcomes_df = ingest.ingest_validated(
            read_lines(spark, str(source)), str(tmp_path / "out")
        )
    assert sorted(row[2] for row in tuples(outcomes_df)) == sorted(
        ["accepted", "blank", *invalid_lines.values()]
    )
    assert csv_lines(tmp_path / "out" / "routes") == [[HEADER, LINE]]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert dict(tuples(quarantine_df.select("raw_line", "outcome"))) == invalid_lines


def test_small_file_compaction_maps_by_header_and_reports_rejected_files(
    spark, route_folder, tmp_path
):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    (route_folder / "reversed.csv").write_text(
        f"\n{reverse_fields(HEADER)},remark\n{reverse_fields(LINE)},fine"
    )
    (route_folder / "headless.csv").write_text(LINE)
    ingest.compact_files(
        read_small_files(spark, str(route_folder)), str(tmp_path / "out"), file_count=2
    )
    files = csv_lines(tmp_path / "out" / "routes")
    assert [lines[0] for lines in files] == [HEADER] * 2
    assert (
        sum(len(lines) - 1 for lines in files) == 26
        and sum(lines.count(LINE) for lines in files) == 2
    )
    rejected_df = spark.read.csv(str(tmp_path / "out" / "refused"), header=True)
    assert tuples(rejected_df.select("file_name", "status")) == [
        ("headless.csv", "refused")
    ]


def test_export_respects_save_mode(spark, tmp_path):
    def export(code, **options):
        return sorted(
            row[2]
            for row in tuples(
                exports.export_sorted_columns(
                    make_single_route_df(code), output_dir, **options
                )
            )
        )

    def make_single_route_df(code):
        return make_routes_df(spark, [make_route(code)])

    output_dir = str(tmp_path / "export")
    assert export("A", mode="error") == ["A"]
    assert export("B", mode="append") == ["A", "B"]
    assert export("C", mode="ignore") == ["A", "B"]
    assert export("D") == ["D"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export("E", mode="error")
    with pytest.raises(ValueError, match="mode"):
        export("E", mode="merge")
    with pytest.raises(ValueError, match="stops"):
        exports.export_sorted_columns(
            make_single_route_df("E").drop("stops"), output_dir
        )
    assert export("F", mode="ignore") == ["D"]
