"""The CLI dispatches to every job and rejects invalid arguments."""

import pytest

from routetally.cli import main
from routetally.plans import named_queries
from routetally.sinks.csv import write_csv
from tests.support import csv_lines, make_feed_df


@pytest.fixture(scope="module")
def inputs(spark, small_tables, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "download").write_text(
        "XA,1,A,7,B,8,,0,738\nXA,1,A,7,C,9,,0,738\nXA,1,B,8,A,7,,0,738\n"
    )
    main(
        [
            "ingest",
            str(input_dir / "download"),
            str(input_dir / "routes"),
            "--file-count",
            "1",
        ]
    )
    feed_df = make_feed_df(
        spark, [(1, "A"), (1, "A"), (2, "B"), (99, "B"), (None, "B")]
    )
    write_csv(feed_df, str(input_dir / "feed"), file_count=1)
    feed_df.coalesce(1).write.parquet(str(input_dir / "columnar"))
    return {"tables": small_tables, **{path.name: path for path in input_dir.iterdir()}}


def run(command, inputs, target):
    job, source, *options = (arg.format(**inputs) for arg in command.split())
    main([job, source, str(target), *options])


ROUTES_SAMPLE = "source_airport, destination_airport", "A B, A C, B A"
COUNT_COLUMNS = "source_airport, count_routes"

# Each case is (command, output directory, columns to check, expected values).
OUTPUT_CASES = [
    ("top-airports-once {routes}", ".", COUNT_COLUMNS, "A 2, B 1"),
    (
        "top-airports {routes} --by-header --camel-case-output",
        ".",
        "sourceAirport, countRoutes",
        "A 2, B 1",
    ),
    ("ingest-and-rank {download} --file-count 2", "stream", COUNT_COLUMNS, "A 2, B 1"),
    ("ingest-validated {download}", "routes", *ROUTES_SAMPLE),
    ("compact {routes}", "routes", *ROUTES_SAMPLE),
    ("store-typed {routes}", ".", "source_airport, stop_count + 1", "A 1, A 1, B 1"),
    ("ingest {download} --file-count 0", ".", *ROUTES_SAMPLE),
    ("ingest {download} --camel-case-output", ".", "destinationAirportId", "7, 8, 9"),
    (
        "summarize-destinations {feed}",
        "delivery_no=1",
        "source_airport, hll_sketch_estimate(summary)",
        "A 1, B 1",
    ),
    (
        "sliding-log {columnar} --parquet --drain",
        "log",
        "right(value, 3)",
        "A,2, A,2, B,1, B,1, B,1, B,1",
    ),
    ("export {columnar} --mode error", ".", "source_airport", "A, A, B, B, B"),
    (
        "query {tables} --name top_airport_pairs",
        ".",
        "place - 1",
        "0, 1, 2, 3, 4, 5, 6, 7, 8, 9",
    ),
    (
        "sliding-log-read-clock {routes} --drain",
        "log",
        "right(value, 3)",
        "A,2, A,2, B,1, B,1",
    ),
    (
        "sliding-final {feed} --drain",
        "rankings",
        f"place, {COUNT_COLUMNS}",
        "1 A 2, 1 A 2, 2 B 1, 2 B 1",
    ),
    ("closed-counts {feed} --drain", "counts", COUNT_COLUMNS, "A 2, A 2, B 1, B 1"),
    ("late-rows {feed} --drain", "quarantine", "record_id, reason", "4 no_time"),
    (
        "delivery-report {feed} --drain",
        "deliveries",
        "count_rows, untimed_rows, changed_windows",
        "5 1 4",
    ),
    (
        "all-time-top {feed} --drain --batch-bytes 1",
        "report",
        COUNT_COLUMNS,
        "A 2, B 3",
    ),
    ("earliest-windows-top {feed} --drain", "report", COUNT_COLUMNS, "A 2, B 2"),
    (
        "approximate-top {feed} --drain",
        "summaries",
        "source_airport, count_estimate",
        "A 2, B 2",
    ),
    (
        "archive {feed} --drain",
        "archive",
        "record_id, left(event_hour, 4)",
        "0 2025, 1 2025, 2 2025, 3 2025, 4 unkn",
    ),
    ("counts-without-resends {feed} --drain", "counts", COUNT_COLUMNS, "A 1, B 2"),
    ("sessions {feed} --gap 30 --drain", "sessions", COUNT_COLUMNS, "A 2, B 1, B 1"),
    (
        "active-airports {feed} --forget-after 3600 --drain",
        "activity",
        "airports_estimate",
        "1, 1, 2, 2",
    ),
    ("sent-file-counts {routes} --drain", "counts", COUNT_COLUMNS, "A 2, B 1"),
    (
        "update-routes {feed} --routes {routes} --drain",
        "routes",
        "source_airport, record_id",
        "A, A, A 1, B, B 3",
    ),
    (
        "new-routes {feed} --routes {routes} --drain",
        "new_routes",
        "source_airport, record_id",
        "A 0, B 2",
    ),
    (
        "current-top {feed} --routes {routes} --top-n 2 --drain",
        "report",
        "source_airport_id, count_routes",
        "1 1, 7 2",
    ),
    (
        "route-history {feed} --buckets 1 --drain",
        "versions",
        "source_airport, second(valid_from)",
        "A 1, B 2",
    ),
    (
        "top-countries {feed} --airports {tables}/airports.parquet --drain",
        "rankings",
        "place, count_routes",
        "1 4",
    ),
]


@pytest.mark.parametrize(
    ("command", "output", "columns", "values"),
    OUTPUT_CASES,
    ids=[case[0] for case in OUTPUT_CASES],
)
def test_job_writes_expected_output(
    spark, inputs, tmp_path, command, output, columns, values
):
    run(command, inputs, tmp_path / "out")
    files = [
        path
        for path in (tmp_path / "out" / output).rglob("part-*")
        if path.parent.name != "_refused"
    ]
    output_df = spark.read.load(
        list(map(str, files)), files[0].suffix[1:].replace("txt", "text"), header=True
    )
    assert (
        ", ".join(
            sorted(
                line
                for (line,) in output_df.selectExpr(
                    f"concat_ws(' ', {columns})"
                ).collect()
            )
        )
        == values
    )


def test_top_n_is_passed_to_batch_job(inputs, tmp_path):
    run("top-airports {routes} --top-n 1", inputs, tmp_path)
    assert csv_lines(tmp_path) == [
        ["source_airport,source_airport_id,count_routes", "A,7,2"]
    ]


@pytest.mark.parametrize(
    "job",
    ["top-airports {}", "top-airports-once {}", "sliding-log-read-clock {} --drain"],
)
def test_accepts_camel_case_headers(spark, tmp_path, job):
    header = "airline,airlineId,sourceAirport,sourceAirportId,destinationAirport,destinationAirportId,codeShare"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        f"{header},stops,equipment\nXA,1,QQQ,7,B,8,,0,738\n"
    )
    run(f"{job.format(tmp_path / 'in')} --camel-case", {}, tmp_path / "out")
    assert any("QQQ" in path.read_text() for path in (tmp_path / "out").rglob("part-*"))


def test_window_options_are_passed_to_sliding_job(inputs, tmp_path):
    run(
        "sliding-log {feed} --top-n 1 --window 120 --slide 120 --delay 0 --drain",
        inputs,
        tmp_path,
    )
    log = "".join(path.read_text() for path in (tmp_path / "log").rglob("*.txt"))
    assert log == "2025-03-09 00:00:00,2025-03-09 00:02:00,1,A,2\n"


def test_repair_counts_is_noop_without_late_records(inputs, tmp_path):
    run("current-counts {feed} --drain", inputs, tmp_path)
    run("repair-counts {feed}", inputs, tmp_path)
    assert len(list((tmp_path / "counts").glob("v*"))) == 1


@pytest.mark.parametrize(
    "options",
    [
        "--colour red",
        "--top 3",
        "--top-n 2.5",
        "--top-n 0",
        "--delay -1",
        "--slide 11",
        "--files-per-batch 0",
    ],
)
def test_invalid_options_exit_with_usage_error(inputs, tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        run(f"sliding-log {{feed}} --drain {options}", inputs, tmp_path / "out")
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


def test_stream_rejects_target_inside_source_directory(inputs):
    with pytest.raises(SystemExit):
        run("all-time-top {feed} --drain", inputs, inputs["feed"] / "out")
    assert not (inputs["feed"] / "out").exists()


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in named_queries().items()
    )
