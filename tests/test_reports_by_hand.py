"""Check reports against hand-computed results on small route lists and feeds, covering ties, nulls and boundaries."""

from functools import partial

import pytest

from routetally.functions.times import Windows
from routetally.plans import file_jobs, routes, streams
from routetally.reports import (
    downloads,
    feed_health,
    network,
    popularity,
    quality,
    traffic,
)
from routetally.schemas import UNKNOWN
from tests.support import (
    HEADER,
    arrow_table,
    timestamp_at,
    to_multiset,
    make_feed_df,
    make_routes_df,
    write_tables,
)

A = ("A", "1")
B = ("B", "2")
LOWER_A = (" a", "1")
NOWHERE = (None, None)
X, Y = ("X", "1"), ("Y", "2")
ROUTES = [
    (*X, *A, *B, None, "0", "738"),
    (*X, *A, *B, None, "0", "738"),
    (*X, *LOWER_A, *NOWHERE, None, "0", "320"),
    (*Y, *A, "C", "3", "Y", "0", "738,320 738"),
    (*X, *B, *A, None, " 00", "320"),
    (*X, *B, "C", "3", None, "1", None),
    (*Y, *B, UNKNOWN, None, None, "0", UNKNOWN),
    (*X, *NOWHERE, *A, None, None, "320"),
]
AIRPORTS = [("1", "A", "Alpha", "Ax", "Ur"), ("2", "B", "Beta", None, "Ur")]

ROUTE_REPORT_CASES = {
    popularity.airport_statistics: [
        (*A, 3, 3, 2, 2),
        (*B, 3, 3, 3, 2),
        (*LOWER_A, 1, 0, 0, 1),
        (*NOWHERE, 1, 1, 1, 1),
    ],
    popularity.full_ranking: [
        (*A, 3, 1, 3 / 7),
        (*B, 3, 2, 6 / 7),
        (*NOWHERE, 1, 3, 1.0),
        (*LOWER_A, 0, 4, 1.0),
    ],
    partial(popularity.top_by_destinations, n=3): [
        (1, *B, 3),
        (2, *A, 2),
        (3, *NOWHERE, 1),
    ],
    popularity.top_by_own_nonstop: [(1, *A, 2, 3), (2, *B, 2, 3)],
    partial(popularity.top_per_airline, n=1): [
        (*X, 1, *A, 2, 0.4),
        (*Y, 1, *A, 1, 0.5),
    ],
    popularity.airline_concentration: [
        *((*airport, 3, *X, 2 / 3, 5 / 9) for airport in (A, B)),
        (*NOWHERE, 1, *X, 1.0, 1.0),
    ],
    partial(popularity.top_per_equipment, n=1): [
        ("320", 1, *NOWHERE, 1),
        ("738", 1, *A, 3),
    ],
    partial(popularity.top_destinations, n=1): [
        (*A, "B", 2, 1),
        *((*B, code, 1, 1) for code in ("A", "C", UNKNOWN)),
        (*NOWHERE, "A", 1, 1),
    ],
    partial(popularity.top_pairs, n=2): [
        (1, "A", "B", 2, 1, 3),
        (2, "A", "C", 1, 0, 1),
    ],
    popularity.in_out_counts: [
        (*A, 3, 2, 1),
        (*B, 3, 2, 1),
        ("C", "3", 0, 2, -2),
        (UNKNOWN, None, 0, 1, -1),
        (*LOWER_A, 1, 0, 1),
        (*NOWHERE, 1, 1, 0),
    ],
    quality.route_copies: [(*ROUTES[0], 2), *((*row, 1) for row in ROUTES[2:])],
    quality.missing_returns: [(*X, "B", "C", 1), (*Y, "A", "C", 1)],
    quality.key_conflicts: [(*A, 5, 1, 2), (*LOWER_A, 1, 1, 2)],
    quality.counts_by_clean_code: [(*A, 3, 2), (*B, 3, 1)],
    quality.identity_groups: [
        (*A, " a", 2, 3),
        (*LOWER_A, " a", 2, 3),
        (*B, "B", 1, 3),
    ],
    network.top_transfers: [(1, "A", 1), (2, "B", 1)],
    network.legs_from_hub: [("A", 0, None), ("B", 1, "A"), ("C", 1, "A")],
    network.components: [(code, "A", 3) for code in "ABC"],
}

AIRPORT_LOOKUP_CASES = {
    partial(popularity.top_per_country, n=1): [
        ("Ur", 1, *A, "Alpha", 3),
        (None, 1, *NOWHERE, None, 1),
    ],
    popularity.subtotals: [
        ("city", "Ur", "Ax", 3, 2),
        ("city", "Ur", None, 3, 1),
        ("city", None, None, 1, 1),
        ("country", "Ur", None, 6, 3),
        ("country", None, None, 1, 1),
        ("all", None, None, 7, 4),
    ],
    quality.unlisted_ids: [
        ("source", None, 1),
        ("destination", "3", 2),
        ("destination", None, 2),
    ],
}

TEN_SECOND_WINDOWS = Windows.tumbling(10)
TRAFFIC_DELIVERIES = [
    [(0, "A"), (9.999999, "A"), (1, "B"), (1, "B"), (2, None)],
    [(10, None), (10, None), (10, None), (19, "B"), (30, None), (None, "A")],
]
LATE_DELIVERIES = [
    [(100, "A")],
    [(94, "A"), (89.9, "A"), (84, "A"), (79.9, "A"), (None, "A")],
]

FEED_REPORT_CASES = [
    (
        partial(traffic.rank_moves, windows=TEN_SECOND_WINDOWS, n=2),
        TRAFFIC_DELIVERIES,
        [
            (timestamp_at(0), 1, "A", "1", 2, None, 0),
            (timestamp_at(0), 2, "B", "1", 2, None, 0),
            (timestamp_at(10), 1, None, "1", 3, 3, 1),
            (timestamp_at(10), 2, "B", "1", 1, 2, 2),
            (timestamp_at(30), 1, None, "1", 1, None, 0),
        ],
    ),
    (
        partial(traffic.top_streaks, windows=TEN_SECOND_WINDOWS, n=2),
        TRAFFIC_DELIVERIES,
        [
            ("A", "1", timestamp_at(0), timestamp_at(10), 1),
            ("B", "1", timestamp_at(0), timestamp_at(20), 2),
            (None, "1", timestamp_at(10), timestamp_at(20), 1),
            (None, "1", timestamp_at(30), timestamp_at(40), 1),
        ],
    ),
    (
        partial(traffic.peak_windows, windows=Windows(20, 10)),
        TRAFFIC_DELIVERIES,
        [
            ("A", "1", timestamp_at(-10), timestamp_at(10), 2, 2),
            ("B", "1", timestamp_at(0), timestamp_at(20), 3, 3),
            (None, "1", timestamp_at(0), timestamp_at(20), 4, 5),
        ],
    ),
    (
        partial(traffic.trailing_top, windows=Windows(20, 10), n=1),
        TRAFFIC_DELIVERIES,
        [
            (timestamp_at(-10), timestamp_at(10), 1, "A", "1", 2, 2 / 5),
            (timestamp_at(0), timestamp_at(20), 1, None, "1", 4, 4 / 9),
            (timestamp_at(10), timestamp_at(30), 1, None, "1", 3, 3 / 4),
            (timestamp_at(20), timestamp_at(40), 1, None, "1", 1, 1.0),
            (timestamp_at(30), timestamp_at(50), 1, None, "1", 1, 1.0),
        ],
    ),
    (
        partial(traffic.top_series, n=1),
        [[(0, None), (60, None), (1, "A"), (3599, "A"), (None, "A")]],
        [
            (None, "1", timestamp_at(60 * minute), int(minute < 2), min(minute + 1, 2))
            for minute in range(60)
        ],
    ),
    (
        partial(traffic.surges, prior_minutes=2, factor=2, min_count=2),
        [[(second, None) for second in (0, 59, 120, 120, 180, 240, 241, None)]],
        [(None, "1", timestamp_at(0), 2, 0), (None, "1", timestamp_at(120), 2, 2)],
    ),
    (
        partial(feed_health.delay_losses, delays=(1, 15)),
        LATE_DELIVERIES,
        [(1, 1, 1, 3), (15, 3, 1, 1)],
    ),
    (
        partial(feed_health.delays_needed, shares=(0.4, 0.5, 1.0)),
        LATE_DELIVERIES,
        [(0.4, 6, 0.4), (0.5, 11, 0.6), (1.0, 21, 1.0)],
    ),
    (
        feed_health.resends,
        [[(1, "A"), (1, "A"), (None, None)], [(None, None), (1, "A")], [(2, "A")]],
        [(1, 3, 2, 1), (2, 2, 0, 2), (3, 1, 1, 0)],
    ),
    (
        feed_health.silences,
        [[(0, "A"), (10, "A"), (10, "B"), (20.000001, None), (None, "A")]],
        [(timestamp_at(10), timestamp_at(20.000001), 10_000_001)],
    ),
]


def name_of(report):
    return getattr(report, "func", report).__name__


@pytest.mark.parametrize("report", ROUTE_REPORT_CASES, ids=name_of)
def test_route_report(spark, report):
    assert to_multiset(report(make_routes_df(spark, ROUTES))) == to_multiset(
        ROUTE_REPORT_CASES[report]
    )


@pytest.mark.parametrize("report", AIRPORT_LOOKUP_CASES, ids=name_of)
def test_report_with_airport_lookup(spark, report):
    airports_df = spark.createDataFrame(arrow_table("airports", AIRPORTS))
    assert to_multiset(
        report(make_routes_df(spark, ROUTES), airports_df)
    ) == to_multiset(AIRPORT_LOOKUP_CASES[report])


@pytest.mark.parametrize(
    ("report", "deliveries", "expected"),
    FEED_REPORT_CASES,
    ids=[name_of(case[0]) for case in FEED_REPORT_CASES],
)
def test_feed_report(spark, report, deliveries, expected):
    assert to_multiset(report(make_feed_df(spark, *deliveries))) == to_multiset(
        expected
    )


def test_column_profile(spark):
    expected = [
        ("source_airport", 8, 1, 0, 1, 3, 2),
        ("destination_airport", 8, 1, 1, 0, 4, 2),
    ]
    assert to_multiset(expected) <= to_multiset(
        quality.column_profile(make_routes_df(spark, ROUTES))
    )


def test_download_route_and_ranking_changes(spark):
    lines = ["X,1,A,1,B,2,,0,738", "X,1,a ,1,,,,0,320", " ", "X,1,B,2,A"]
    input_dfs = make_routes_df(spark, ROUTES[:3]), spark.createDataFrame(
        arrow_table("route_lines", enumerate(lines))
    )
    assert to_multiset(downloads.route_changes(*input_dfs)) == to_multiset(
        [(*ROUTES[0], 2, 1), (*X, *B, "A", *[None] * 4, 0, 1)]
    )
    expected_rank_changes = [
        (*A, 2, 1, 1, 1),
        ("a", "1", 0, 0, 2, 3),
        (*B, None, 1, None, 2),
    ]
    assert to_multiset(downloads.ranking_changes(*input_dfs)) == to_multiset(
        expected_rank_changes
    )


def test_file_audit(spark, tmp_path):
    contents = [
        f' \r\n{HEADER}\r\n1,2,3,4,5,6,7,8,"9,9"\r\nshort',
        f"remark,{HEADER}",
        f"{HEADER},stops\n1",
        "",
    ]
    files = [
        *((file_id, "a.csv", content) for file_id, content in enumerate(contents)),
        (4, "a.CSV", contents[0]),
    ]
    expected = [
        (0, "standard", 2, 1),
        (1, "mappable", 0, 0),
        (2, "refused", 1, 1),
        (3, "empty", 0, 0),
    ]
    audit_df = file_jobs.route_file_audit(
        spark, write_tables(tmp_path, route_files=files)
    )
    assert to_multiset(audit_df) == to_multiset([*expected, (4, "ignored", 0, 0)])


def test_top_suppliers(spark, tmp_path):
    line_items = [(1, 1, 7), (1, 1, 8), (1, None, 8), (1, 1, 9), (2, 1, 9)]
    suppliers = [(7, "b"), (8, None), (9, "c")]
    top_df = routes.top_suppliers_by_lines(
        spark, write_tables(tmp_path, lineitem=line_items, supplier=suppliers)
    )
    assert to_multiset(top_df) == to_multiset(
        [(1, "c", 9, 2), (2, None, 8, 1), (3, "b", 7, 1)]
    )


def test_top_event_types(spark, tmp_path):
    timed_events = [(0, "b"), (0, "c"), (0, "a"), (1799, None), (1800, "c")]
    events = [
        (1, None, "a"),
        *(
            (1, timestamp_at(second).replace(tzinfo=None), event_type)
            for second, event_type in timed_events
        ),
    ]
    top_df = streams.stream_top_event_types(
        spark, write_tables(tmp_path, events=events)
    )
    top_by_window_end = {
        "00:30": [(None, 1), ("a", 1), ("b", 1)],
        "01:00": [("c", 2), (None, 1), ("a", 1)],
        "01:30": [("c", 1)],
    }
    expected = [
        (f"2025-03-09 {end}:00", rank, *row)
        for end, rows in top_by_window_end.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert to_multiset(top_df.drop("window_start")) == to_multiset(expected)
