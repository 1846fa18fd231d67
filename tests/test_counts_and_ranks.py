"""Test the counting and ranking operators against hand-computed results and Python reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from routetally.functions.times import Windows
from routetally.operators.counts import count_by, windowed_count, windowed_count_runs
from routetally.operators.ranks import (
    descending_order,
    rank_all,
    rank_all_with_share,
    top_n,
    top_n_per_group,
    top_n_with_ties,
)
from routetally.operators.records import (
    latest_per_key,
    conform_to_schema,
    format_timestamps,
)
from routetally.operators.spans import merge_spans, preaggregate_spans
from routetally.reports.popularity import top_airports
from routetally.reports.traffic import top_per_window, trailing_top, window_counts
from routetally.schemas import AIRPORT_KEY, AIRPORT_COUNT_SCHEMA
from routetally.session import settings
from tests.support import (
    MIDNIGHT,
    timestamp_at,
    to_multiset,
    make_feed_df,
    make_route,
    make_routes_df,
    tuples,
)

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}


@pytest.fixture(scope="module")
def scored():
    """Return ``(group, key, count)`` rows with many ties. About a third have a null group."""
    rng = random.Random(1)
    return [
        (rng.choice([None, None, "a", "b", "c", "d"]), key, rng.randint(0, 6))
        for key in range(400)
    ]


@pytest.fixture(scope="module")
def scores(spark, scored):
    return spark.createDataFrame(scored, "team string, key int, n long")


@pytest.fixture
def order(spark):
    return descending_order("n", ["key"])


def reference_ranking(rows):
    return sorted(rows, key=lambda row: (-row[2], row[1]))


def reference_top_n_per_group(rows, n):
    ranked_groups = (
        reference_ranking(row for row in rows if row[0] == team)
        for team in {row[0] for row in rows}
    )
    return [
        (*row, rank)
        for group in ranked_groups
        for rank, row in enumerate(group[:n], start=1)
    ]


def test_null_destinations_count_as_rows_but_not_routes(spark):
    routes_df = make_routes_df(
        spark,
        [
            make_route("A", None),
            make_route("A", "X"),
            make_route(None, "Y", source_id="2"),
        ],
    )
    assert tuples(top_airports(routes_df)) == [(1, None, "2", 1), (2, "A", "1", 1)]
    assert to_multiset(count_by(routes_df, AIRPORT_KEY, "rows")) == to_multiset(
        [("A", "1", 2), (None, "2", 1)]
    )


def test_breaks_ties_by_airport_code_then_id(spark):
    keys = [("D", "4"), ("B", "9"), ("B", "10"), ("C", "3"), ("E", "1"), ("E", "1")]
    routes_df = make_routes_df(
        spark, [make_route(code, source_id=airport_id) for code, airport_id in keys]
    )
    assert tuples(top_airports(routes_df, 3)) == [
        (1, "E", "1", 2),
        (2, "B", "10", 1),
        (3, "B", "9", 1),
    ]


@pytest.mark.parametrize("n", [0, -1, 2.0, "3", True, None])
def test_n_must_be_a_positive_integer(scores, order, n):
    with pytest.raises(ValueError):
        top_n(scores, n, order)
    with pytest.raises(ValueError):
        top_n_per_group(scores, n, ["team"], order)


@pytest.mark.parametrize("n", [1, 5, 5000])
def test_top_n_per_group(scores, scored, order, n):
    top_df = top_n_per_group(scores, n, ["team"], order)
    assert dict(top_df.dtypes)["place"] == "int"
    assert to_multiset(top_df) == to_multiset(reference_top_n_per_group(scored, n))


def test_top_n_with_ties_keeps_all_tied_rows_at_same_rank(scores, scored):
    ranked_rows = [
        (*row, 1 + sum(other[0] == row[0] and other[2] > row[2] for other in scored))
        for row in scored
    ]
    assert to_multiset(top_n_with_ties(scores, 12, ["team"], "n")) == to_multiset(
        [row for row in ranked_rows if row[3] <= 12]
    )


def test_rank_all_computes_ranks_and_cumulative_sums_across_partitions(
    spark, scores, scored, order
):
    sorted_rows = reference_ranking(scored)
    running_totals = list(accumulate(row[2] for row in sorted_rows))
    with settings(spark, MULTI_PARTITION_CONF):
        global_ranks = to_multiset(rank_all(scores, order))
        shares = to_multiset(rank_all_with_share(scores, order, "n"))
        group_ranks = to_multiset(rank_all(scores, order, groups=["team"]))
    assert global_ranks == to_multiset(
        [(*row, index + 1) for index, row in enumerate(sorted_rows)]
    )
    assert shares == to_multiset(
        [
            (*row, index + 1, running_totals[index] / running_totals[-1])
            for index, row in enumerate(sorted_rows)
        ]
    )
    assert group_ranks == to_multiset(reference_top_n_per_group(scored, len(scored)))


def test_sliding_window_rankings_match_hand_computed_results(spark):
    event_seconds = [2, 2, 7, 7, 7, 12, 12, 12, 12, 12, None]
    feed_df = make_feed_df(spark, zip(event_seconds, "AAABBAABCCA", strict=True))
    top_df = format_timestamps(top_per_window(window_counts(feed_df), 3)).orderBy(
        "window_start", "place"
    )
    assert [
        (start[11:], end[11:], code, count)
        for start, end, _, code, _, count in tuples(top_df)
    ] == [
        ("23:59:55", "00:00:05", "A", 2),
        ("00:00:00", "00:00:10", "A", 3),
        ("00:00:00", "00:00:10", "B", 2),
        ("00:00:05", "00:00:15", "A", 3),
        ("00:00:05", "00:00:15", "B", 3),
        ("00:00:05", "00:00:15", "C", 2),
        ("00:00:10", "00:00:20", "A", 2),
        ("00:00:10", "00:00:20", "C", 2),
        ("00:00:10", "00:00:20", "B", 1),
    ]


@pytest.mark.parametrize(
    "windows", [Windows(10, 5), Windows(25, 7), Windows(9, 9), Windows(40, 1)], ids=str
)
def test_window_counts_and_runs_match_brute_force(spark, windows):
    rng = random.Random(2)
    epoch_offset = -MIDNIGHT.timestamp()
    events = [(rng.randint(-200, 200) / 2, rng.choice("AAABCDE")) for _ in range(80)]
    feed_df = make_feed_df(
        spark, [(epoch_offset + second, code) for second, code in events]
    )
    expected = Counter(
        (code, window_index)
        for second, code in events
        for window_index in range(-150, 150)
        if 0 <= second - window_index * windows.slide < windows.width
    )

    counts_df = windowed_count(feed_df, ["source_airport"], "event_ts", windows, "n")
    assert {
        (code, start.timestamp() / windows.slide): n
        for code, start, _, n in tuples(counts_df)
    } == expected
    runs = tuples(
        windowed_count_runs(feed_df, ["source_airport"], "event_ts", windows, "n")
    )
    expanded_runs = [
        ((code, window_index), n)
        for code, first, last, n in runs
        for window_index in range(first, last + 1)
    ]
    assert sorted(expanded_runs) == sorted(expected.items())
    expected_top_df = top_per_window(window_counts(feed_df, windows), 2)
    assert to_multiset(
        trailing_top(feed_df, windows, 2).drop("window_share")
    ) == to_multiset(expected_top_df)


def test_session_gap_threshold_is_inclusive(spark):
    feed_df = make_feed_df(
        spark, [(second, "A") for second in (0, 60, 60, 120.000001, 130, None)]
    )
    spans_df = preaggregate_spans(feed_df, ["source_airport"], "event_ts", 60, "n")
    sessions_df = merge_spans(spans_df, ["source_airport"], 60, "n")
    assert to_multiset(sessions_df) == to_multiset(
        [
            ("A", timestamp_at(0), timestamp_at(60), 3),
            ("A", timestamp_at(120.000001), timestamp_at(130), 2),
        ]
    )


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("a", "z", 1), ("a", None, 2), (None, "y", 1)],
        "key string, value string, t int",
    )
    assert to_multiset(latest_per_key(df, ["key"], by=["t"])) == to_multiset(
        [("a", None, 2), (None, "y", 1)]
    )


def test_conform_to_schema_reorders_drops_and_casts_columns(spark):
    columns = {
        "count_routes": lit(2),
        "source_airport_id": lit(7),
        "source_airport": lit("A"),
    }
    df = spark.range(1).withColumns(columns)
    conformed_df = conform_to_schema(df, AIRPORT_COUNT_SCHEMA)
    assert conformed_df.schema.simpleString() == AIRPORT_COUNT_SCHEMA.simpleString()
    assert tuples(conformed_df) == [("A", "7", 2)]
    assert tuples(
        conform_to_schema(df, AIRPORT_COUNT_SCHEMA, names_descending=True)
    ) == [("7", "A", 2)]
    with pytest.raises(ValueError, match="count_routes"):
        conform_to_schema(df.drop("count_routes"), AIRPORT_COUNT_SCHEMA)
