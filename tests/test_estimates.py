"""Estimates stay within their error bounds of the exact values."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from routetally.jobs.exports import store_destination_summaries
from routetally.operators.records import format_timestamps
from routetally.plans import network, streams, traffic
from routetally.plans.shared_sql import (
    AIRPORT,
    LINKS,
    explode_windows,
    format_utc,
    window_counts,
)
from routetally.reports.estimates import (
    estimate_distinct_destinations,
    heavy_hitter_airports,
)
from routetally.reports.network import two_leg_reach
from routetally.sources.tables import read_table
from routetally.streaming.estimates import ApproximateWindowTop
from routetally.streaming.replay import replay
from tests.support import (
    to_multiset,
    make_feed_rows,
    make_route,
    make_routes_df,
    run_sql,
    task_metrics,
    tuples,
    write_tables,
)


@pytest.fixture(params=["odd_tables", "large_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table):
    rows = tuples(table)
    values = {row[:-1]: row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def assert_close(estimates, exact, p95_abs_tol, max_abs_tol):
    """Assert that 95% of estimates are within 5% and all within 20%, or within the absolute tolerance if larger."""
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - value), value) for key, value in exact.items()]
    assert sum(
        error <= max(0.05 * value, p95_abs_tol) for error, value in errors
    ) >= 0.95 * len(errors)
    assert all(error <= max(0.2 * value, max_abs_tol) for error, value in errors)


def counts_by_window(data_dir, window_seconds):
    sql = f"SELECT {format_utc('start')}, {AIRPORT}, count_routes FROM {window_counts('route_feed', window_seconds, window_seconds)}"
    counts = defaultdict(dict)
    for start, code, airport_id, count in tuples(run_sql(data_dir, sql)):
        counts[start][code, airport_id] = count
    return counts


def test_two_leg_reach(spark, data_dir):
    sql = f"""
    WITH links AS ({LINKS})
    SELECT src, count(*) FROM (SELECT * FROM links UNION SELECT a.src, b.dst FROM links a JOIN links b ON b.src = a.dst)
    WHERE src <> dst GROUP BY src
    """
    assert_close(
        index_by_key(network.approx_two_leg_reach(spark, data_dir)),
        index_by_key(run_sql(data_dir, sql)),
        2,
        5,
    )


def test_hub_sketch_is_not_shuffled_per_edge(spark, tmp_path):
    spokes = [f"s{i}" for i in range(3000)]
    routes = [
        make_route(*pair)
        for spoke in spokes
        for pair in [("hub", spoke), (spoke, "hub")]
    ]
    with task_metrics(spark, tmp_path) as tasks:
        reach = index_by_key(two_leg_reach(make_routes_df(spark, routes)))
    assert_close(reach, {(code,): 3000 for code in ["hub", *spokes]}, 2, 5)
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ) < 200 * len(routes)


def test_two_leg_reach_counts_hubs_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("routetally.reports.network._MAX_BROADCAST_HUBS", 2)
    pairs = [(hub, f"{hub}{i}") for hub in "ABC" for i in range(150)] + [
        ("start", hub) for hub in "ABC"
    ]
    reach = index_by_key(
        two_leg_reach(make_routes_df(spark, [make_route(*pair) for pair in pairs]))
    )
    assert reach == {("A",): 150, ("B",): 150, ("C",): 150, ("start",): 453}


def test_destinations_per_airport(spark, data_dir):
    sql = f"SELECT {AIRPORT}, count(DISTINCT destination_airport) FROM route_feed GROUP BY ALL"
    exact = index_by_key(run_sql(data_dir, sql))
    estimates = index_by_key(traffic.approx_destinations_per_airport(spark, data_dir))
    assert_close(estimates, exact, 1, 3)
    assert all(estimates[key] == 0 for key, value in exact.items() if value == 0)


def test_destination_sketches_are_overwritten_per_delivery(spark, tmp_path):
    schema = "delivery_no int, source_airport string, source_airport_id string, destination_airport string"
    for delivery_no, destinations in [
        (1, ["X", ""]),
        (2, ["W"]),
        (2, ["X", "Y", None]),
    ]:
        delivery_df = spark.createDataFrame(
            [(delivery_no, "A", "1", code) for code in destinations], schema
        )
        stored_df = store_destination_summaries(delivery_df, str(tmp_path))
    assert stored_df.count() == 2
    assert tuples(estimate_distinct_destinations(stored_df)) == [("A", "1", 3)]


def test_active_airports(spark, data_dir):
    sql = f"""
    SELECT {format_utc("start")}, {format_utc("start + 10")}, count(*), count(DISTINCT [{AIRPORT}])
    FROM {explode_windows("route_feed", 10, 5)} GROUP BY start
    """
    estimates = index_by_key(streams.stream_approx_active_airports(spark, data_dir))
    assert_close(estimates, index_by_key(run_sql(data_dir, sql)), 1, 3)


def test_heavy_hitter_airports(spark, data_dir):
    exact = index_by_key(
        run_sql(data_dir, f"SELECT {AIRPORT}, count(*) FROM route_feed GROUP BY ALL")
    )
    estimates = index_by_key(traffic.approx_heavy_airports(spark, data_dir))
    total = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    assert all(exact[key] >= 0.004 * total for key in estimates)
    assert all(
        abs(exact[key] - estimate) <= math.ceil(0.001 * total)
        for key, estimate in estimates.items()
    )


def test_heavy_hitter_airports_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = (
        when(row_id % 200 == 0, "just in")
        .when(row_id % 252 == 1, "just out")
        .otherwise(row_id.cast("string"))
    )
    feed_df = spark.range(400_000).select(
        code.alias("source_airport"), lit("1").alias("source_airport_id")
    )
    assert index_by_key(heavy_hitter_airports(feed_df)) == {
        ("just in", "1"): pytest.approx(2000, abs=400)
    }


def test_window_top_n(spark, data_dir):
    assert_window_top_within_bounds(spark, data_dir)


def test_window_top_n_fills_all_ranks_without_enough_heavy_hitters(spark, tmp_path):
    records = [(1, f"A{i}") for i in range(40_000)] + [(2, "hub")] * 20_000
    assert_window_top_within_bounds(
        spark, write_tables(tmp_path, route_feed=make_feed_rows(records))
    )


def test_window_top_n_does_not_overcount_when_every_batch_overflows_sketch(
    spark, tmp_path
):
    deliveries = [
        [(1, f"{batch}-{i}") for i in range(1500)] * 3 + [(1, "steady")] * 2
        for batch in range(4)
    ]
    data_dir = write_tables(
        tmp_path, route_feed=make_feed_rows(*deliveries, [(1, "steady")] * 50)
    )
    top_n_df = replay(
        ApproximateWindowTop(spark, str(tmp_path / "out")),
        read_table(spark, data_dir, "route_feed"),
    )
    assert to_multiset(top_n_df.select("count_estimate")) == {(50,): 1, (3,): 9}
    assert_window_top_within_bounds(spark, data_dir, format_timestamps(top_n_df))


def assert_window_top_within_bounds(spark, data_dir, top_n_df=None):
    ranked_by_window = defaultdict(list)
    top_n_df = top_n_df or streams.stream_approx_window_top(spark, data_dir)
    for start, *row in sorted(tuples(top_n_df), key=lambda row: row[:2]):
        ranked_by_window[start].append(row)
    exact = counts_by_window(data_dir, 600)
    assert ranked_by_window.keys() == exact.keys()
    for start, counts in exact.items():
        error_bound = math.ceil(0.001 * sum(counts.values()))
        estimates = {
            (code, airport_id): estimate
            for _, code, airport_id, estimate in ranked_by_window[start]
        }
        assert [row[0] for row in ranked_by_window[start]] == list(
            range(1, min(10, len(counts)) + 1)
        )
        sort_keys = [
            (-estimate, [(value is not None, value) for value in key])
            for key, estimate in estimates.items()
        ]
        assert len(sort_keys) == len(ranked_by_window[start]) and sort_keys == sorted(
            sort_keys
        )
        assert all(
            abs(estimate - counts[key]) <= error_bound
            for key, estimate in estimates.items()
        )
        max_unranked_count = max(
            (count for key, count in counts.items() if key not in estimates), default=0
        )
        assert (
            max_unranked_count
            <= min(counts[key] for key in estimates) + 2 * error_bound
        )


def test_count_quantiles(spark, data_dir):
    exact = {
        start: sorted(counts.values())
        for start, counts in counts_by_window(data_dir, 7200).items()
    }
    rows = tuples(traffic.approx_window_count_quantiles(spark, data_dir))
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(w, percentile, len(exact[w])) for w in exact for percentile in (50, 90, 99)]
    )
    for start, percentile, airport_count, estimate in rows:
        rank = -(-airport_count * percentile // 100)
        rank_tolerance = math.ceil(0.002 * airport_count)
        assert (
            estimate
            in exact[start][max(0, rank - 1 - rank_tolerance) : rank + rank_tolerance]
        )
