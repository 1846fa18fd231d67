"""Test that the models outperform naive baselines on held-out data without data leakage."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from routetally.models.code_share import score_new_routes, score_routes
from routetally.models.forecast import backtest
from routetally.models.rhythm import cluster_hourly_profiles
from routetally.models.suggestions import suggest_routes
from routetally.plans import models
from routetally.plans.shared_sql import AIRPORT, window_counts
from routetally.schemas import ROUTE_KEY, UNKNOWN
from routetally.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_feed_df,
    make_route,
    make_routes_df,
    run_sql,
    task_metrics,
    tuples,
)


@pytest.fixture(params=["small_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def five_minute_counts(data_dir):
    counts = defaultdict(Counter)
    sql = f"SELECT {AIRPORT}, start // 300, count_routes FROM {window_counts('route_feed', 300, 300)}"
    for code, airport_id, window, count in tuples(run_sql(data_dir, sql)):
        counts[code, airport_id][window] = count
    return counts


def test_forecast_outperforms_per_airport_mean_baseline(spark, data_dir):
    counts = five_minute_counts(data_dir)
    first_window = min(map(min, counts.values()))
    last_window = max(map(max, counts.values()))
    test_windows = range(last_window - 5, last_window + 1)
    train_totals = {
        key: sum(n for window, n in series.items() if window < test_windows[0])
        for key, series in counts.items()
    }

    rows = tuples(backtest(read_table(spark, data_dir, "route_feed")))

    expected = [
        (*key, window, counts[key][window])
        for key in counts
        if train_totals[key]
        for window in test_windows
    ]
    assert to_multiset(
        [(*row[:2], int(row[2].timestamp()) // 300, row[3]) for row in rows]
    ) == to_multiset(expected)
    assert all(0 <= row[4] < math.inf for row in rows)
    baseline_squared_error = sum(
        (row[3] - train_totals[row[:2]] / (test_windows[0] - first_window)) ** 2
        for row in rows
    )
    assert sum((row[3] - row[4]) ** 2 for row in rows) <= 0.8 * baseline_squared_error


def test_forecast_ignores_test_period_and_outlier_spike(spark):
    train_records = [(1800 * cycle, None) for cycle in range(4) for _ in range(100)] + [
        (1800, None)
    ] * 1000
    low_traffic_rows = tuples(
        backtest(make_feed_df(spark, train_records, [(8999, "new")])).orderBy(
            "window_start"
        )
    )
    high_traffic_rows = tuples(
        backtest(
            make_feed_df(spark, train_records, [(8999, None), (7200, None)] * 50)
        ).orderBy("window_start")
    )
    assert (
        [row[4] for row in low_traffic_rows]
        == [row[4] for row in high_traffic_rows]
        == pytest.approx([100, 0, 0, 0, 0, 0], abs=10)
    )


def test_forecast_with_less_than_a_cycle_of_history(spark):
    rows = tuples(
        backtest(make_feed_df(spark, [(0, "A"), (1, "A"), (1800, "A"), (None, "B")]))
    )
    assert [row[4] for row in rows] == pytest.approx([2] * 6)


def test_code_share_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    key = ", ".join(ROUTE_KEY)
    sql = f"""
    SELECT {key}, bool_or(coalesce(code_share IN ('Y', 'y'), false)) FROM route_feed ANTI JOIN routes USING ({key})
    WHERE (airline || source_airport || destination_airport) IS NOT NULL GROUP BY ALL
    """
    rows = tuples(models.predict_code_share(spark, data_dir))
    assert to_multiset([row[:4] for row in rows]) == to_multiset(run_sql(data_dir, sql))
    positive_scores, negative_scores = (
        np.array([row[4] for row in rows if row[3] == label]) for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75
    assert np.mean([row[4] for row in rows]) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.1
    )


def test_code_share_scores_have_no_label_leakage(spark, odd_tables):
    routes_df, feed_df = (
        read_table(spark, odd_tables, name) for name in ("routes", "route_feed")
    )
    scores_df = score_new_routes(routes_df, feed_df).drop("is_code_share")
    assert to_multiset(scores_df) == to_multiset(
        score_new_routes(routes_df, feed_df.withColumn("code_share", lit("Y"))).drop(
            "is_code_share"
        )
    )
    assert all(0 < row[-1] < 1 for row in tuples(scores_df))


@pytest.mark.parametrize(
    ("code_shares", "probability"),
    [([], 1 / 2), (["Y", "y"], 3 / 4), ([None, "N"], 1 / 4)],
)
def test_unseen_codes_fall_back_to_base_rate(spark, code_shares, probability):
    train_df = make_routes_df(
        spark, [make_route("A", code_share=value) for value in code_shares]
    )
    unseen_df = make_routes_df(spark, [make_route("B", "C", airline="new")]).select(
        *ROUTE_KEY
    )
    assert tuples(score_routes(train_df, unseen_df)) == [
        ("new", "B", "C", pytest.approx(probability))
    ]


def test_hourly_profile_clusters_meet_explained_variance_threshold(spark, data_dir):
    def sum_squared_deviations(profiles):
        return ((np.array(profiles) - np.mean(profiles, axis=0)) ** 2).sum()

    counts = five_minute_counts(data_dir)
    clusters = defaultdict(list)
    rows = tuples(models.airport_rhythm_clusters(spark, data_dir))
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(*key, series.total()) for key, series in counts.items()]
    )
    for *key, total, cluster in rows:
        assert cluster in ((None,) if total < 30 else range(4))
        if cluster is not None:
            series = counts[tuple(key)]
            clusters[cluster].append(
                np.bincount(np.array(list(series)) % 12, list(series.values()), 12)
                / total
            )
    assert sum(
        map(sum_squared_deviations, clusters.values())
    ) <= 0.55 * sum_squared_deviations(sum(clusters.values(), []))


def test_identical_hourly_profiles_share_a_cluster(spark):
    records = (
        [(0, "A")] * 30
        + [(3600, None)] * 90
        + [(900, "B")] * 30
        + [(0, "C")] * 29
        + [(None, "C"), (None, "D")]
    )
    cluster_by_airport = {
        row[0]: row[3]
        for row in tuples(cluster_hourly_profiles(make_feed_df(spark, records)))
    }
    assert cluster_by_airport.keys() == {"A", None, "B", "C"}
    assert (
        cluster_by_airport["A"] == cluster_by_airport[None] != cluster_by_airport["B"]
        and cluster_by_airport["C"] is None
    )


def count_route_links(routes):
    pairs = ((row[2], row[4]) for row in routes)
    return Counter(
        pair for pair in pairs if pair[0] != pair[1] and not {None, UNKNOWN} & set(pair)
    )


def reference_suggestions(routes, n):
    adjacency = defaultdict(Counter)
    in_degree = Counter(dst for _, dst in count_route_links(routes))
    for (src, dst), count in count_route_links(routes).items():
        adjacency[src][dst] = count
    for src, neighbors in list(adjacency.items()):
        connections = sorted(
            (
                -neighbors[via]
                * (count / adjacency[via].total() * math.sqrt(in_degree[dst])),
                dst,
                via,
            )
            for via in neighbors
            for dst, count in adjacency[via].items()
            if dst != src and dst not in neighbors
        )
        best_by_dst = {}
        for neg_score, dst, via in connections:
            best_by_dst.setdefault(dst, (via, -neg_score))
        for dst in sorted(
            in_degree.keys() - {src, *neighbors}, key=lambda dst: (-in_degree[dst], dst)
        ):
            best_by_dst.setdefault(dst, (None, 0.0))
        yield from (
            (src, rank, dst, *best_by_dst[dst])
            for rank, dst in enumerate(list(best_by_dst)[:n], start=1)
        )


def test_suggestions_match_brute_force_reference(spark):
    rng = random.Random(4)
    codes = [None, "", UNKNOWN, *(f"c{i}" for i in range(90))]
    # "twin" already serves most of the hub's destinations, so its candidates rank low in the hub's list.
    pairs = [("hub", code) for code in codes + codes[:80]] + [
        ("twin", code) for code in ["hub", *codes[:85]]
    ]
    pairs += [(code, "hub") for code in codes[::3]] + [
        (rng.choice(codes), rng.choice(codes)) for _ in range(200)
    ]
    routes = [make_route(*pair) for pair in [*pairs, ("island", "rock")]]
    assert to_multiset(suggest_routes(make_routes_df(spark, routes), 5)) == to_multiset(
        list(reference_suggestions(routes, 5))
    )


def test_low_scoring_connections_are_pruned_before_shuffle(spark, tmp_path):
    pairs = [(f"s{source}", f"v{via}") for source in range(60) for via in range(60)]
    pairs += [(f"v{via}", f"d{via}-{i}") for via in range(60) for i in [0, *range(70)]]
    routes = [make_route(*pair) for pair in pairs]
    connection_count = 60 * 60 * 70
    with task_metrics(spark, tmp_path) as tasks:
        suggestions = to_multiset(suggest_routes(make_routes_df(spark, routes)))
    assert suggestions == to_multiset(list(reference_suggestions(routes, 10)))
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < connection_count / 2
    )


def test_suggestions_outperform_popularity_baseline_on_held_out_links(
    spark, medium_tables
):
    def is_held_out(row):
        return (
            zlib.crc32("|".join(sorted([row[2] or "", row[4] or ""])).encode()) % 10
            == 0
        )

    routes = tuples(read_table(spark, medium_tables, "routes"))
    train_routes = [row for row in routes if not is_held_out(row)]
    train_links = count_route_links(train_routes)
    held_out_links = set(count_route_links(filter(is_held_out, routes)))
    popular_destinations = [
        dst for dst, _ in Counter(dst for _, dst in train_links).most_common()
    ]
    baseline_links = {
        (src, dst)
        for src in {src for src, _ in held_out_links}
        for dst in [
            dst
            for dst in popular_destinations
            if dst != src and (src, dst) not in train_links
        ][:10]
    }
    suggested_links = {
        (row[0], row[2])
        for row in tuples(suggest_routes(make_routes_df(spark, train_routes)))
    }
    assert not suggested_links & train_links.keys()
    assert len(suggested_links & held_out_links) >= 1.25 * len(
        baseline_links & held_out_links
    )
