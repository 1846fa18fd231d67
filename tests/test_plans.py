"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from routetally.operators.ranks import rank_all
from routetally.plans import file_jobs, network, routes, traffic
from routetally.reports.popularity import (
    airport_counts,
    airport_ranking_order,
    top_airports,
)
from routetally.session import settings
from routetally.sources.tables import read_table
from tests.support import physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def columns_read(plan):
    return [
        set(names.split(","))
        for names in re.findall(
            r"FileScan parquet \[(.*?)\]", re.sub(r"#\w+", "", plan)
        )
    ]


def test_top_airports_reads_three_columns_and_shuffles_partial_counts_once(
    spark, small_tables
):
    plan = physical_plan(top_airports(read_table(spark, small_tables, "routes")))
    assert columns_read(plan) == [
        {"source_airport", "source_airport_id", "destination_airport"}
    ]
    assert count_shuffles(plan) == 1
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Exchange ")
        < plan.index("partial_count")
    )


def test_lookup_pushes_down_both_id_filters(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(routes.route_lookup(spark, small_tables))
    assert (
        "EqualTo(source_airport_id,101)" in plan
        and "EqualTo(destination_airport_id,27)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        routes.top_airports_per_airline,
        routes.top_airports_per_equipment,
        routes.top_airports_per_country,
        traffic.sliding_window_top_airports,
        traffic.trailing_hour_top_airports,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_tables, query):
    plan = physical_plan(query(spark, small_tables))
    phases = re.findall(r"WindowGroupLimit .*, (Partial|Final)", plan)
    assert phases.count("Partial") == phases.count("Final") > 0


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (routes.route_lookup, 0),
        (file_jobs.route_file_audit, 0),
        (routes.distinct_routes, 1),
        (routes.airport_in_out_counts, 1),
        (routes.top_airport_pairs, 1),
        (routes.routes_without_return, 1),
        (traffic.sliding_window_counts, 1),
        (traffic.approx_heavy_airports, 2),
        (traffic.feed_resends_per_delivery, 2),
        (routes.route_column_profile, 2),
        (routes.airport_airline_concentration, 2),
        (traffic.airport_peak_window, 2),
        (traffic.airport_surges, 2),
        (network.top_transfer_airports, 2),
    ],
)
def test_query_uses_single_scan_and_no_join(spark, small_tables, query, most_shuffles):
    plan = physical_plan(query(spark, small_tables))
    assert len(columns_read(plan)) == 1
    assert count_shuffles(plan) <= most_shuffles
    assert "Join" not in plan and "Python" not in plan


def test_ranking_sorted_ranges_needs_no_extra_shuffle(spark, small_tables):
    ranked_df = rank_all(
        airport_counts(read_table(spark, small_tables, "routes")),
        airport_ranking_order(),
    )
    assert count_shuffles(physical_plan(ranked_df)) == 0


def test_sketches_are_merged_by_group_before_final_merge(spark, small_tables):
    plan = physical_plan(traffic.approx_heavy_airports(spark, small_tables))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan)[1:] == ["group"]


def test_trailing_hour_top_airports_scans_feed_once(spark, small_tables):
    result_df = traffic.trailing_hour_top_airports(spark, small_tables)
    result_df.collect()
    assert len(columns_read(physical_plan(result_df).partition("Initial Plan")[0])) == 1
