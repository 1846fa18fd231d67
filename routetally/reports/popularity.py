"""Airport rankings by route count, overall and by airline, aircraft, destination and country.

Airports are keyed by code and id, compared exactly; null and the unknown marker are ordinary key
values. A route is a row with a non-null destination. Rows are not deduplicated before counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from routetally.functions.routes import parse_equipment_types, is_code_share, is_known
from routetally.operators.counts import count_by
from routetally.operators.joins import null_safe_join, materialize_and_measure_skew
from routetally.operators.ranks import (
    descending_order,
    rank_all_with_share,
    top_n,
    top_n_per_group,
    top_n_with_ties,
)
from routetally.options import TOP_N
from routetally.schemas import AIRPORT_KEY, UNKNOWN

AIRLINE_KEY = ("airline", "airline_id")


def airport_ranking_order() -> list[Column]:
    """Return the sort order shared by all rankings of airports by route count."""
    return descending_order("count_routes", AIRPORT_KEY)


def airport_counts(routes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute ``count_routes`` per source airport, additionally grouped by the ``within`` columns."""
    return count_by(
        routes, [*within, *AIRPORT_KEY], "count_routes", counted="destination_airport"
    )


def top_airports(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` source airports with the most routes."""
    return top_n(airport_counts(routes), n, airport_ranking_order()).select(
        "place", *AIRPORT_KEY, "count_routes"
    )


def airport_statistics(routes: DataFrame) -> DataFrame:
    """Count rows, routes, distinct destinations and distinct airlines per source airport."""
    return routes.groupBy(*AIRPORT_KEY).agg(
        count("*").alias("count_rows"),
        count("destination_airport").alias("count_routes"),
        count_distinct("destination_airport").alias("count_destinations"),
        count_distinct("airline").alias("count_airlines"),
    )


def full_ranking(routes: DataFrame) -> DataFrame:
    """Rank all source airports, with the cumulative share of routes at each rank."""
    return rank_all_with_share(
        airport_counts(routes), airport_ranking_order(), "count_routes"
    )


def top_by_destinations(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` source airports with the most distinct destinations."""
    counts = routes.groupBy(*AIRPORT_KEY).agg(
        count_distinct("destination_airport").alias("count_destinations")
    )
    ranked = top_n(counts, n, descending_order("count_destinations", AIRPORT_KEY))
    return ranked.select("place", *AIRPORT_KEY, "count_destinations")


def top_by_own_nonstop(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` source airports with the most nonstop routes, excluding codeshares."""
    is_operated_nonstop = (
        col("destination_airport").isNotNull()
        & trim("stops").rlike(r"\A0+\z")
        & ~is_code_share(trim("code_share"))
    )
    counts = routes.groupBy(*AIRPORT_KEY).agg(
        count_if(is_operated_nonstop).alias("count_routes"),
        count("*").alias("count_rows"),
    )
    ranked = top_n(counts.filter(col("count_routes") > 0), n, airport_ranking_order())
    return ranked.select("place", *AIRPORT_KEY, "count_routes", "count_rows")


def top_per_airline(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each airline's top ``n`` source airports, with their share of the airline's routes."""
    counts = airport_counts(routes, within=AIRLINE_KEY)
    totals = counts.groupBy(*AIRLINE_KEY).agg(
        F.sum("count_routes").alias("airline_routes")
    )
    ranked = null_safe_join(
        top_n_per_group(counts, n, AIRLINE_KEY, airport_ranking_order()),
        totals,
        AIRLINE_KEY,
    )
    share = try_divide("count_routes", "airline_routes").alias("route_share")
    return ranked.select(*AIRLINE_KEY, "place", *AIRPORT_KEY, "count_routes", share)


def airline_concentration(routes: DataFrame) -> DataFrame:
    """Measure airline concentration per source airport. Airports without routes are excluded.

    ``top_airline`` is the airline with the most routes, and ``top_share`` is its share. ``concentration``
    is the Herfindahl-Hirschman index (the sum of squared airline shares): 1 for a single airline, and
    ``1 / k`` for ``k`` airlines of equal size.
    """
    route_count = col("count_routes")
    total_routes = F.sum(route_count)
    return (
        airport_counts(
            routes.filter(col("destination_airport").isNotNull()), within=AIRLINE_KEY
        )
        .groupBy(*AIRPORT_KEY)
        .agg(
            total_routes.alias("count_routes"),
            *(
                F.min(struct(-route_count, *AIRLINE_KEY))[name].alias(f"top_{name}")
                for name in AIRLINE_KEY
            ),
            (F.max(route_count) / total_routes).alias("top_share"),
            (F.sum(route_count**2) / total_routes**2).alias("concentration"),
        )
    )


def top_per_equipment(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` source airports with the most routes for each aircraft type."""
    equipment_types = array_except(
        parse_equipment_types(col("equipment")), array(lit(UNKNOWN))
    )
    counts = airport_counts(
        routes.withColumn("equipment_type", explode(equipment_types)),
        within=["equipment_type"],
    )
    ranked = top_n_per_group(counts, n, ["equipment_type"], airport_ranking_order())
    return ranked.select("equipment_type", "place", *AIRPORT_KEY, "count_routes")


def top_destinations(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each source airport's top ``n`` destinations by route count, including ties at the cutoff."""
    routes_with_destination = routes.filter(col("destination_airport").isNotNull())
    counts = count_by(
        routes_with_destination, [*AIRPORT_KEY, "destination_airport"], "count_routes"
    )
    return top_n_with_ties(counts, n, AIRPORT_KEY, "count_routes")


def filter_known_airport_routes(routes: DataFrame) -> DataFrame:
    """Keep routes between two different known airport codes."""
    source = col("source_airport")
    destination = col("destination_airport")
    return routes.filter(
        is_known(source) & is_known(destination) & (source != destination)
    )


def pair_counts(routes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count routes in each direction per airport pair, where ``airport_a`` is the code that sorts first."""
    source = col("source_airport")
    destination = col("destination_airport")
    pair_key = least(source, destination).alias("airport_a"), greatest(
        source, destination
    ).alias("airport_b")
    return (
        filter_known_airport_routes(routes)
        .groupBy(*within, *pair_key)
        .agg(
            count_if(source < destination).alias("count_a_to_b"),
            count_if(source > destination).alias("count_b_to_a"),
            count("*").alias("count_routes"),
        )
    )


def top_pairs(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` airport code pairs with the most routes, counting both directions."""
    pairs = pair_counts(routes)
    return top_n(
        pairs, n, descending_order("count_routes", ["airport_a", "airport_b"])
    ).select("place", *pairs.columns)


def explode_route_endpoints(routes: DataFrame) -> DataFrame:
    """Explode each route into two rows of ``side``, ``airport`` and ``airport_id`` in a single scan."""
    endpoints = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_airport").alias("airport"),
            col(f"{side}_airport_id").alias("airport_id"),
        )
        for side in ("source", "destination")
    ]
    return routes.select(inline(array(*endpoints)))


def in_out_counts(routes: DataFrame) -> DataFrame:
    """Return each airport's outbound and inbound row counts, and their difference."""
    return (
        explode_route_endpoints(routes)
        .groupBy("airport", "airport_id")
        .agg(
            count_if(col("side") == "source").alias("count_out"),
            count_if(col("side") == "destination").alias("count_in"),
        )
        .withColumn("balance", col("count_out") - col("count_in"))
    )


def with_airport_details(
    counts: DataFrame, airports: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Left-join ``detail_columns`` from ``airports`` on ``source_airport_id``; unmatched ids get nulls.

    Joining aggregated counts instead of routes keeps the join small. It can still be skewed, since any
    number of codes may share an id such as the unknown marker.
    """
    join_keys = ["source_airport_id"]
    counts, skew = materialize_and_measure_skew(counts, join_keys, "airport-counts")
    return skew.join(
        counts,
        airports.select(col("airport_id").alias(*join_keys), *detail_columns),
        join_keys,
        "left",
    )


def top_per_country(
    routes: DataFrame, airports: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each country's top ``n`` source airports by route count. Null countries form one group."""
    enriched_counts = with_airport_details(
        airport_counts(routes), airports, ["country", "airport_name"]
    )
    ranked = top_n_per_group(enriched_counts, n, ["country"], airport_ranking_order())
    return ranked.select(
        "country", "place", *AIRPORT_KEY, "airport_name", "count_routes"
    )


def subtotals(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Count outbound routes and source airports by city, by country and overall, as labeled by ``grain``."""
    enriched_counts = with_airport_details(
        airport_counts(routes), airports, ["country", "city"]
    )
    aggregates = [
        coalesce(F.sum("count_routes"), lit(0)).alias("count_routes"),
        count("*").alias("count_airports"),
    ]
    grain = when(grouping("city") == 0, "city").otherwise("country").alias("grain")
    location_totals = enriched_counts.groupingSets(
        [["country", "city"], ["country"]], "country", "city"
    ).agg(grain, *aggregates)
    # A rollup would omit the grand total row for empty input.
    grand_total = enriched_counts.agg(lit("all").alias("grain"), *aggregates)
    return location_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "country", "city", "count_routes", "count_airports"
    )
