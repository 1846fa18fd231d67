"""Rankings and data quality checks for the routes table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routetally.operators.counts import count_by
from routetally.operators.ranks import descending_order, top_n
from routetally.options import TOP_N
from routetally.reports import downloads, popularity, quality
from routetally.sources.tables import read_table


def airport_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, routes, distinct destinations and distinct airlines per source airport."""
    return popularity.airport_statistics(read_table(spark, data_dir, "routes"))


def airport_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all source airports, with the cumulative share of routes at each rank."""
    return popularity.full_ranking(read_table(spark, data_dir, "routes"))


def top_airports_by_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airports with the most distinct destinations."""
    return popularity.top_by_destinations(read_table(spark, data_dir, "routes"))


def top_airports_own_nonstop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airports with the most nonstop routes, excluding code shares."""
    return popularity.top_by_own_nonstop(read_table(spark, data_dir, "routes"))


def top_airports_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top ten airports by route count."""
    return popularity.top_per_airline(read_table(spark, data_dir, "routes"))


def airport_airline_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each airport's routes are in a single airline."""
    return popularity.airline_concentration(read_table(spark, data_dir, "routes"))


def top_airports_per_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft type's top ten airports by route count."""
    return popularity.top_per_equipment(read_table(spark, data_dir, "routes"))


def top_destinations_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top ten destinations by route count, including ties at the cutoff."""
    return popularity.top_destinations(read_table(spark, data_dir, "routes"))


def top_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airport pairs with the most routes between them."""
    return popularity.top_pairs(read_table(spark, data_dir, "routes"))


def airport_in_out_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's outbound and inbound route counts."""
    return popularity.in_out_counts(read_table(spark, data_dir, "routes"))


def top_airports_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten airports by route count, with airport names."""
    return popularity.top_per_country(
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "airports")
    )


def route_count_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outbound route counts by city, by country and overall."""
    return popularity.subtotals(
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "airports")
    )


def top_suppliers_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same ranking to TPC-H data: return the top ten suppliers by line items with a non-null part key."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        col("l_suppkey").alias("s_suppkey"), "l_partkey"
    )
    counts = count_by(line_items, ["s_suppkey"], "count_lines", counted="l_partkey")
    counts_with_names = counts.join(
        read_table(spark, data_dir, "supplier"), "s_suppkey"
    )
    top_suppliers = top_n(
        counts_with_names,
        TOP_N,
        descending_order("count_lines", ["s_name", "s_suppkey"]),
    )
    return top_suppliers.select("place", "s_name", "s_suppkey", "count_lines")


def route_lookup(
    spark: SparkSession,
    data_dir: str,
    source_id: str = "101",
    destination_id: str = "27",
) -> DataFrame:
    """Return all routes from airport ``source_id`` to airport ``destination_id``."""
    return quality.routes_between(
        read_table(spark, data_dir, "routes"), source_id, destination_id
    )


def route_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each route column, counting nulls, unknown markers, padded values and distinct values."""
    return quality.column_profile(read_table(spark, data_dir, "routes"))


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct route row with its occurrence count."""
    return quality.route_copies(read_table(spark, data_dir, "routes"))


def routes_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that have no return route on the same airline."""
    return quality.missing_returns(read_table(spark, data_dir, "routes"))


def airport_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes that map to multiple ids, and ids that map to multiple codes."""
    return quality.key_conflicts(read_table(spark, data_dir, "routes"))


def airport_counts_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes per airport after normalizing airport codes."""
    return quality.counts_by_clean_code(read_table(spark, data_dir, "routes"))


def airport_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes per airport after resolving keys that share a code or an id to one entity."""
    return quality.identity_groups(read_table(spark, data_dir, "routes"))


def unknown_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport ids that routes reference but that are missing from the airports table."""
    return quality.unlisted_ids(
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "airports")
    )


def route_changes_between_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a new download would add to or remove from the routes table."""
    return downloads.route_changes(
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "route_lines"),
    )


def ranking_moves_between_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's route count and rank between the routes table and a new download."""
    return downloads.ranking_changes(
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "route_lines"),
    )
