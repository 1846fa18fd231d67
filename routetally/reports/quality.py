"""Data quality reports for routes: missing values, duplicates, and keys that split an airport's count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from routetally.functions.routes import is_known, null_if_unknown
from routetally.functions.text import ascii_upper
from routetally.operators.components import connected_components
from routetally.operators.counts import count_by
from routetally.operators.joins import materialize_and_measure_skew, with_group_totals
from routetally.operators.records import conform_to_schema
from routetally.reports.popularity import (
    AIRLINE_KEY,
    airport_counts,
    explode_route_endpoints,
    pair_counts,
)
from routetally.schemas import AIRPORT_KEY, ROUTE_SCHEMA, ROUTE_COLUMNS, UNKNOWN


def routes_between(routes: DataFrame, source_id: str, destination_id: str) -> DataFrame:
    """Return all routes from one airport id to another, including duplicates."""
    matches_ids = (col("source_airport_id") == source_id) & (
        col("destination_airport_id") == destination_id
    )
    return conform_to_schema(routes, ROUTE_SCHEMA).filter(matches_ids)


def column_profile(routes: DataFrame) -> DataFrame:
    """Profile each route column, counting null, unknown, space-padded and distinct values."""
    value, frequency = col("value"), col("copies")
    unpivoted = routes.unpivot([], list(ROUTE_COLUMNS), "column_name", "value")
    # Add a zero-count row per column so that empty input still produces a profile.
    column_names = explode(lit(list(ROUTE_COLUMNS))).alias("column_name")
    zero_counts = routes.sparkSession.range(1).select(
        column_names, lit(0).alias("copies")
    )
    value_counts = count_by(unpivoted, ["column_name", "value"], "copies").unionByName(
        zero_counts, allowMissingColumns=True
    )

    def count_rows_where(condition):
        return F.sum(when(condition, frequency).otherwise(0))

    return value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == UNKNOWN).alias("marker_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def route_copies(routes: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return count_by(routes, ROUTE_COLUMNS, "copies")


def missing_returns(routes: DataFrame) -> DataFrame:
    """Find airport pairs that an airline lists in only one direction, which often indicates a missing row.

    Both directions of a pair are aggregated in one group to avoid a self-join.
    """
    has_a_to_b = col("count_a_to_b") > 0
    has_b_to_a = col("count_b_to_a") > 0
    airport_a = col("airport_a")
    airport_b = col("airport_b")
    one_way_pairs = pair_counts(routes, within=AIRLINE_KEY).filter(
        has_a_to_b != has_b_to_a
    )
    return one_way_pairs.select(
        *AIRLINE_KEY,
        when(has_a_to_b, airport_a).otherwise(airport_b).alias("source_airport"),
        when(has_a_to_b, airport_b).otherwise(airport_a).alias("destination_airport"),
        "count_routes",
    )


def key_conflicts(routes: DataFrame) -> DataFrame:
    """Find (code, id) pairs at either endpoint where the code has multiple ids or the id has multiple codes."""
    known_endpoints = explode_route_endpoints(routes).filter(
        is_known(col("airport")) & is_known(col("airport_id"))
    )
    pairs = count_by(known_endpoints, ["airport", "airport_id"], "mentions")
    pairs = with_group_totals(pairs, ["airport"], count("*").alias("ids_of_code"))
    pairs = with_group_totals(pairs, ["airport_id"], count("*").alias("codes_of_id"))
    return pairs.filter((col("ids_of_code") > 1) | (col("codes_of_id") > 1))


def counts_by_clean_code(routes: DataFrame) -> DataFrame:
    """Count routes per source code after normalizing spaces and case, with each code's most frequent id.

    ``merged_keys`` is the number of raw (code, id) pairs merged into the count.
    """
    raw_counts = routes.groupBy(*AIRPORT_KEY).agg(
        count("*").alias("count_rows"),
        count("destination_airport").alias("count_routes"),
    )
    code, airport_id = (null_if_unknown(ascii_upper(col(name))) for name in AIRPORT_KEY)
    normalized_counts = raw_counts.groupBy(
        code.alias("airport"), airport_id.alias("airport_id")
    ).agg(
        F.sum("count_rows").alias("count_rows"),
        F.sum("count_routes").alias("count_routes"),
        count("*").alias("merged_keys"),
    )
    most_frequent_first = when(
        col("airport_id").isNotNull(), struct(-col("count_rows"), "airport_id")
    )
    return (
        normalized_counts.groupBy("airport")
        .agg(
            min_by("airport_id", most_frequent_first).alias("airport_id"),
            F.sum("count_routes").alias("count_routes"),
            F.sum("merged_keys").alias("merged_keys"),
        )
        .filter(col("airport").isNotNull())
    )


def unlisted_ids(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return row counts for source and destination ids missing from ``airports``, including null ids."""
    counts = count_by(
        explode_route_endpoints(routes), ["side", "airport_id"], "count_rows"
    )
    return counts.join(airports, "airport_id", "left_anti").select(*counts.columns)


def identity_groups(routes: DataFrame) -> DataFrame:
    """Group source keys that are transitively linked by a shared code or id, and count routes per group.

    Each group is labeled by its smallest code. Modeling codes and ids as graph nodes and keys as
    edges avoids generating every pair of ids for a code that has many.
    """
    code, airport_id = (col(name) for name in AIRPORT_KEY)
    node_columns = {
        "src": concat(lit("code "), code),
        "dst": concat(lit("id "), airport_id),
    }
    counts = airport_counts(
        routes.filter(is_known(code) & is_known(airport_id))
    ).withColumns(node_columns)
    airport_keys, skew = materialize_and_measure_skew(counts, ["src"], "airport-keys")
    components = connected_components(
        airport_keys.select("src", "dst")
    ).withColumnRenamed("node", "src")
    groups = with_group_totals(
        skew.join(airport_keys, components, ["src"]).drop("src", "dst"),
        ["component"],
        F.min(code).alias("group_airport"),
        count("*").alias("group_keys"),
        F.sum("count_routes").alias("group_routes"),
    )
    return groups.select(*AIRPORT_KEY, "group_airport", "group_keys", "group_routes")


def column_control_totals(df: DataFrame) -> DataFrame:
    """Return each string column's position, name, row count, non-null count and total value length."""
    column_totals = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("header_name"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
            coalesce(F.sum(length(name)), lit(0)).alias("total_length"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_totals).alias("accounts")).select(inline("accounts"))
