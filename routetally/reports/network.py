"""Graph reports on the route network, with airport codes as nodes and links as edges.

A link is a directed edge between two different known codes, deduplicated across routes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_union_agg,
    inline,
    length,
    lit,
    row_number,
    struct,
)

from routetally.functions.sketches import estimate_distinct_count, distinct_count_sketch
from routetally.operators.components import connected_components
from routetally.operators.counts import count_by
from routetally.operators.joins import materialize_and_measure_skew, with_group_totals
from routetally.operators.pagerank import pagerank
from routetally.operators.paths import shortest_paths
from routetally.operators.ranks import descending_order, top_n
from routetally.options import TOP_N
from routetally.reports.popularity import filter_known_airport_routes, pair_counts
from routetally.storage import materialize

# An airport is a hub if its HLL sketch exceeds this size, which takes about 100 destinations.
_HUB_SKETCH_BYTES = 1_000

# Maximum number of sketches to broadcast: 66 MB if all are at full size.
_MAX_BROADCAST_HUBS = 8_000


def links(routes: DataFrame) -> DataFrame:
    """Return the network's distinct directed edges as ``src`` and ``dst``."""
    endpoints = filter_known_airport_routes(routes).select(
        "source_airport", "destination_airport"
    )
    return endpoints.toDF("src", "dst").distinct()


def legs_from_hub(routes: DataFrame) -> DataFrame:
    """Compute shortest paths from the airport with the highest out-degree.

    Returns each airport's number of legs and previous stop. Both are null if it is unreachable.
    """
    edges = materialize(links(routes), "links")
    hub = top_n(
        count_by(edges, ["src"], "links"), 1, descending_order("links", ["src"])
    )
    paths = shortest_paths(edges, hub.select(col("src").alias("node")))
    airports = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    return airports.join(paths, "node", "left").select(
        col("node").alias("airport"),
        col("hops").alias("legs"),
        col("previous").alias("previous_airport"),
    )


def components(routes: DataFrame) -> DataFrame:
    """Return each airport's connected component, labeled by its smallest code, and the component's size."""
    component_stats = with_group_totals(
        connected_components(links(routes)),
        ["component"],
        F.min("node").alias("least_code"),
        count("*").alias("component_size"),
    )
    return component_stats.select(
        col("node").alias("airport"),
        col("least_code").alias("component"),
        "component_size",
    )


def popularity_scores(routes: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, which gives more weight to links from popular airports."""
    return pagerank(links(routes)).withColumnRenamed("node", "airport")


def top_transfers(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` airports that provide the most one-stop connections between other airports.

    The connections are counted without being enumerated: in-degree times out-degree, minus one
    round trip for each neighbour that is linked in both directions.
    """
    has_a_to_b = col("count_a_to_b") > 0
    has_b_to_a = col("count_b_to_a") > 0
    endpoint_a = struct(
        col("airport_a").alias("airport"),
        has_b_to_a.alias("arrives"),
        has_a_to_b.alias("departs"),
    )
    endpoint_b = struct(
        col("airport_b").alias("airport"),
        has_a_to_b.alias("arrives"),
        has_b_to_a.alias("departs"),
    )
    connection_count = count_if("arrives") * count_if("departs") - count_if(
        col("arrives") & col("departs")
    )
    counts = (
        pair_counts(routes)
        .select(inline(array(endpoint_a, endpoint_b)))
        .groupBy("airport")
        .agg(connection_count.alias("count_connections"))
        .filter(col("count_connections") > 0)
    )
    return top_n(counts, n, descending_order("count_connections", ["airport"])).select(
        "place", *counts.columns
    )


def two_leg_reach(routes: DataFrame) -> DataFrame:
    """Estimate how many other airports are within two legs of each airport with an outgoing link.

    Each airport merges one HyperLogLog (HLL) sketch of destinations per neighbour, so the cost scales
    with the number of edges rather than the much larger number of paths through hubs. Small sketches
    are shuffled with the edges. The large hub sketches, which most airports need, are broadcast and
    joined only after the final sort.
    """
    # Add a self-loop to each airport so that two-leg paths also cover one-leg paths.
    self_loops = [
        struct(col(endpoint).alias("src"), col(endpoint).alias("dst"))
        for endpoint in ("src", "dst")
    ]
    edges = (
        links(routes)
        .select(inline(array(struct("src", "dst"), *self_loops)))
        .distinct()
    )
    edges, skew = materialize_and_measure_skew(edges, ["dst"], "links")
    sketches = (
        edges.groupBy("src")
        .agg(distinct_count_sketch(col("dst")).alias("summary"))
        .withColumnRenamed("src", "dst")
    )
    sketches = materialize(sketches, "summaries")
    hub_sketches = materialize(_select_hub_sketches(edges, sketches), "hubs")
    hub_codes = broadcast(hub_sketches.select("dst"))
    merged_non_hub_sketches = (
        skew.join(edges.join(hub_codes, "dst", "left_anti"), sketches, ["dst"])
        .groupBy("src")
        .agg(hll_union_agg("summary").alias("merged"), count("*").alias("moves"))
    )
    hub_edges = edges.join(hub_codes, "dst", "left_semi").withColumn("moves", lit(1))

    # Each airport has one row per hub and one for all non-hubs. row_number() forces the sort while the
    # rows are still narrow, and the broadcast join preserves that order for the sketch merge.
    airport_window = Window.partitionBy("src")
    return (
        merged_non_hub_sketches.unionByName(hub_edges, allowMissingColumns=True)
        .withColumn("part", row_number().over(airport_window.orderBy("dst")))
        .join(broadcast(hub_sketches), "dst", "left")
        .withColumn("summary", coalesce("summary", "merged"))
        .withColumns(
            {
                "reach": estimate_distinct_count("summary", airport_window),
                "moves": F.sum("moves").over(airport_window),
            }
        )
        .filter((col("part") == 1) & (col("moves") > 1))
        .select(col("src").alias("airport"), (col("reach") - 1).alias("reach_estimate"))
    )


def _select_hub_sketches(edges: DataFrame, sketches: DataFrame) -> DataFrame:
    """Select large sketches up to the broadcast limit, preferring those that would shuffle the most bytes."""
    sketch_bytes = length("summary")
    large_sketches = sketches.filter(sketch_bytes > _HUB_SKETCH_BYTES).join(
        count_by(edges, ["dst"], "links_in"), "dst"
    )
    ranked = large_sketches.orderBy((sketch_bytes * col("links_in")).desc(), "dst")
    return sketches.join(
        broadcast(ranked.select("dst").limit(_MAX_BROADCAST_HUBS)), "dst"
    )
