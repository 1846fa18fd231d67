"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from routetally.operators.joins import KeySkew, materialize_and_measure_skew
from routetally.storage import release_materialized


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``(src, dst)``, treated as undirected.

    A component is identified by one of its nodes. In each iteration, every node picks a leader from
    itself and its neighbours, and the graph is contracted to the leaders. Leaders are chosen at random,
    so the number of iterations is logarithmic in the node count, regardless of graph diameter.

    The final iterations contract a graph that is already small. Once an iteration leaves at most
    ``edge_threshold`` edges, ``small_graph_solver`` replaces them. Its output must match this function's.
    """
    graph, skew = materialize_and_measure_skew(
        _symmetrize_edges(edges), ["src"], "edges"
    )
    iterations = []
    for seed in count():
        leaders, leader_skew = materialize_and_measure_skew(
            _select_leaders(graph, seed), ["leader"], "leaders"
        )
        iterations.append((leaders, leader_skew))
        contracted, skew = materialize_and_measure_skew(
            _contract_graph(graph, skew, leaders), ["src"], "edges"
        )
        release_materialized(graph)
        graph = contracted
        if skew.row_count == 0:
            components = iterations.pop()[0].withColumnRenamed("leader", "component")
            break
        if small_graph_solver and skew.row_count <= 2 * edge_threshold:
            components = small_graph_solver(graph.filter("src < dst"))
            break

    for leaders, leader_skew in reversed(iterations):
        joined = leader_skew.join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge))).distinct()


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def hash_priority(endpoint):
        return struct(
            xxhash64(endpoint, lit(seed)).alias("lot"), col(endpoint).alias("node")
        )

    leader = F.min(least(hash_priority("src"), hash_priority("dst")))["node"]
    if seed % 2 == 1:
        # Assigning each leaf to its only neighbour contracts a star in one step. An isolated pair would just swap
        # labels, so do this only on alternate iterations.
        leader = when(F.count("*") == 1, F.min("dst")).otherwise(leader)
    return graph.groupBy(col("src").alias("node")).agg(leader.alias("leader"))


def _contract_graph(graph: DataFrame, skew: KeySkew, leaders: DataFrame) -> DataFrame:
    """Return the edges between distinct leaders. The graph is symmetric, so both endpoints have the same hot keys."""
    for endpoint in ("src", "dst"):
        joined = skew.join(
            graph, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        graph = joined.withColumn(endpoint, col("leader")).drop("leader")
    return graph.filter(col("src") != col("dst")).distinct()
