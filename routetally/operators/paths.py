"""Shortest paths by breadth-first search, with path doubling for long chains.

Each step joins the frontier to a table of equal-length walks, initially the edges.
With walks of length ``k``, one step expands the last ``k`` levels into the next ``k``.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from routetally.operators.joins import (
    KeySkew,
    materialize_and_measure_skew,
    measure_skew,
)
from routetally.storage import create_scratch_dir

# After this many single-hop steps, a network's dense core has been visited and mostly chains remain.
_SINGLE_HOPS = 10

# Walk length is doubled only if the per-node and total walk counts stay within these limits.
_MAX_WALKS_PER_NODE = 10_000
_MAX_WALKS_PER_EDGE = 4
_MIN_WALK_BUDGET = 5_000_000


@dataclass(frozen=True)
class _Walks:
    """Walks of ``length`` hops from ``src`` to ``dst``, with the smallest penultimate node as ``previous``."""

    table: DataFrame
    spread: KeySkew
    length: int


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``previous`` and ``hops`` for nodes reachable from ``origins`` via directed edges ``(src, dst)``.

    ``previous`` is the node's smallest predecessor on a shortest path. The search stops at the first
    empty level. The early steps each scan ``edges``, so it should be materialized.
    Every step appends to one scratch table, so query plans do not grow with the depth.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_dir(spark, "paths")
    walks = _Walks(
        edges.withColumn("previous", col("src")), measure_skew(edges, ["src"]), 1
    )
    max_walks = max(_MIN_WALK_BUDGET, _MAX_WALKS_PER_EDGE * walks.spread.row_count)
    null_node = lit(None).cast(edges.schema["src"].dataType)
    new_nodes = origins.select(
        "node", null_node.alias("previous"), lit(0).alias("hops")
    )
    schema = new_nodes.withColumn("step", lit(0)).schema

    depth, next_doubling = 0, _SINGLE_HOPS
    for step in count():
        observation = Observation()
        new_nodes.observe(observation, F.max("hops").alias("deepest")).write.parquet(
            f"{scratch_dir}/step={step}"
        )
        visited = spark.read.schema(schema).parquet(scratch_dir)
        if observation.get["deepest"] != depth:
            return visited.drop("step")
        if step == next_doubling:
            doubled = _double_walks(
                walks, visited.filter(col("hops") <= depth - walks.length), max_walks
            )
            walks, next_doubling = (doubled, step + 2) if doubled else (walks, step * 2)
        frontier = visited.filter(
            (col("step") >= step - 1) & (col("hops") > depth - walks.length)
        )
        new_nodes = _expand_frontier(walks, frontier).join(visited, "node", "left_anti")
        depth += walks.length


def _expand_frontier(walks: _Walks, frontier: DataFrame) -> DataFrame:
    """Return the nodes one walk away from ``frontier``, keeping the shortest path to each."""
    path = struct((col("hops") + walks.length).alias("hops"), "previous")
    return (
        walks.spread.join(
            walks.table, frontier.select(col("node").alias("src"), "hops"), ["src"]
        )
        .groupBy(col("dst").alias("node"))
        .agg(F.min(path).alias("way"))
        .select("node", "way.previous", "way.hops")
    )


def _double_walks(walks: _Walks, visited: DataFrame, max_walks: int) -> _Walks | None:
    """Return walks of twice the length that avoid ``visited`` nodes, or ``None`` if there would be too many."""
    visited_dst = visited.select(col("node").alias("dst"))
    remaining = measure_skew(walks.table, ["dst"]).join(
        walks.table, visited_dst, ["dst"], "left_anti"
    )
    remaining, skew = materialize_and_measure_skew(remaining, ["dst"], "walks")

    endpoint = col("end")
    walk_count = (
        count_if(endpoint == "src") * count_if(endpoint == "dst").cast("double")
    ).alias("walks")
    walks_per_node = (
        remaining.unpivot([], ["src", "dst"], "end", "node")
        .groupBy("node")
        .agg(walk_count)
    )
    max_per_node, total_walks = (
        walks_per_node.agg(F.max("walks"), F.sum("walks")).fillna(0).first()
    )
    if max_per_node > _MAX_WALKS_PER_NODE or total_walks > max_walks:
        return None

    first_halves = remaining.select("src", col("dst").alias("via"))
    joined = skew.join(first_halves, remaining.withColumnRenamed("src", "via"), ["via"])
    doubled = (
        joined.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("previous").alias("previous"))
    )
    return _Walks(
        *materialize_and_measure_skew(doubled, ["src"], "walks"), 2 * walks.length
    )
