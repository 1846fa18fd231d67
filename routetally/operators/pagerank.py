"""PageRank with a proven bound on every node's relative error.

Scores are proportional to the weights that solve ``w = 1 + M w``, where the transition matrix ``M``
splits a node's damped weight evenly across its outgoing edges. Redistributing the weight of dangling
nodes uniformly changes only the scale, so no iteration needs a global aggregation.

Let ``s`` be the weights after ``k`` iterations from zero, so that the solution is ``w = s + M**k w``.
If ``k`` more iterations change every weight by between ``low`` and ``high`` times its ``s``, then, as
``M`` is non-negative, each node's remaining error is between ``low`` and ``high`` times its ``w - s``.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from routetally.operators.joins import KeySkew, materialize_and_measure_skew
from routetally.session import shuffle_partitions
from routetally.storage import cached, materialize, release_materialized
from routetally.validation import OptionError

# The k above: iterations per round. Each round materializes the weights to truncate lineage and check convergence.
_STEPS_PER_ROUND = 8

# Every iteration runs one task per edge partition, and AQE cannot coalesce cached partitions.
_MIN_PARTITION_EDGES = 50_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``node`` and ``score`` for every node in a graph of distinct directed edges ``(src, dst)``.

    Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise OptionError(
            f"damping ({damping}) must lie in [0, 1) and tolerance ({tolerance}) above 0"
        )
    edges, skew = materialize_and_measure_skew(edges, ["src"], "edges")
    if skew.row_count == 0:
        return edges.select(col("src").alias("node"), lit(1.0).alias("score"))

    with cached(_build_transition_matrix(edges, skew, damping)) as shares:
        initial_weights = (
            shares.select(col("dst").alias("src"))
            .distinct()
            .withColumn("weight", lit(1.0))
        )
        materialized = materialize(
            _propagate_weights(shares, skew, initial_weights, _STEPS_PER_ROUND - 1),
            "weights",
        )
        # Rescale to speed up convergence: most of the remaining error is a common factor.
        weights = materialized.withColumns(
            {
                "s": col("weight"),
                "weight": col("weight") / (1 - damping**_STEPS_PER_ROUND),
            }
        )
        while True:
            weights, error, total_weight = _run_iteration_round(shares, skew, weights)
            release_materialized(materialized)
            materialized = weights
            if error <= tolerance / (1 + tolerance):
                return weights.select(
                    col("src").alias("node"),
                    (col("weight") / total_weight).alias("score"),
                )


def _build_transition_matrix(
    edges: DataFrame, skew: KeySkew, damping: float
) -> DataFrame:
    """Build the entries of ``M``, pre-partitioned and sorted by the join keys that every iteration uses."""
    shares = skew.join(
        edges, edges.groupBy("src").agg((damping / count("*")).alias("share")), ["src"]
    )
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    self_loops = (
        edges.select("src")
        .distinct()
        .select("src", col("src").alias("dst"), lit(0.0).alias("share"))
    )
    entries = materialize(skew.deal(shares.unionByName(self_loops), ["src"]), "shares")
    spark = edges.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, skew.row_count // _MIN_PARTITION_EDGES
    )
    join_keys = skew.salted(["src"])
    return entries.repartition(
        min(shuffle_partitions(spark), target_partitions), *join_keys
    ).sortWithinPartitions(*join_keys)


def _propagate_weights(
    shares: DataFrame, skew: KeySkew, weights: DataFrame, num_iterations: int
) -> DataFrame:
    updated_weight = (1 + F.sum(col("share") * col("weight"))).alias("weight")
    for _ in range(num_iterations):
        contributions = shares.join(skew.copy(weights, ["src"]), skew.salted(["src"]))
        weights = contributions.groupBy(col("dst").alias("src")).agg(updated_weight)
    return weights


def _run_iteration_round(
    shares: DataFrame, skew: KeySkew, weights: DataFrame
) -> tuple[DataFrame, float, float]:
    """Run one round and return the new weights, a bound on the range of their relative errors, and the total weight."""
    updated = _propagate_weights(
        shares, skew, weights.select("src", "weight"), _STEPS_PER_ROUND
    )
    relative_change = (col("weight") - col("before")) / col("s")
    observation = Observation()
    joined = updated.join(weights.withColumnRenamed("weight", "before"), "src").observe(
        observation,
        least(F.min(relative_change), lit(0.0)).alias("low"),
        greatest(F.max(relative_change), lit(0.0)).alias("high"),
        F.min(col("s") / col("weight")).alias("settled"),
        F.sum("weight").alias("total"),
    )
    materialized = materialize(joined.drop("before"), "weights")
    low, high, min_ratio, total_weight = (
        observation.get[name] for name in ("low", "high", "settled", "total")
    )
    return materialized, (high - low) * (1 - min_ratio * (1 - high)), total_weight
