"""Ranking operators. Each adds a 1-based rank column, ``place``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
)

from routetally.operators.joins import null_safe_join, materialize_and_measure_skew
from routetally.storage import materialize
from routetally.validation import validate_integer

_RANGE = "_range"
_POSITION = "_position"


def descending_order(by: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return a sort order: ``by`` descending, then ``tiebreakers`` ascending with nulls first.

    If the tiebreakers include every key column, ranks are deterministic regardless of partitioning.
    """
    return [desc(by), *(asc_nulls_first(name) for name in tiebreakers)]


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows, in order. Each task keeps its local top ``n``, and only those are merged."""
    top_rows = df.orderBy(*order).limit(validate_integer("n", n))
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, n: int, groups: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group.

    Spark's window group limit keeps ``n`` rows per group and task before the shuffle, so no task receives
    all of a large group. It applies only up to a configured ``n``; above that, all rows are ranked.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if validate_integer("n", n) > group_limit_threshold:
        ranked = rank_all(df, order, groups).filter(col("place") <= n)
        return ranked.withColumn("place", col("place").cast("int"))
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_n_with_ties(
    df: DataFrame, n: int, groups: Sequence[str], count_col: str
) -> DataFrame:
    """Return the rows of each group with a rank of at most ``n``, where equal counts share a rank.

    Any number of rows may tie, so ranks are computed on each group's distinct counts, of which
    there are few, and joined back.
    """
    validate_integer("n", n)
    join_keys = [*groups, count_col]
    materialized, skew = materialize_and_measure_skew(df, join_keys, "ties")
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        materialized.groupBy(*join_keys)
        .agg(count("*").alias("_tied"))
        .withColumn("_ahead", coalesce(F.sum("_tied").over(preceding_window), lit(0)))
        .filter(col("_ahead") < n)
        .select(*join_keys, (col("_ahead") + 1).cast("int").alias("place"))
    )
    return skew.join(materialized, ranks, join_keys)


def rank_all(
    df: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Rank all rows, per group or globally, without a single-partition sort.

    Each task sorts and numbers one range partition, then the row counts of earlier ones are added as an offset.
    """
    partitioned = _range_partition_and_sort(df, [*groups, *order])
    partition_stats = partitioned.groupBy(*groups, _RANGE).agg(
        count("*").alias("_rows"), F.min(_POSITION).alias("_first")
    )
    offset = _sum_preceding_ranges("_rows", groups) + 1 - col("_first")
    # Materializing the offsets gives Spark their size, so it reshuffles the rows only if the offsets table is large.
    offsets = materialize(
        partition_stats.select(*groups, _RANGE, offset.alias("_offset")), "offsets"
    )
    rank = col(_POSITION) + col("_offset")
    return null_safe_join(partitioned, offsets, [*groups, _RANGE]).select(
        *df.columns, rank.alias("place")
    )


def rank_all_with_share(
    df: DataFrame, order: Sequence[Column], amount_col: str
) -> DataFrame:
    """Rank all rows using range partitioning, and add ``running_share``, the cumulative share of ``amount_col``.

    The share is null if the amounts sum to 0.
    """
    partitioned = _range_partition_and_sort(df, order)
    partition_stats = partitioned.groupBy(_RANGE).agg(
        count("*").alias("_rows"), F.sum(amount_col).alias("_sum")
    )
    offsets = partition_stats.select(
        _RANGE,
        _sum_preceding_ranges("_rows").alias("_rows_before"),
        _sum_preceding_ranges("_sum").alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("_total"),
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, _RANGE).select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("place"),
        try_divide(
            col("_sum_before") + F.sum(amount_col).over(running_window), "_total"
        ).alias("running_share"),
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id and a consecutive position within each partition."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = partitioned.withColumns(
        {_RANGE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the result to keep them stable when it is read twice.
    return materialize(numbered, "ranges")


def _sum_preceding_ranges(value_col: str, groups: Sequence[str] = ()) -> Column:
    """Sum ``value_col`` over a group's preceding range partitions. The window holds only one row per range."""
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))
