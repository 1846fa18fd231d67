"""Sessionization using per-key time spans, each with ``first_ts``, ``last_ts`` and a count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from routetally.functions.times import period_index, add_seconds


def preaggregate_spans(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, gap_seconds: int, name: str
) -> DataFrame:
    """Aggregate timestamped rows into one span per key and time bucket of ``gap_seconds``.

    Rows in a bucket are never more than the gap apart, so merging these spans gives the same
    sessions as merging the rows. A key has at most one span per bucket, however many rows it has.
    """
    return (
        df.filter(col(timestamp_col).isNotNull())
        .groupBy(*keys, period_index(col(timestamp_col), gap_seconds).alias("_period"))
        .agg(
            F.min(timestamp_col).alias("first_ts"),
            F.max(timestamp_col).alias("last_ts"),
            count("*").alias(name),
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, name: str
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing their counts."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_gap", col("first_ts") > add_seconds(max_previous_end, gap_seconds)
        )
        .withColumn("_gaps_passed", count_if("_after_gap").over(window))
        .groupBy(*keys, "_gaps_passed")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum(name).alias(name),
        )
        .drop("_gaps_passed")
    )
