"""Approximate aggregations over the feed, using sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from routetally.functions.sketches import (
    estimate_distinct_count,
    distinct_count_sketch,
    frequency_sketch,
    frequent_items,
    pack_key,
    unpack_key,
)
from routetally.functions.times import Windows
from routetally.options import TWO_HOURS
from routetally.reports.traffic import window_counts
from routetally.schemas import AIRPORT_KEY
from routetally.validation import OptionError

# Per-partition sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 512

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def heavy_hitter_airports(
    feed: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Return all airports with at least ``share`` of the feed's rows, and none with less than ``share - slack``.

    A single scan builds one sketch per task, with no shuffle by airport. The error in each share is less than
    ``slack / 2``, so the threshold is set to ``share - slack / 2``.
    """
    if not 0 < slack < share <= 1:
        raise OptionError(
            f"slack ({slack}) and share ({share}) must satisfy 0 < slack < share <= 1"
        )
    max_candidates = math.ceil(1 / (share - slack))
    sketch_size = max(max_candidates, math.ceil(6 / slack))
    return (
        feed.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("all_rows"),
            frequency_sketch(pack_key(AIRPORT_KEY), sketch_size).alias("sketch"),
        )
        # Spark cannot merge zero sketches. Grouping by a constant key leaves no group to merge for an empty feed.
        .groupBy(lit("all"))
        .agg(
            F.sum("all_rows").alias("all_rows"),
            frequent_items("sketch", max_candidates, sketch_size).alias("frequent"),
        )
        .select("all_rows", inline("frequent"))
        .filter(col("count") >= col("all_rows") * (share - slack / 2))
        .select(
            *unpack_key(col("item"), AIRPORT_KEY), col("count").alias("count_estimate")
        )
    )


def build_destination_sketches(feed: DataFrame) -> DataFrame:
    """Build a persistable distinct-count sketch (``summary``) of destinations per delivery and airport."""
    return feed.groupBy("delivery_no", *AIRPORT_KEY).agg(
        distinct_count_sketch(col("destination_airport")).alias("summary")
    )


def estimate_distinct_destinations(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct destinations per airport across the deliveries in ``sketches``."""
    return sketches.groupBy(*AIRPORT_KEY).agg(
        estimate_distinct_count("summary").alias("destinations_estimate")
    )


def count_quantiles(
    feed: DataFrame,
    windows: Windows = TWO_HOURS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of the airport counts in each window, as a baseline for the top airports."""
    quantiles = percentile_approx(
        "count_routes", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        window_counts(feed, windows)
        .groupBy("window_start")
        .agg(count("*").alias("count_airports"), quantiles.alias("quantiles"))
        .select(
            "window_start",
            "count_airports",
            by_percentile.alias("percent_level", "count_estimate"),
        )
        .select("window_start", "percent_level", "count_airports", "count_estimate")
    )
