"""Cluster airports by how their traffic is distributed within the hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    pmod,
    when,
)

from routetally.functions.times import HOUR, MINUTE, period_index
from routetally.operators.kmeans import fit_kmeans
from routetally.schemas import AIRPORT_KEY
from routetally.storage import materialize

_SLOT_SECONDS = 5 * MINUTE
_SLOTS_PER_HOUR = HOUR // _SLOT_SECONDS


def build_hourly_profiles(feed: DataFrame) -> DataFrame:
    """Count each airport's timestamped records and add ``profile``, their share per five-minute slot of the hour."""
    count = F.count("*")
    shares = array(
        *(count_if(col("slot") == slot) / count for slot in range(_SLOTS_PER_HOUR))
    )
    return (
        feed.filter(col("event_ts").isNotNull())
        .withColumn(
            "slot", pmod(period_index(col("event_ts"), _SLOT_SECONDS), _SLOTS_PER_HOUR)
        )
        .groupBy(*AIRPORT_KEY)
        .agg(count.alias("count_routes"), shares.alias("profile"))
    )


def cluster_hourly_profiles(
    feed: DataFrame, num_clusters: int = 4, min_records: int = 30
) -> DataFrame:
    """Assign each airport a ``cluster_no`` by k-means on its profile, or null if it has too few records."""
    profiles = materialize(build_hourly_profiles(feed), "profiles")
    has_min_records = col("count_routes") >= min_records
    busiest_slot = array_position("profile", array_max("profile"))
    cluster_no = fit_kmeans(
        profiles.filter(has_min_records),
        "profile",
        _SLOTS_PER_HOUR,
        busiest_slot,
        num_clusters,
    )
    return profiles.select(
        *AIRPORT_KEY,
        "count_routes",
        when(has_min_records, cluster_no).alias("cluster_no")
    )
