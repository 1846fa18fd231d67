"""Graph queries over the routes table."""

from pyspark.sql import DataFrame, SparkSession

from routetally.reports import network
from routetally.sources.tables import read_table


def legs_from_top_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from the best-connected airport to every airport."""
    return network.legs_from_hub(read_table(spark, data_dir, "routes"))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, which reveal airports disconnected from the main network."""
    return network.components(read_table(spark, data_dir, "routes"))


def airport_network_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every airport's PageRank."""
    return network.popularity_scores(read_table(spark, data_dir, "routes"))


def top_transfer_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten transfer airports with the most one-stop connections."""
    return network.top_transfers(read_table(spark, data_dir, "routes"))


def approx_two_leg_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of airports reachable from each airport within two legs."""
    return network.two_leg_reach(read_table(spark, data_dir, "routes"))
