"""Queries that train and apply models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routetally.models import code_share, forecast, rhythm, suggestions
from routetally.operators.records import format_timestamps
from routetally.sources.tables import read_table


def forecast_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts per airport for the feed's last half hour."""
    return format_timestamps(
        forecast.backtest(read_table(spark, data_dir, "route_feed"))
    )


def predict_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new route in the feed is a code share."""
    return code_share.score_new_routes(
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "route_feed")
    )


def airport_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their traffic profile within the hour."""
    return rhythm.cluster_hourly_profiles(read_table(spark, data_dir, "route_feed"))


def suggest_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unserved destinations for each airport."""
    return suggestions.suggest_routes(read_table(spark, data_dir, "routes"))
