"""Window counts, rankings and estimates over the stored feed. Timestamps are formatted as UTC strings."""

from pyspark.sql import DataFrame, SparkSession

from routetally.jobs.exports import store_destination_summaries
from routetally.operators.records import format_timestamps
from routetally.options import SLIDING, TWO_HOURS
from routetally.reports import estimates, feed_health, traffic
from routetally.sources.tables import read_table
from routetally.storage import create_scratch_dir


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per airport in two-hour tumbling windows."""
    return format_timestamps(traffic.window_counts(_feed(spark, data_dir), TWO_HOURS))


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per airport in ten-second windows that slide every five seconds."""
    return format_timestamps(traffic.window_counts(_feed(spark, data_dir), SLIDING))


def sliding_window_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports in each sliding window, including late records."""
    return format_timestamps(
        traffic.top_per_window(traffic.window_counts(_feed(spark, data_dir), SLIDING))
    )


def trailing_hour_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute, return the ten busiest airports in the trailing hour and their share of its records."""
    return format_timestamps(traffic.trailing_top(_feed(spark, data_dir)))


def window_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliding window's top ten airports with their rank in the previous window."""
    return format_timestamps(traffic.rank_moves(_feed(spark, data_dir)))


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's streaks of consecutive windows in the top ten."""
    return format_timestamps(traffic.top_streaks(_feed(spark, data_dir)))


def top_airport_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled per-minute time series with running totals for the ten busiest airports."""
    return format_timestamps(traffic.top_series(_feed(spark, data_dir)))


def airport_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest sliding window for each airport."""
    return format_timestamps(traffic.peak_windows(_feed(spark, data_dir)))


def airport_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which an airport's count spikes relative to the previous ten minutes."""
    return format_timestamps(traffic.surges(_feed(spark, data_dir)))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the sliding-window jobs would drop under each of four watermark delays."""
    return feed_health.delay_losses(_feed(spark, data_dir))


def watermark_delay_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum watermark delays for sliding-window jobs to retain 95%, 99%, 99.9% and 100% of records."""
    return feed_health.delays_needed(_feed(spark, data_dir))


def feed_resends_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's new records and the duplicates that inflate the counts."""
    return feed_health.resends(_feed(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event-time gaps longer than a sliding window, which suggest outages."""
    return format_timestamps(feed_health.silences(_feed(spark, data_dir)))


def approx_heavy_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter airports that account for 0.5% or more of the feed, using fixed memory."""
    return estimates.heavy_hitter_airports(_feed(spark, data_dir))


def approx_destinations_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations per airport from sketches stored per delivery."""
    sketches = store_destination_summaries(
        _feed(spark, data_dir), create_scratch_dir(spark, "summaries")
    )
    return estimates.estimate_distinct_destinations(sketches)


def approx_window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the per-airport counts in each two-hour window."""
    return format_timestamps(estimates.count_quantiles(_feed(spark, data_dir)))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_feed")
