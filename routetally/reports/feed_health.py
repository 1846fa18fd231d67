"""Feed health reports: late records, duplicates and event-time gaps.

A sliding-window job drops a record from windows that end at or before the watermark, which is the maximum
event time of all earlier deliveries minus the delay. The lateness reports apply that rule to a stored feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from routetally.functions.times import Windows, add_seconds
from routetally.operators.counts import sum_by
from routetally.operators.ranks import rank_all, rank_all_with_share
from routetally.operators.spans import preaggregate_spans
from routetally.options import SLIDING
from routetally.reports.traffic import with_window_range
from routetally.schemas import ROUTE_COLUMNS
from routetally.storage import materialize
from routetally.validation import validate_integer

CANDIDATE_DELAYS = (1, 15, 60, 600)
TARGET_SHARES = (0.95, 0.99, 0.999, 1.0)


def delay_losses(
    feed: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    windows: Windows = SLIDING,
) -> DataFrame:
    """Count the timestamped records a sliding-window job would retain, partially drop and drop per watermark delay."""
    event_time = col("event_ts")

    def count_rows_where(condition):
        return coalesce(F.sum(when(condition, col("count_rows"))), lit(0))

    def count_losses(delay):
        missed_windows = windows.count_closed(
            event_time, add_seconds(col("newest_before"), -delay)
        )
        return struct(
            lit(delay).alias("delay_seconds"),
            count_rows_where(missed_windows == 0).alias("kept_rows"),
            count_rows_where(
                missed_windows.between(1, windows.count_holding(event_time) - 1)
            ).alias("partly_lost_rows"),
            count_rows_where(missed_windows == windows.count_holding(event_time)).alias(
                "lost_rows"
            ),
        )

    return (
        _arrivals(feed, windows)
        .agg(array(*map(count_losses, delays)).alias("losses"))
        .select(inline("losses"))
    )


def delays_needed(
    feed: DataFrame, shares: Sequence[float] = TARGET_SHARES, windows: Windows = SLIDING
) -> DataFrame:
    """Return the minimum watermark delay at which each ``target_share`` of timestamped records misses no window."""
    first_window_end = (
        windows.first_holding(col("event_ts")) * windows.slide + windows.width
    )
    required_delay = greatest(
        unix_seconds("newest_before") - first_window_end + 1, lit(0)
    )
    counts_by_delay = sum_by(
        _arrivals(feed, windows).withColumn("delay_seconds", required_delay),
        ["delay_seconds"],
        "count_rows",
    )
    return (
        rank_all_with_share(counts_by_delay, [asc("delay_seconds")], "count_rows")
        .withColumn("target_share", explode(lit(list(shares))))
        .filter(col("running_share") >= col("target_share"))
        .groupBy("target_share")
        .agg(
            F.min("delay_seconds").alias("delay_seconds"),
            F.min("running_share").alias("kept_share"),
        )
    )


def resends(feed: DataFrame) -> DataFrame:
    """Count each delivery's new records and its duplicates of records from the same or an earlier delivery.

    Rows are duplicates if they match on ``event_ts`` and all route columns, using null-safe equality.
    """
    dedup_key = ["event_ts", *ROUTE_COLUMNS]
    # A single scan yields one row per distinct record, with its first delivery, and one row per delivery.
    grouped = feed.withColumn("delivery", col("delivery_no")).groupingSets(
        [dedup_key, ["delivery"]], *dedup_key, "delivery"
    )
    is_record = grouping("delivery").alias("is_record")
    return (
        grouped.agg(
            F.min("delivery_no").alias("delivery_no"),
            count("*").alias("rows"),
            is_record,
        )
        .groupBy("delivery_no")
        .agg(
            F.sum(expr("rows * (1 - is_record)")).alias("count_rows"),
            F.sum("is_record").alias("new_records"),
        )
        .withColumn("resent_rows", col("count_rows") - col("new_records"))
    )


def silences(feed: DataFrame, gap_seconds: int = SLIDING.width) -> DataFrame:
    """Find event-time gaps longer than ``gap_seconds`` across the whole feed.

    Records are pre-aggregated to the first and last timestamp of each short time bucket. Each bucket is then
    joined to the next non-empty one, so no single task has to sort the whole feed.
    """
    spans = preaggregate_spans(
        feed, [], "event_ts", validate_integer("gap", gap_seconds), "count_rows"
    )
    ranked_spans = rank_all(spans, [asc("first_ts")])
    prev_spans = ranked_spans.select(
        (col("place") + 1).alias("place"), col("last_ts").alias("silent_from")
    )
    next_spans = ranked_spans.select("place", col("first_ts").alias("silent_until"))
    gap_micros = (unix_micros("silent_until") - unix_micros("silent_from")).alias(
        "silent_micros"
    )
    gaps = prev_spans.join(next_spans, "place").filter(
        col("silent_until") > add_seconds(col("silent_from"), gap_seconds)
    )
    return gaps.select("silent_from", "silent_until", gap_micros)


def _arrivals(feed: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate timestamped records and add ``newest_before``, the maximum event time of all earlier deliveries.

    Records with the same delivery and windows are retained or dropped together, so they are collapsed
    into one row with ``count_rows``.
    """
    grouped = with_window_range(feed, windows).groupBy(
        "delivery_no", "first_window", "last_window"
    )
    counts = materialize(
        grouped.agg(
            count("*").alias("count_rows"), F.max("event_ts").alias("event_ts")
        ),
        "arrivals",
    )
    # This running maximum is unpartitioned, but it only processes one row per delivery.
    prior_deliveries = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = counts.groupBy("delivery_no").agg(
        F.max(F.max("event_ts")).over(prior_deliveries).alias("newest_before")
    )
    return counts.join(max_event_times, "delivery_no")
