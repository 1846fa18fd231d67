"""Monitoring jobs that run alongside a sliding-window job on the same feed and report the records it drops."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    unix_micros,
    when,
)

from routetally.functions.times import Windows, add_seconds
from routetally.operators.counts import sum_by
from routetally.options import SlidingOptions
from routetally.schemas import FEED_DDL
from routetally.sinks.batch_table import BatchTable
from routetally.sinks.upsert_table import UpsertTable
from routetally.streaming.deliveries import Deliveries
from routetally.streaming.sliding import WatermarkJob

# Rows with the same values in these columns have the same lateness outcome.
_LATENESS_GROUP_COLUMNS = ("delivery_no", "cutoff_time", "first_window", "last_window")


class LateRows(WatermarkJob):
    """Writes records that are too late for a window, or have no event time, to the ``quarantine`` table."""

    @cached_property
    def quarantine(self) -> BatchTable:
        schema = f"{FEED_DDL}, reason string, windows_missed int, behind_micros long"
        return BatchTable(self.spark, f"{self.target}/quarantine", schema)

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        dropped = dropped_records(records, self.options)
        self.quarantine.append(
            dropped.drop("delivery", "turn", "newest_before"), batch_id
        )

    def result(self) -> DataFrame:
        return self.quarantine.read()


class DeliveryReport(WatermarkJob):
    """Appends each delivery's row count, watermark and dropped-row metrics to the ``deliveries`` table."""

    columns = ("delivery_no", "event_ts")

    @cached_property
    def deliveries(self) -> BatchTable:
        metrics_ddl = "count_rows long, untimed_rows long, cutoff_time timestamp, late_rows long, changed_windows long"
        return BatchTable(
            self.spark, f"{self.target}/deliveries", f"delivery_no int, {metrics_ddl}"
        )

    @cached_property
    def open(self) -> UpsertTable:
        schema = "delivery_no int, cutoff_time timestamp, first_window long, last_window long, count_rows long"
        return UpsertTable(self.spark, f"{self.target}/open", schema, versions_kept=1)

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            in_progress = existing.filter(col("delivery_no") == deliveries.numbers[0])
            return sum_by(
                in_progress.unionByName(incoming), _LATENESS_GROUP_COLUMNS, "count_rows"
            )

        event_ts = col("event_ts")
        watermark = add_seconds(col("newest_before"), -self.delay_seconds)
        windowed = records.select(
            "delivery",
            watermark,
            self.windows.first_holding(event_ts),
            self.windows.last_holding(event_ts),
        )
        self.open.merge(
            windowed.toDF(*_LATENESS_GROUP_COLUMNS).withColumn("count_rows", lit(1)),
            merge_counts,
            batch_id,
        )
        self.deliveries.append(
            compute_delivery_metrics(self.open.read(), self.windows),
            batch_id,
            split_by="delivery_no",
        )

    def result(self) -> DataFrame:
        return self.deliveries.read_latest("delivery_no")


def dropped_records(records: DataFrame, options: SlidingOptions) -> DataFrame:
    """Return the records a sliding-window job drops from any window, given the prior max event time ``newest_before``."""
    windows = options.windows
    event_ts = col("event_ts")
    prior_max_ts = col("newest_before")
    windows_missed = windows.count_closed(
        event_ts, add_seconds(prior_max_ts, -options.delay_seconds)
    )
    annotated = records.withColumns(
        {
            "reason": when(event_ts.isNull(), "no_time").otherwise("late"),
            "windows_missed": when(event_ts.isNull(), windows.most_holding)
            .otherwise(windows_missed)
            .cast("int"),
            "behind_micros": unix_micros(prior_max_ts) - unix_micros(event_ts),
        }
    )
    return annotated.filter(col("windows_missed") > 0)


def compute_delivery_metrics(group_counts: DataFrame, windows: Windows) -> DataFrame:
    """Compute per-delivery metrics for a sliding-window job from the ``count_rows`` of each lateness group."""
    first = col("first_window")
    last = col("last_window")
    first_open = windows.first_holding(col("cutoff_time"))
    first_changed = greatest(first, first_open)
    changed_windows = when(first_changed <= last, sequence(first_changed, last))
    exploded = group_counts.select(
        "*", posexplode_outer(changed_windows).alias("listing", "window_no")
    )

    def count_rows_where(condition):
        return F.sum(
            when(
                condition & (coalesce("listing", lit(0)) == 0), col("count_rows")
            ).otherwise(0)
        )

    return exploded.groupBy("delivery_no", "cutoff_time").agg(
        count_rows_where(lit(True)).alias("count_rows"),
        count_rows_where(first.isNull()).alias("untimed_rows"),
        count_rows_where(first < first_open).alias("late_rows"),
        count_distinct("window_no").alias("changed_windows"),
    )
