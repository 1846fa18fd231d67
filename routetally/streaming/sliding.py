"""Sliding-window counts and rankings, with a watermark for late records.

A window closes once a record from an earlier delivery is ``delay_seconds`` or more past the window's end. The
job then evicts the window and excludes late records from it, so state is limited to the last few windows.
"""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lead, lit, when

from routetally.functions.text import format_log_line
from routetally.functions.times import (
    MICROS_PER_SECOND,
    period_index,
    add_seconds,
    format_utc,
)
from routetally.operators.counts import explode_windows, windowed_count
from routetally.operators.ranks import top_n_per_group
from routetally.options import SlidingOptions
from routetally.reports.popularity import airport_ranking_order
from routetally.reports.traffic import top_per_window
from routetally.schemas import (
    AIRPORT_KEY,
    AIRPORT_DDL,
    ROUTE_SCHEMA,
    WINDOW_COLUMNS,
    WINDOW_DDL,
)
from routetally.sinks.batch_table import BatchTable
from routetally.sinks.upsert_table import UpsertTable
from routetally.streaming.deliveries import Deliveries, DeliveryJob
from routetally.streaming.job import StreamJob

_COUNT_DDL = f"{AIRPORT_DDL}, {WINDOW_DDL}, count_routes long"
_KEY = (*AIRPORT_KEY, *WINDOW_COLUMNS)

# A batch rewrites every partition in which it updates a count, so a partition should not span many batches.
_WINDOWS_PER_PARTITION = 120


class ProcessingTimeLog(StreamJob):
    """Writes the top airports of each updated window to ``log`` as text lines after every batch of route files.

    Route files have no event time, so each row gets its batch's processing time, and batches are kept
    small to keep the timestamps fine-grained. Spark checkpoints the timestamp with the batch, so a retried
    task assigns its rows to the same windows, which a per-row timestamp would not guarantee.
    """

    source_schema = ROUTE_SCHEMA
    columns = AIRPORT_KEY
    output_mode = "update"
    fixed = ("windows",)
    batch_bytes_per_partition = 16 * 1024 * 1024

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        options: SlidingOptions = SlidingOptions(),
    ):
        super().__init__(spark, target)
        self.options = options
        self.windows = options.windows
        self.log = BatchTable(
            spark, f"{target}/log", "log_line string", "text", lineSep="\n"
        )

    def transform(self, records: DataFrame) -> DataFrame:
        timestamped = records.withColumn("event_ts", current_timestamp())
        return windowed_count(
            timestamped,
            AIRPORT_KEY,
            "event_ts",
            self.windows,
            "count_routes",
            self.options.delay_seconds,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(_format_log_lines(batch, self.options.top_n), batch_id)

    def result(self) -> DataFrame:
        return self.log.read_with_batch_id().select("batch_id", "log_line")


class WatermarkJob(DeliveryJob):
    """Base class for jobs that process the feed with sliding windows and a watermark delay."""

    fixed = ("windows", "delay_seconds")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        options: SlidingOptions = SlidingOptions(),
    ):
        super().__init__(spark, target)
        self.options = options
        self.windows = options.windows
        self.delay_seconds = options.delay_seconds


class SlidingJob(WatermarkJob):
    """Counts records per airport and sliding window on ``event_ts``. The ``open`` table holds state between batches."""

    columns = ("delivery_no", "event_ts", *AIRPORT_KEY)

    @cached_property
    def open(self) -> UpsertTable:
        schema = f"{_COUNT_DDL}, count_updates int, delivery_no int, is_latest boolean"
        return UpsertTable(self.spark, f"{self.target}/open", schema, versions_kept=1)

    @abstractmethod
    def publish(self, counts: DataFrame, deliveries: Deliveries, batch_id: int) -> None:
        """Write the output. ``counts`` holds each count open in this batch, as of every delivery that updated it."""

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        self.open.merge(
            self._arrivals(records), partial(self._carry_on, deliveries), batch_id
        )
        self.publish(self.open.read(), deliveries, batch_id)

    def _arrivals(self, records: DataFrame) -> DataFrame:
        """Return a row with a count of one for each record and each open window it falls into."""
        windowed = explode_windows(
            records,
            ["delivery", "newest_before", *AIRPORT_KEY],
            "event_ts",
            self.windows,
        )
        on_time = windowed.filter(self.is_open(col("newest_before"))).selectExpr(
            *_KEY, "delivery AS delivery_no"
        )
        return on_time.withColumns({"count_routes": lit(1), "count_updates": lit(1)})

    def _carry_on(
        self, deliveries: Deliveries, stored: DataFrame, increments: DataFrame
    ) -> DataFrame:
        open_counts = stored.filter(
            col("is_latest") & self.is_open(deliveries.newest_before(0))
        )
        return _running_counts(open_counts.drop("is_latest").unionByName(increments))

    def is_open(self, max_event_ts: Column) -> Column:
        """Return whether a row's window still accepts records, given the maximum event time seen so far."""
        return max_event_ts.isNull() | (
            col("window_end") > add_seconds(max_event_ts, -self.delay_seconds)
        )


class SlidingLog(SlidingJob):
    """Writes the top airports of each updated window to ``log`` as text lines after every delivery.

    Only the counts updated by the delivery are ranked, so the log shows current activity and a
    window may appear again later. Use :class:`ClosedWindowRankings` for final results.
    """

    @cached_property
    def log(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.target}/log",
            "delivery_no int, log_line string",
            "text",
            lineSep="\n",
        )

    def publish(self, counts: DataFrame, deliveries: Deliveries, batch_id: int) -> None:
        updated = counts.filter(col("delivery_no") >= deliveries.numbers[0])
        self.log.append(
            _format_log_lines(updated, self.options.top_n, ["delivery_no"]),
            batch_id,
            split_by="delivery_no",
        )

    def result(self) -> DataFrame:
        return self.log.read_latest("delivery_no")


class ClosedWindowCounts(SlidingJob):
    """Appends each airport's count to the ``counts`` table once, when its window closes."""

    @cached_property
    def closed(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.target}/counts", f"{_COUNT_DDL}, closed_from int"
        )

    def shown(self, counts: DataFrame) -> DataFrame:
        """Select the output rows and columns from the final counts."""
        return counts.select(*_KEY, "count_routes")

    def publish(self, counts: DataFrame, deliveries: Deliveries, batch_id: int) -> None:
        num_deliveries = len(deliveries.numbers)
        open_at_start, open_before_last, open_at_end = (
            self.is_open(deliveries.newest_before(i))
            for i in (0, num_deliveries - 1, num_deliveries)
        )
        closed = self.shown(
            counts.filter(col("is_latest") & open_at_start & ~open_at_end)
        )
        # Store windows closed by the last delivery separately, so they can be recomputed if more of it arrives.
        closed_from = when(open_before_last, deliveries.numbers[-1]).otherwise(
            deliveries.numbers[0]
        )
        self.closed.append(
            closed.withColumn("closed_from", closed_from),
            batch_id,
            split_by="closed_from",
        )

    def result(self) -> DataFrame:
        return self.closed.read_latest("closed_from").drop("closed_from")


class ClosedWindowRankings(ClosedWindowCounts):
    """Appends each window's top airports to the ``rankings`` table once, when the window closes."""

    @cached_property
    def closed(self) -> BatchTable:
        schema = f"{WINDOW_DDL}, place int, {AIRPORT_DDL}, count_routes long, closed_from int"
        return BatchTable(self.spark, f"{self.target}/rankings", schema)

    def shown(self, counts: DataFrame) -> DataFrame:
        return top_per_window(counts, self.options.top_n)


class CurrentWindowCounts(SlidingJob):
    """Keeps the ``counts`` table up to date, including open windows, by upserting changed counts.

    The initial backlog is written directly to ``counts``, and only its open windows are copied to ``open``. Later
    batches go through ``open``, since a repair may have added records to ``counts`` that the stream has not yet read.
    """

    @cached_property
    def counts(self) -> UpsertTable:
        schema = f"{_COUNT_DDL}, count_updates int, last_delivery_no int"
        partition_expr = period_index(
            col("window_start"), _WINDOWS_PER_PARTITION * self.windows.slide
        )
        return UpsertTable(self.spark, f"{self.target}/counts", schema, partition_expr)

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        if self.counts.parts() or self.open.parts():
            super().write_deliveries(records, deliveries, batch_id)
        else:
            self.publish(
                self._carry_on(deliveries, self.open.read(), self._arrivals(records)),
                deliveries,
                batch_id,
            )
            self.open.append(self._still_open(deliveries), batch_id)

    def publish(self, counts: DataFrame, deliveries: Deliveries, batch_id: int) -> None:
        updated = counts.filter(
            col("is_latest") & (col("delivery_no") >= deliveries.numbers[0])
        ).drop("is_latest")
        self.counts.merge(
            updated.withColumnRenamed("delivery_no", "last_delivery_no"),
            _upsert_counts,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _still_open(self, deliveries: Deliveries) -> DataFrame:
        """Return stored counts that the last delivery or a later one can still update, reading only their partitions."""
        last_index, partitions = len(deliveries.numbers) - 1, list(self.counts.parts())
        if (max_event_micros := deliveries.newest[last_index]) is not None:
            earliest_start = (
                max_event_micros // MICROS_PER_SECOND
                - self.delay_seconds
                - self.windows.width
            )
            first_partition = earliest_start // (
                _WINDOWS_PER_PARTITION * self.windows.slide
            )
            partitions = [name for name in partitions if int(name) >= first_partition]
        counts = self.counts.read(partitions).filter(
            self.is_open(deliveries.newest_before(last_index))
        )
        return counts.withColumnRenamed("last_delivery_no", "delivery_no").withColumn(
            "is_latest", lit(True)
        )


def _running_counts(increments: DataFrame) -> DataFrame:
    """Return each key's cumulative route count and update count as of every delivery that increments it."""
    by_delivery = increments.groupBy(*_KEY, "delivery_no").agg(
        F.sum("count_routes").alias("count_routes"),
        F.max("count_updates").alias("count_updates"),
    )
    delivery_window = Window.partitionBy(*_KEY).orderBy("delivery_no")
    running_window = delivery_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("count_routes", "count_updates")
    }
    return by_delivery.withColumns(
        {
            **running_totals,
            "is_latest": lead("delivery_no").over(delivery_window).isNull(),
        }
    )


def _format_log_lines(
    counts: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Format the top ``top_n`` airports per window and ``group_cols`` as log lines."""
    bounds = (format_utc(col(name)) for name in WINDOW_COLUMNS)
    line = format_log_line(
        *bounds, col("source_airport_id"), col("source_airport"), col("count_routes")
    )
    # Different airports can produce identical lines. Also grouping by window deduplicates them without a shuffle.
    return (
        top_n_per_group(
            counts, top_n, [*group_cols, "window_start"], airport_ranking_order()
        )
        .groupBy(*group_cols, "window_start", line.alias("log_line"))
        .agg(F.min("place").alias("place"))
        .sortWithinPartitions(*group_cols, "window_start", "place")
        .select(*group_cols, "log_line")
    )


def _upsert_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert window counts. All values increase monotonically, so the maximum is the latest."""
    if stored.isEmpty():
        return changes
    latest_values = (
        F.max(name).alias(name)
        for name in ("count_routes", "count_updates", "last_delivery_no")
    )
    return stored.unionByName(changes).groupBy(*_KEY).agg(*latest_values)
