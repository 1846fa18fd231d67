"""Windowed counts with deduplication of resent records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
)

from routetally.functions.times import MINUTE, Windows, period_index, add_seconds
from routetally.options import TWO_HOURS
from routetally.reports.traffic import window_counts
from routetally.schemas import (
    AIRPORT_KEY,
    AIRPORT_DDL,
    ROUTE_COLUMNS,
    ROUTE_DDL,
    WINDOW_COLUMNS,
    WINDOW_DDL,
)
from routetally.sinks.upsert_table import UpsertTable
from routetally.streaming.deliveries import Deliveries, DeliveryJob
from routetally.validation import validate_integer

_DEDUP_COLUMNS = ("event_ts", *ROUTE_COLUMNS)


class CountsWithoutResends(DeliveryJob):
    """Maintains distinct record counts per airport and window in the ``counts`` table.

    Rows are deduplicated on ``event_ts`` and all route columns. A record stays in the ``open`` state table
    until it is ``delay_seconds`` behind the max event time of earlier deliveries. Incoming rows that old
    are dropped, since they can no longer be checked for duplicates.
    """

    columns = ("delivery_no", *_DEDUP_COLUMNS)
    fixed = ("windows", "delay_seconds")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        windows: Windows = TWO_HOURS,
        delay_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, target)
        self.windows = windows
        self.delay_seconds = validate_integer("delay", delay_seconds, minimum=0)
        counts_schema = f"{AIRPORT_DDL}, {WINDOW_DDL}, count_routes long"
        self.counts = UpsertTable(
            spark,
            f"{target}/counts",
            counts_schema,
            period_index(col("window_start"), windows.width),
        )
        state_schema = f"event_ts timestamp, {ROUTE_DDL}, is_new boolean"
        self.open = UpsertTable(spark, f"{target}/open", state_schema, versions_kept=1)

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        def update_state(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            unexpired = existing.filter(
                self._is_recent(deliveries.newest_before(0))
            ).withColumn("is_new", lit(False))
            return (
                unexpired.unionByName(incoming)
                .groupBy(*_DEDUP_COLUMNS)
                .agg(bool_and("is_new").alias("is_new"))
            )

        accepted = records.filter(
            isnotnull("event_ts") & self._is_recent(col("newest_before"))
        )
        self.open.merge(
            accepted.select(*_DEDUP_COLUMNS, lit(True).alias("is_new")),
            update_state,
            batch_id,
        )
        new_counts = window_counts(self.open.read().filter("is_new"), self.windows)
        self.counts.add(
            new_counts, [*AIRPORT_KEY, *WINDOW_COLUMNS], "count_routes", batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _is_recent(self, max_event_ts: Column) -> Column:
        """Return whether ``event_ts`` is after the watermark, if any. As in Spark, the watermark is truncated to milliseconds."""
        watermark = add_seconds(
            timestamp_millis(unix_millis(max_event_ts)), -self.delay_seconds
        )
        return max_event_ts.isNull() | (col("event_ts") > watermark)
