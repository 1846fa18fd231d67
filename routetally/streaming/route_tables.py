"""Streaming jobs that store records rather than counts: feed archiving and new route detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    timestamp_seconds,
)

from routetally.functions.times import HOUR, period_index, format_utc
from routetally.operators.ranks import top_n_per_group
from routetally.schemas import FEED_DDL, ROUTE_KEY, ROUTE_KEY_DDL
from routetally.session import settings
from routetally.sinks.upsert_table import BUCKETS, MergeOnReadTable, UpsertTable
from routetally.storage import UNSORTED_WRITE, cached
from routetally.streaming.job import StreamJob

UNKNOWN_HOUR = "unknown"


class FeedArchive(StreamJob):
    """Writes every record exactly once to the ``archive`` table, partitioned by UTC ``event_hour``.

    Until the archive is compacted, each row represents one input record and has ``copies`` set to 1.
    """

    def __init__(self, spark: SparkSession, target: str, versions_kept: int = 10):
        super().__init__(spark, target)
        self._hour_no = period_index(col("event_ts"), HOUR)
        partition_key = coalesce(self._hour_no.cast("string"), lit(UNKNOWN_HOUR))
        schema = f"{FEED_DDL}, event_hour string, copies long"
        self.archive = UpsertTable(
            spark, f"{target}/archive", schema, partition_key, versions_kept
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_hour = coalesce(
            format_utc(timestamp_seconds(self._hour_no * HOUR)), lit(UNKNOWN_HOUR)
        )
        with settings(batch.sparkSession, UNSORTED_WRITE):
            self.archive.append(
                batch.withColumns({"event_hour": event_hour, "copies": lit(1)}),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.archive.read()

    def inventory(self) -> DataFrame:
        """Return the row count and ``record_id`` range for each delivery and event hour."""
        return (
            self.result()
            .groupBy("delivery_no", "event_hour")
            .agg(
                count("*").alias("row_count"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
            )
        )


class NewRoutes(StreamJob):
    """Maintains the ``new_routes`` table, which holds the first record of each route not in ``routes``.

    The first record has the lowest ``delivery_no``, then ``record_id``, regardless of file read order.
    The keys of ``routes`` are written once to ``listed``. Each batch looks up its keys in the buckets of
    both tables, which avoids unbounded streaming state.
    """

    columns = ("record_id", "delivery_no", *ROUTE_KEY)
    fixed = ("buckets",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        routes: DataFrame,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, target)
        self.buckets = buckets
        self._routes = routes
        schema = f"{ROUTE_KEY_DDL}, delivery_no int, record_id long"
        self.listed = MergeOnReadTable(
            spark,
            f"{target}/listed",
            ROUTE_KEY_DDL,
            ROUTE_KEY,
            DataFrame.distinct,
            buckets,
        )
        self.new_routes = MergeOnReadTable(
            spark,
            f"{target}/new_routes",
            schema,
            ROUTE_KEY,
            _first_record_per_route,
            buckets,
        )

    def prepare(self) -> None:
        if not self.listed.exists():
            self.listed.append(self._routes.select(*ROUTE_KEY).dropna().distinct())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = list(ROUTE_KEY)
        sequence_key = struct("delivery_no", "record_id")
        with cached(
            _first_record_per_route(batch.dropna(subset=join_keys))
        ) as incoming:
            unmatched = incoming.join(
                self.listed.with_keys_of(incoming), join_keys, "left_anti"
            )
            existing = self.new_routes.with_keys_of(incoming).select(
                *join_keys, sequence_key.alias("reported")
            )
            upserts = unmatched.join(existing, join_keys, "left").filter(
                isnull("reported") | (sequence_key < col("reported"))
            )
            self.new_routes.append(upserts, batch_id)

    def result(self) -> DataFrame:
        return self.new_routes.read()


def _first_record_per_route(records: DataFrame) -> DataFrame:
    return top_n_per_group(
        records, 1, ROUTE_KEY, [asc("delivery_no"), asc("record_id")]
    ).drop("place")
