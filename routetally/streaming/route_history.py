"""Route version history with validity intervals (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from routetally.functions.times import MINUTE, period_index
from routetally.operators.records import latest_per_key
from routetally.schemas import ROUTE_KEY, ROUTE_KEY_DDL
from routetally.sinks.upsert_table import BUCKETS, MergeOnReadTable
from routetally.storage import cached
from routetally.streaming.job import StreamJob
from routetally.streaming.route_updates import is_incomplete

_TRACKED_COLUMNS = ("code_share", "stops", "equipment")
_TRACKED_COLUMNS_DDL = ", ".join(f"{name} string" for name in _TRACKED_COLUMNS)
_VERSION_COLUMNS = (*ROUTE_KEY, "valid_from", "valid_to", *_TRACKED_COLUMNS)


class RouteHistory(StreamJob):
    """Tracks changes to each route's code share, stops and equipment in the ``versions`` table.

    A version is valid from a record that changes the tracked columns until the next such record. Ties on
    event time go to the highest ``record_id``. An arbitrarily late record can split a version or move
    its start, so all records are retained in the ``records`` table. Each batch recomputes versions
    only for the routes it contains, and writes only the versions that changed.
    """

    columns = ("record_id", "event_ts", *ROUTE_KEY, *_TRACKED_COLUMNS)
    fixed = ("buckets",)

    def __init__(self, spark: SparkSession, target: str, buckets: int = BUCKETS):
        super().__init__(spark, target)
        self.buckets = buckets
        records_schema = f"{ROUTE_KEY_DDL}, event_ts timestamp, record_id long, {_TRACKED_COLUMNS_DDL}"
        validity_ddl = "valid_from timestamp, valid_to timestamp"
        versions_schema = f"{ROUTE_KEY_DDL}, {validity_ddl}, {_TRACKED_COLUMNS_DDL}, batch long, holds boolean"
        self.records = MergeOnReadTable(
            spark,
            f"{target}/records",
            records_schema,
            ROUTE_KEY,
            _deduplicate_by_route_and_time,
            buckets,
        )
        self.versions = MergeOnReadTable(
            spark,
            f"{target}/versions",
            versions_schema,
            ROUTE_KEY,
            _get_latest_version_states,
            buckets,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            _deduplicate_by_route_and_time(batch.filter(~is_incomplete()))
        ) as incoming:
            before = (
                self.versions.with_keys_of(incoming)
                .filter("holds")
                .select(*_VERSION_COLUMNS, lit(False).alias("holds"))
            )
            records = self.records.with_keys_of(incoming, as_if_appended=True)
            after = build_versions(records).withColumn("holds", lit(True))
            changed = _diff_versions(before, after) if self.versions.parts() else after
            self.versions.append(changed.withColumn("batch", lit(batch_id)), batch_id)
            self.records.append(incoming, batch_id)

    def result(self) -> DataFrame:
        return self.versions.read().filter("holds").select(*_VERSION_COLUMNS)

    def as_of(self, timestamp: Column) -> DataFrame:
        """Return the version of each route that was valid at ``timestamp``."""
        return self.result().filter(
            (col("valid_from") <= timestamp)
            & (isnull("valid_to") | (timestamp < col("valid_to")))
        )


def build_versions(records: DataFrame) -> DataFrame:
    """Build route versions from records that are unique by route and event time.

    Runs of identical tracked values are first collapsed within each minute. Only a minute's first and last
    runs can cross its boundaries, so only those are merged across minutes. This avoids sorting all of a
    high-volume route's records in one task.
    """
    tracked_values = struct(*_TRACKED_COLUMNS)
    minute_window = Window.partitionBy(*ROUTE_KEY, "minute").orderBy("event_ts")
    runs = (
        records.withColumn("minute", period_index(col("event_ts"), MINUTE))
        .withColumn("before", lag(tracked_values).over(minute_window))
        .filter(~tracked_values.eqNullSafe(col("before")))
        .withColumns(
            {
                "opens_minute": isnull("before"),
                "end": lead("event_ts").over(minute_window),
            }
        )
        .withColumn(
            "inside", when(~col("opens_minute") & isnotnull("end"), col("minute"))
        )
    )
    merge_window = Window.partitionBy(*ROUTE_KEY, "inside").orderBy("event_ts")
    is_continuation = col("opens_minute") & tracked_values.eqNullSafe(
        lag(tracked_values).over(merge_window)
    )
    return (
        runs.withColumns(
            {
                "is_new": ~is_continuation,
                "end": coalesce("end", lead("event_ts").over(merge_window)),
            }
        )
        .withColumn("version", count_if("is_new").over(merge_window))
        .groupBy(*ROUTE_KEY, "inside", "version", *_TRACKED_COLUMNS)
        .agg(
            F.min("event_ts").alias("valid_from"),
            max_by("end", "event_ts").alias("valid_to"),
        )
        .select(*_VERSION_COLUMNS)
    )


def _diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions present in exactly one input, each with that input's ``holds`` flag."""
    combined = (
        before.unionByName(after)
        .groupBy(*_VERSION_COLUMNS)
        .agg(count("*").alias("sides"), F.max("holds"))
    )
    return combined.filter("sides = 1").drop("sides").toDF(*_VERSION_COLUMNS, "holds")


def _deduplicate_by_route_and_time(records: DataFrame) -> DataFrame:
    return latest_per_key(records, [*ROUTE_KEY, "event_ts"], by=["record_id"])


def _get_latest_version_states(versions: DataFrame) -> DataFrame:
    """Return the most recently written row for each version. Rows where ``holds`` is false are tombstones."""
    return latest_per_key(versions, [*ROUTE_KEY, "valid_from"], by=["batch", "holds"])
