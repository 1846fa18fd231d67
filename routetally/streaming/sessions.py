"""Sessionization of airport activity by inactivity gap."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sequence

from routetally.functions.times import HOUR, MINUTE, period_index, add_seconds
from routetally.operators.joins import null_safe_join
from routetally.operators.spans import merge_spans, preaggregate_spans
from routetally.schemas import AIRPORT_KEY, AIRPORT_DDL
from routetally.sinks.upsert_table import UpsertTable
from routetally.storage import materialize
from routetally.streaming.job import StreamJob
from routetally.validation import validate_integer


class AirportSessions(StreamJob):
    """Maintains each airport's sessions in the ``sessions`` table. A gap longer than ``gap_seconds`` ends a session.

    An arbitrarily late record can merge two existing sessions. Spark's built-in session windows would
    have to keep all sessions in state and emit them in every batch. Instead, sessions are stored in a
    table partitioned by end hour, and each batch rewrites only the partitions with sessions near its records.
    """

    columns = ("event_ts", *AIRPORT_KEY)
    fixed = ("gap_seconds",)

    def __init__(self, spark: SparkSession, target: str, gap_seconds: int = MINUTE):
        super().__init__(spark, target)
        self.gap_seconds = validate_integer("gap", gap_seconds)
        schema = (
            f"{AIRPORT_DDL}, first_ts timestamp, last_ts timestamp, count_routes long"
        )
        self.sessions = UpsertTable(
            spark, f"{target}/sessions", schema, period_index(col("last_ts"), HOUR)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spans = preaggregate_spans(
            batch, AIRPORT_KEY, "event_ts", self.gap_seconds, "count_routes"
        )
        self.sessions.merge(
            spans, self._join_sessions, batch_id, reach=self._hours_touched
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _hours_touched(self, spans: DataFrame) -> set[str]:
        """Return the hourly partitions to rewrite.

        These are the spans' end hours, plus the partitions of existing sessions that, when padded by the
        gap, overlap an hour in which a span for the same airport starts or ends.
        """
        boundary_hours = array(
            *(period_index(col(name), HOUR) for name in ("first_ts", "last_ts"))
        )
        active_hours = materialize(
            spans.select(
                *AIRPORT_KEY, explode(boundary_hours).alias("hour")
            ).distinct(),
            "hours",
        )
        span_partitions = self.sessions.slices_of(spans)
        min_hour = min(map(int, span_partitions), default=math.inf) - math.ceil(
            2 * self.gap_seconds / HOUR
        )
        candidates = self.sessions.read(
            {hour for hour in self.sessions.parts() if int(hour) >= min_hour}
            - span_partitions
        )
        padded_bounds = (
            add_seconds(col("first_ts"), -self.gap_seconds),
            add_seconds(col("last_ts"), self.gap_seconds),
        )
        session_hours = candidates.withColumn(
            "hour", explode(sequence(*(period_index(ts, HOUR) for ts in padded_bounds)))
        )
        return span_partitions | self.sessions.slices_of(
            null_safe_join(
                session_hours, active_hours, [*AIRPORT_KEY, "hour"], "left_semi"
            )
        )

    def _join_sessions(self, existing: DataFrame, spans: DataFrame) -> DataFrame:
        return merge_spans(
            existing.unionByName(spans), AIRPORT_KEY, self.gap_seconds, "count_routes"
        )
