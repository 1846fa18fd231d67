"""Streaming jobs that compute results per feed delivery, independent of micro-batch boundaries.

Lateness is measured against the maximum event time of all earlier deliveries. Spark's watermark advances per batch
instead, and a batch may contain a backlog of many deliveries or only part of one. These jobs therefore assign each
record its own delivery's cutoff and persist open state in a table between batches.
"""

import json
from abc import abstractmethod
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from routetally.functions.literals import collection_literal
from routetally.storage import Location, ManagedFile
from routetally.streaming.job import StreamJob


@dataclass(frozen=True)
class Deliveries:
    """A batch's sorted delivery ``numbers``, and the maximum event time (``newest``) before each and after the last.

    A delivery's ``turn`` is its index in ``numbers``. Timestamps are in microseconds, or None until one has been seen.
    """

    numbers: list[int] = field(default_factory=list)
    newest: list[int | None] = field(default_factory=lambda: [None])

    def followed_by(self, max_ts_by_delivery: dict[int, int | None]) -> "Deliveries":
        """Return the next batch's delivery state. That batch may continue this batch's last delivery."""
        numbers = sorted(max_ts_by_delivery)
        running_max_ts = list(
            accumulate(
                [self.newest[-1], *map(max_ts_by_delivery.get, numbers)], _max_timestamp
            )
        )
        if numbers[:1] == self.numbers[-1:]:
            running_max_ts[0] = self.newest[-2]
        return Deliveries(numbers, running_max_ts)

    def turn_of(self, delivery_no: Column) -> Column:
        return (
            array_position(
                collection_literal(self.numbers, "array<int>"), delivery_no
            ).cast("int")
            - 1
        )

    def number_at(self, index: Column) -> Column:
        return collection_literal(self.numbers, "array<int>")[index]

    def newest_before(self, index: Column | int) -> Column:
        return timestamp_micros(collection_literal(self.newest, "array<long>")[index])


class DeliveryJob(StreamJob):
    """A job that processes each batch's deliveries in ``delivery_no`` order.

    A delivery may contain any number of files and span several batches, in which case its output is recomputed.
    Records whose number is null or lower than the latest delivery of an earlier batch are assigned to that delivery.
    """

    # File order is only known from the records, so a batch reads all new files unless the caller sets a limit.
    batch_bytes_per_partition = None

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._notes = Location(spark, f"{target}/_deliveries")
        self._own_notes: list[ManagedFile] = []

    @abstractmethod
    def write_deliveries(
        self, df: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        """Write a batch's records, which include the added ``delivery``, ``turn`` and ``newest_before`` columns."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries(
            **json.loads(
                (self._notes / str(batch_id - 1)).read_text() if batch_id else "{}"
            )
        )
        current_delivery = lit(max(deliveries.numbers, default=None)).cast("int")
        df = batch_df.withColumn(
            "delivery", coalesce(greatest("delivery_no", current_delivery), lit(0))
        )
        if max_ts_by_delivery := dict(
            df.groupBy("delivery").agg(unix_micros(F.max("event_ts"))).collect()
        ):
            deliveries = deliveries.followed_by(max_ts_by_delivery)
            df = df.withColumn("turn", deliveries.turn_of(col("delivery")))
            df = df.withColumn("newest_before", deliveries.newest_before(col("turn")))
            self.write_deliveries(df, deliveries, batch_id)
        if not (self._notes / str(batch_id)).exists():
            self._own_notes.append(
                ManagedFile(self._notes, str(batch_id), json.dumps(asdict(deliveries)))
            )
        if len(self._own_notes) > 2:
            self._own_notes.pop(0).remove()


def _max_timestamp(first: int | None, second: int | None) -> int | None:
    return max((ts for ts in (first, second) if ts is not None), default=None)
