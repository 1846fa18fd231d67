"""Replay a stored feed through streaming jobs to rebuild their tables or try different options."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routetally.session import settings
from routetally.sinks.csv import write_csv
from routetally.sources.csv import LINE_BREAK_MARKERS, stream_csv
from routetally.sources.tables import stream_parquet
from routetally.storage import UNSORTED_WRITE, ScratchFolder
from routetally.streaming.job import StreamJob


class Replay(AbstractContextManager):
    """Replays the deliveries of a stored feed as a stream, in ``delivery_no`` order.

    A single shuffle-free pass stages each delivery in its own scratch folder, using as many files as
    needed. A delivery is released by renaming its folder into ``folder``, which ``stream`` reads from.
    Shared storage must therefore support atomic folder renames, as streaming checkpoints also require.
    The staged copy is deleted when the context manager exits.
    """

    def __init__(self, feed: DataFrame, as_csv: bool = False):
        spark = feed.sparkSession
        self._copy = ScratchFolder(spark, "replay")
        self._waiting, self._arrived = self._copy / "waiting", self._copy / "arrived"
        self._arrived.make_folder()
        self.folder = self._arrived.path
        by_delivery = feed.withColumn("delivery", col("delivery_no"))
        if as_csv:
            with settings(spark, UNSORTED_WRITE):
                write_csv(by_delivery, self._waiting.path, split_by="delivery")
            for marker in set(LINE_BREAK_MARKERS.values()).intersection(
                self._waiting.names()
            ):
                (self._waiting / marker).move_to(self._arrived / marker)
            self.stream = stream_csv(spark, self.folder, feed.schema)
        else:
            with settings(spark, UNSORTED_WRITE):
                by_delivery.write.partitionBy("delivery").parquet(self._waiting.path)
            self.stream = stream_parquet(spark, self.folder, feed.schema)

    def __exit__(self, *exc_info) -> None:
        self._copy.remove()

    def waiting(self) -> list[int]:
        """Return the pending delivery numbers in ascending order."""
        names = self._waiting.names()
        return sorted(
            int(name.removeprefix("delivery="))
            for name in names
            if name.startswith("delivery=")
        )

    def deliver(self, *deliveries: int) -> None:
        """Move the deliveries with the given numbers into the stream's input folder."""
        for name in (f"delivery={delivery_no}" for delivery_no in deliveries):
            (self._waiting / name).move_to(self._arrived / name)

    def play(
        self, job: StreamJob, deliveries: Sequence[int] | None = None
    ) -> DataFrame:
        """Start a job, run one micro-batch for each of ``deliveries`` (default: all pending), then stop it."""
        query = job.start(self.stream, interval_seconds=0)
        try:
            query.processAllAvailable()
            for delivery_no in self.waiting() if deliveries is None else deliveries:
                self.deliver(delivery_no)
                query.processAllAvailable()
        finally:
            query.stop()
        return job.result()


def replay(job: StreamJob, feed: DataFrame, as_csv: bool = False) -> DataFrame:
    """Replay an entire stored feed through a job and return its result. Only the required columns are staged."""
    with Replay(
        feed.select(*dict.fromkeys(("delivery_no", *job.columns))), as_csv
    ) as replayer:
        return replayer.play(job)
