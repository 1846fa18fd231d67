"""Base class for streaming jobs: startup, checkpointing and shutdown."""

import json
import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routetally.options import INTERVAL_SECONDS
from routetally.schemas import FEED_SCHEMA
from routetally.session import settings, shuffle_partitions
from routetally.sources.csv import detect_line_options, stream_csv
from routetally.sources.tables import file_stream_options, stream_parquet
from routetally.storage import Location, ManagedFile, passing_scratch, shared_folder
from routetally.streaming.state import state_defaults
from routetally.validation import OptionError, validate_integer

_LOG = logging.getLogger(__name__)

_JOB_METADATA_FILE = "_job.json"

# Starting a job temporarily overrides the session config, so only one job may start at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    All output is stored under ``target`` alongside the checkpoint, so the two stay in sync. A job
    restarted on the same target resumes from the checkpoint, provided the job class and the attributes
    listed in ``fixed``, which determine its state and table layout, are unchanged.

    A source is either the path to a folder of CSV files with headers matching ``source_schema``, or any
    streaming DataFrame with the job's ``columns``, such as the one returned by :meth:`read`.
    """

    source_schema: StructType = FEED_SCHEMA
    columns: tuple[str, ...] = tuple(FEED_SCHEMA.names)
    output_mode = "append"
    query_settings: Mapping[str, str | int | bool] = {}
    fixed: tuple[str, ...] = ()

    # Micro-batch size limit per shuffle partition, so little work is lost if the job stops during a backlog.
    batch_bytes_per_partition: int | None = 256 * 1024 * 1024

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.checkpoint = f"{target}/_checkpoint"
        self._csv_folders: dict[str, dict] = {}

    def read(
        self,
        folder: str,
        files_per_batch: int | None = None,
        batch_bytes: int | None = None,
        **options,
    ) -> DataFrame:
        """Stream the files in a folder, oldest first, using the given batch size or the job's default.

        ``options`` accepts ``parquet`` for Parquet input, ``camel_case`` for camel-case headers, and Spark reader options.
        """
        if (
            files_per_batch is None
            and batch_bytes is None
            and self.batch_bytes_per_partition
        ):
            batch_bytes = self.batch_bytes_per_partition * shuffle_partitions(
                self.spark
            )
        return self.open_files(
            folder, **file_stream_options(files_per_batch, batch_bytes), **options
        )

    def open_files(self, folder: str, parquet: bool = False, **options) -> DataFrame:
        if parquet:
            return stream_parquet(self.spark, folder, self.source_schema, **options)
        self._csv_folders[folder] = detect_line_options(self.spark, folder, nested=True)
        return stream_csv(self.spark, folder, self.source_schema, **options)

    def claim_target(self) -> None:
        """Write the job's metadata to the target, or raise ``OptionError`` if existing metadata differs."""
        metadata = json.dumps(
            {
                "job": type(self).__name__,
                **{name: str(getattr(self, name)) for name in self.fixed},
            }
        )
        folder = Location(self.spark, self.target)
        if not (folder / _JOB_METADATA_FILE).exists():
            ManagedFile(folder, _JOB_METADATA_FILE, metadata)
        elif (stored_metadata := (folder / _JOB_METADATA_FILE).read_text()) != metadata:
            raise OptionError(
                f"{self.target} was filled by {stored_metadata} and cannot be continued by {metadata}"
            )

    def prepare(self) -> None:
        """Run job-specific setup on every start, before the first micro-batch."""

    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return records

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write it to a table. Must be idempotent, as Spark may retry a batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, source: str | DataFrame, interval_seconds: int = INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start and return a query that polls for new input every ``interval_seconds`` until stopped."""
        validate_integer("interval", interval_seconds, minimum=0)
        return self._start(source, processingTime=f"{interval_seconds} seconds")

    def drain(self, source: str | DataFrame) -> DataFrame:
        """Process all currently available input, stop the query, and return the result."""
        query = self._start(source, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(self, source: str | DataFrame, **trigger) -> StreamingQuery:
        records = self.read(source) if isinstance(source, str) else source
        writer = self.transform(records.select(*self.columns)).writeStream
        writer = (
            writer.outputMode(self.output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
        )
        # A batch may need scratch space. Fail fast if it is unavailable, rather than hours into the run.
        shared_folder(self.spark)
        self.claim_target()
        self.prepare()
        # A query retains the session config it was started with.
        query_settings = {
            **state_defaults(records.sparkSession),
            # To support chained stateful operators, Spark filters late records using the previous batch's
            # watermark. These jobs have a single stateful operator, whose watermark must reflect all earlier batches.
            "spark.sql.streaming.statefulOperator.allowMultiple": False,
            # No job produces output for an empty micro-batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
            **self.query_settings,
        }
        with _START_LOCK, settings(records.sparkSession, query_settings):
            return writer.foreachBatch(self._write_and_log).start()

    def _write_and_log(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        for folder, initial_options in self._csv_folders.items():
            if (
                detect_line_options(self.spark, folder, nested=True).keys()
                - initial_options.keys()
            ):
                raise OptionError(
                    f"values in {folder} now hold line breaks; start the job again to read them whole"
                )
        with passing_scratch():
            self.write_batch(batch, batch_id)
        _LOG.info(
            "stored batch %d below %s in %.1f s",
            batch_id,
            self.target,
            time.monotonic() - start_time,
        )
