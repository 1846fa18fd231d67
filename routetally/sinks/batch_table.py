"""An append-only table for streaming output."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from routetally.session import settings
from routetally.sources.tables import read_or_empty
from routetally.storage import Location, OwnFolder, force_evaluation

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class BatchTable:
    """A table with one partition directory per micro-batch. ``schema`` is a DDL string.

    Each partition is written to a hidden staging directory, committed atomically by a rename, and
    never modified. Appends are idempotent: a batch that Spark replays after a failure writes nothing
    if its partition already exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        **options,
    ):
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, batch_id long"
        self._format = file_format
        self._options = options

    def append(self, df: DataFrame, batch_id: int, split_by: str | None = None) -> None:
        """Write one micro-batch, optionally subpartitioned by the ``split_by`` column."""
        batch_dir = Location(self.spark, f"{self.path}/batch_id={batch_id}")
        if batch_dir.exists():
            force_evaluation(df)
            return
        with OwnFolder(
            self.spark, self.path, "_draft"
        ).removed_on_failure() as staging_dir:
            # Stateful streaming disables AQE, so a small batch would otherwise be written as many tiny files.
            with settings(
                df.sparkSession,
                {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                df.write.save(
                    staging_dir.path, self._format, "append", split_by, **self._options
                )
            staging_dir.move_to(batch_dir)

    def read_with_batch_id(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path, self._schema, self._format, **self._options
        )

    def read(self) -> DataFrame:
        return self.read_with_batch_id().drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        path = f"{self.path}/batch_id={batch_id}"
        return read_or_empty(
            self.spark, path, self._schema, self._format, **self._options
        ).drop("batch_id")

    def read_latest(self, split_by: str) -> DataFrame:
        """For each value of the integer partition column ``split_by``, read the latest batch that wrote to it."""
        df = self.read_with_batch_id()
        partitions = {
            re.search(rf"batch_id=(\d+)/{split_by}=(-?\d+)/[^/]+$", path).groups()
            for path in df.inputFiles()
        }
        latest_batch_by_value = {
            value: batch
            for batch, value in sorted(
                partitions, key=lambda partition: int(partition[0])
            )
        }
        stale_partitions = [
            f"{batch}/{value}"
            for batch, value in partitions
            if batch != latest_batch_by_value[value]
        ]
        latest_df = df.filter(
            ~concat_ws("/", "batch_id", split_by).isin(stale_partitions)
        )
        return latest_df.select(*StructType.fromDDL(self._schema).names).drop(
            "batch_id"
        )
