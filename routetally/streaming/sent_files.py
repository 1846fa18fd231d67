"""Streaming counts over files submitted by senders, with header validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from routetally.operators.counts import count_by, sum_by
from routetally.reports.sent_files import STANDARD, parse_routes_with_rejects
from routetally.schemas import AIRPORT_KEY, AIRPORT_DDL
from routetally.sinks.batch_table import BatchTable
from routetally.sinks.upsert_table import BUCKETS, MergeOnReadTable
from routetally.sources.text import stream_small_files
from routetally.storage import cached
from routetally.streaming.job import StreamJob

_sum_counts = partial(sum_by, keys=AIRPORT_KEY, name="count_routes")


class SentFileCounts(StreamJob):
    """Maintains row counts per airport in the ``counts`` table, from files with the standard header.

    Any other header would map values to the wrong columns. Spark's CSV source could only fail on
    such a file, whereas this job records it in the ``refused`` table and continues.
    """

    columns = ("file_id", "file_name", "file_text")
    fixed = ("buckets",)

    def __init__(self, spark: SparkSession, target: str, buckets: int = BUCKETS):
        super().__init__(spark, target)
        self.buckets = buckets
        schema = f"{AIRPORT_DDL}, count_routes long"
        self.counts = MergeOnReadTable(
            spark, f"{target}/counts", schema, AIRPORT_KEY, _sum_counts, buckets
        )
        self.refused = BatchTable(
            spark,
            f"{target}/refused",
            "file_id string, file_name string, status string",
        )

    def open_files(self, folder: str, parquet: bool = False, **options) -> DataFrame:
        if parquet:
            return super().open_files(folder, parquet, **options)
        return stream_small_files(self.spark, folder, **options)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        file_metadata = struct(
            col("file_id").cast("string").alias("file_id"), "file_name", "status"
        )
        parsed = parse_routes_with_rejects(batch, [STANDARD])
        parsed = parsed.withColumn(
            "refusal", when(col("status") != STANDARD, file_metadata)
        )
        with cached(
            count_by(parsed, ["refusal", *AIRPORT_KEY], "count_routes")
        ) as batch_counts:
            self.refused.append(
                batch_counts.filter(isnotnull("refusal")).select("refusal.*"), batch_id
            )
            self.counts.append(batch_counts.filter(isnull("refusal")), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
