"""Streaming jobs that maintain a small CSV ranking in ``report``, overwriting it after every batch.

They are suited to manual or scheduled runs with ``drain``. Late records are never dropped, so all
counts remain in streaming state and are re-ranked in every batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, current_timestamp
from pyspark.sql.types import StructType

from routetally.operators.counts import count_by
from routetally.operators.ranks import top_n
from routetally.operators.records import format_timestamps
from routetally.options import TOP_N, TWO_HOURS
from routetally.reports.popularity import airport_ranking_order
from routetally.reports.traffic import window_counts
from routetally.schemas import (
    AIRPORT_KEY,
    AIRPORT_COUNT_SCHEMA,
    AIRPORT_WINDOW_COUNT_SCHEMA,
    ROUTE_SCHEMA,
)
from routetally.sinks.csv import write_ranking
from routetally.sources.csv import VERBATIM_OPTIONS, read_csv
from routetally.sources.tables import empty_dataframe
from routetally.storage import Location
from routetally.streaming.job import StreamJob
from routetally.validation import validate_integer


class CsvReportJob(StreamJob):
    """Writes the first ``top_n`` rows of the running counts to a CSV report with schema ``report_schema``."""

    output_mode = "complete"
    report_schema: StructType

    def __init__(self, spark: SparkSession, target: str, top_n: int = TOP_N):
        super().__init__(spark, target)
        self.top_n = validate_integer("top_n", top_n)
        self.report = f"{target}/report"

    def order(self) -> list[Column]:
        """Return the report's sort order."""
        return airport_ranking_order()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_ranking(
            format_timestamps(top_n(batch_df, self.top_n, self.order())), self.report
        )

    def result(self) -> DataFrame:
        if not Location(self.spark, self.report).exists():
            return empty_dataframe(self.spark, self.report_schema)
        return read_csv(self.spark, self.report, self.report_schema, **VERBATIM_OPTIONS)


class AllTimeTopN(CsvReportJob):
    """Ranks airports by cumulative record count. Counts persist across runs, and each run reads only new files."""

    columns = AIRPORT_KEY
    report_schema = AIRPORT_COUNT_SCHEMA

    def transform(self, df: DataFrame) -> DataFrame:
        return count_by(df, AIRPORT_KEY, "count_routes")


class EarliestWindowsTop(CsvReportJob):
    """Counts records in two-hour ``event_ts`` windows, oldest window first, limited to ``top_n`` rows in total."""

    columns = ("event_ts", *AIRPORT_KEY)
    report_schema = AIRPORT_WINDOW_COUNT_SCHEMA

    def order(self) -> list[Column]:
        return [asc("window_start"), *airport_ranking_order()]

    def transform(self, df: DataFrame) -> DataFrame:
        return window_counts(df, TWO_HOURS)


class ProcessingTimeTopN(EarliestWindowsTop):
    """Windowed counts for route files without timestamps. Each row is assigned its batch's processing time."""

    source_schema = ROUTE_SCHEMA
    columns = AIRPORT_KEY

    def transform(self, df: DataFrame) -> DataFrame:
        return super().transform(df.withColumn("event_ts", current_timestamp()))
