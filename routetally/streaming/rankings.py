"""Per-window rankings that accept arbitrarily late records, stored in the ``rankings`` table.

The results do not depend on how the input is split into batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from routetally.functions.times import Windows, period_index
from routetally.operators.counts import sum_by, windowed_count
from routetally.operators.ranks import descending_order, top_n_per_group
from routetally.operators.records import format_timestamps
from routetally.options import TEN_MINUTES, TOP_N, TWO_HOURS
from routetally.schemas import AIRPORT_KEY, WINDOW_COLUMNS, WINDOW_DDL
from routetally.sinks.upsert_table import UpsertTable
from routetally.storage import cached
from routetally.streaming.job import StreamJob
from routetally.validation import validate_integer

# These tables have few rows per window, so one partition can hold many windows.
_WINDOWS_PER_PARTITION = 360


def window_table(
    spark: SparkSession, path: str, columns_ddl: str, windows: Windows
) -> UpsertTable:
    """Return a table sized for a few rows per window, with the window bounds followed by ``columns_ddl``."""
    partition_key = period_index(
        col("window_start"), _WINDOWS_PER_PARTITION * windows.slide
    )
    return UpsertTable(spark, path, f"{WINDOW_DDL}, {columns_ddl}", partition_key)


class WindowRankings(StreamJob):
    """Ranks the ``top_n`` most frequent values of the string columns ``keys`` in each window of any stream.

    By default, every count stays in the state store. Long-running jobs should set ``delay_seconds``,
    a watermark delay that evicts old windows at the cost of dropping records later than that.
    """

    output_mode = "update"
    fixed = ("windows", "top_n", "columns")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        windows: Windows,
        top_n: int = TOP_N,
        keys: Sequence[str] = AIRPORT_KEY,
        time: str = "event_ts",
        count: str = "count_routes",
        delay_seconds: int | None = None,
    ):
        super().__init__(spark, target)
        self.windows = windows
        self.delay_seconds = delay_seconds
        self.top_n = validate_integer("top_n", top_n)
        self.keys = keys
        self.time = time
        self.count = count
        self.columns = (time, *keys)
        columns_ddl = ", ".join(
            ["place int", *(f"`{key}` string" for key in keys), f"`{count}` long"]
        )
        self.rankings = window_table(spark, f"{target}/rankings", columns_ddl, windows)

    def transform(self, records: DataFrame) -> DataFrame:
        return windowed_count(
            records, self.keys, self.time, self.windows, self.count, self.delay_seconds
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rankings.merge(self._best(batch), self._best_of_both, batch_id)

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _best(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts,
            self.top_n,
            ["window_start"],
            descending_order(self.count, self.keys),
        )

    def _best_of_both(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge and re-rank the existing top N and the top N updates. Counts only increase, so no other key can qualify."""
        latest = (
            existing.unionByName(updates)
            .groupBy(*WINDOW_COLUMNS, *self.keys)
            .agg(F.max(self.count).alias(self.count))
        )
        return self._best(latest)


class LiveLeaderboard(WindowRankings):
    """Exposes the top airports per window as a session-scoped temporary view named by ``view``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        view: str = "leaderboard",
        windows: Windows = TWO_HOURS,
        top_n: int = 3,
    ):
        super().__init__(spark, target, windows, top_n)
        self.view = view
        self._publish()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        self._publish()

    def result(self) -> DataFrame:
        return self.spark.table(self.view)

    def _publish(self) -> None:
        count_text = col(self.count).cast("string").alias("count_text")
        leaderboard = format_timestamps(self.rankings.read()).select(
            *WINDOW_COLUMNS, "place", *AIRPORT_KEY, count_text
        )
        leaderboard.createOrReplaceTempView(self.view)


class CountryRankings(WindowRankings):
    """Ranks the busiest countries per window. Records whose airport id is not in ``airports`` get a null country.

    Once the airport table is too large to broadcast, joining the stream directly would be skewed, with all
    of a hub's records in one task. Each batch is therefore pre-aggregated by id before the lookup, and the
    running totals per country are kept in the ``counts`` table instead of the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        airports: DataFrame,
        windows: Windows = TEN_MINUTES,
        top_n: int = TOP_N,
    ):
        super().__init__(spark, target, windows, top_n, keys=["country"])
        self.columns = ("event_ts", "source_airport_id")
        self.countries = airports.select(
            col("airport_id").alias("source_airport_id"), "country"
        )
        self.counts = window_table(
            spark, f"{target}/counts", "country string, count_routes long", windows
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return records

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        airport_counts = windowed_count(
            batch, ["source_airport_id"], "event_ts", self.windows, "count_routes"
        )
        keys = [*WINDOW_COLUMNS, "country"]
        country_counts = sum_by(
            airport_counts.join(self.countries, "source_airport_id", "left"),
            keys,
            "count_routes",
        )
        with cached(country_counts):
            self.counts.add(country_counts, keys, "count_routes", batch_id)
            totals = self.counts.read(self.counts.slices_of(country_counts))
            super().write_batch(
                totals.join(country_counts, "window_start", "left_semi"), batch_id
            )
