"""Streaming jobs with bounded state per window, regardless of the number of airports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, when

from routetally.functions.sketches import distinct_count_sketch, key_hash
from routetally.functions.times import Windows, period_index
from routetally.operators.counts import explode_windows, windowed_aggregate
from routetally.operators.ranks import descending_order, top_n_per_group
from routetally.options import SLIDING, TEN_MINUTES, TOP_N
from routetally.schemas import AIRPORT_KEY, AIRPORT_DDL
from routetally.sinks.upsert_table import UpsertTable
from routetally.streaming.job import StreamJob
from routetally.streaming.rankings import window_table
from routetally.validation import validate_integer

# Number of airports tracked per window. Bounds the estimation error to 1 / _SKETCH_SIZE of the window's records.
_SKETCH_SIZE = 1000

# Spark falls back to sort-based aggregation above 128 sketches per task. These are small enough for a higher limit.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 16_384}


class ApproximateWindowTop(StreamJob):
    """Maintains each window's busiest airports, with approximate counts, in the ``summaries`` table.

    Every batch is merged into a fixed-size Misra-Gries summary per window. An estimate is the number
    of records seen for an airport since it last entered the summary, so it never overcounts, and
    undercounts by at most 0.1% of the window's records. Late records are never dropped.
    """

    columns = ("event_ts", *AIRPORT_KEY)
    fixed = ("windows", "summary_size")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        windows: Windows = TEN_MINUTES,
        top_n: int = TOP_N,
    ):
        super().__init__(spark, target)
        self.windows = windows
        self.top_n = validate_integer("top_n", top_n)
        self.summary_size = max(_SKETCH_SIZE, top_n)
        schema = (
            f"window_start timestamp, {AIRPORT_DDL}, count_estimate long, lead long"
        )
        partition_expr = period_index(col("window_start"), windows.width)
        self.summaries = UpsertTable(
            spark, f"{target}/summaries", schema, partition_expr
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = explode_windows(
            batch_df, AIRPORT_KEY, "event_ts", self.windows
        ).groupBy("window_start", *AIRPORT_KEY)
        counts_df = grouped.agg(
            count("*").alias("count_estimate"), count("*").alias("lead")
        )
        self.summaries.merge(counts_df, self._merge_summaries, batch_id)

    def result(self) -> DataFrame:
        order = descending_order("count_estimate", AIRPORT_KEY)
        top_df = top_n_per_group(
            self.summaries.read(), self.top_n, ["window_start"], order
        )
        return top_df.select("window_start", "place", *AIRPORT_KEY, "count_estimate")

    def _merge_summaries(
        self, existing_df: DataFrame, counts_df: DataFrame
    ) -> DataFrame:
        """Keep each window's top airports by ``lead`` counter, then subtract the smallest if the summary is full."""
        sums = (F.sum(name).alias(name) for name in ("count_estimate", "lead"))
        merged_df = (
            existing_df.unionByName(counts_df)
            .groupBy("window_start", *AIRPORT_KEY)
            .agg(*sums)
        )
        top_df = top_n_per_group(
            merged_df,
            self.summary_size,
            ["window_start"],
            descending_order("lead", AIRPORT_KEY),
        )
        decrement = F.max(
            when(col("place") == self.summary_size, col("lead")).otherwise(0)
        )
        return top_df.withColumn(
            "lead", col("lead") - decrement.over(Window.partitionBy("window_start"))
        )


class ActiveAirports(StreamJob):
    """Maintains each window's record count and approximate distinct airport count in the ``activity`` table.

    Late records are never dropped unless ``delay_seconds`` sets a watermark to close and evict old windows.
    """

    columns = ("event_ts", *AIRPORT_KEY)
    output_mode = "update"
    query_settings = _SKETCH_AGG_CONF
    fixed = ("windows",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        windows: Windows = SLIDING,
        delay_seconds: int | None = None,
    ):
        super().__init__(spark, target)
        self.windows = windows
        self.delay_seconds = delay_seconds
        self.activity = window_table(
            spark,
            f"{target}/activity",
            "count_rows long, airports_estimate long",
            windows,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        aggregations = [
            count("*").alias("count_rows"),
            hll_sketch_estimate(distinct_count_sketch(col("airport"))).alias(
                "airports_estimate"
            ),
        ]
        airports_df = df.withColumn("airport", key_hash(AIRPORT_KEY))
        return windowed_aggregate(
            airports_df, [], "event_ts", self.windows, aggregations, self.delay_seconds
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.activity.upsert(batch_df, ["window_start"], batch_id)

    def result(self) -> DataFrame:
        return self.activity.read()
