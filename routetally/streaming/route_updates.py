"""Streaming jobs that upsert records into a route list and rank its airports.

A route's latest record replaces all of its existing rows. The latest record has the highest ``event_ts``, then
``record_id``, regardless of arrival order. Records with a null event time or route key column are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from routetally.operators.counts import count_by
from routetally.operators.joins import measure_skew
from routetally.operators.ranks import top_n_per_group
from routetally.operators.records import latest_per_key, conform_to_schema
from routetally.options import TOP_N
from routetally.reports.popularity import airport_ranking_order
from routetally.schemas import (
    AIRPORT_KEY,
    AIRPORT_DDL,
    FEED_DDL,
    ROUTE_SCHEMA,
    ROUTE_COLUMNS,
    ROUTE_DDL,
    ROUTE_KEY,
    ROUTE_KEY_DDL,
)
from routetally.sinks.batch_table import BatchTable
from routetally.sinks.csv import write_ranking
from routetally.sinks.upsert_table import BUCKETS, MergeOnReadTable
from routetally.storage import materialize
from routetally.streaming.deliveries import Deliveries, DeliveryJob
from routetally.streaming.job import StreamJob
from routetally.validation import validate_integer

_SEQUENCE_COLUMNS = ("event_ts", "record_id")
_SEQUENCE_DDL = "event_ts timestamp, record_id long"
_COUNT_COLUMNS = ("count_rows", "count_routes")


def is_incomplete() -> Column:
    """Return whether ``event_ts`` or any route key column is null."""
    return greatest(*(isnull(name) for name in ("event_ts", *ROUTE_KEY)))


class RouteListUpdates(StreamJob):
    """Upserts each route's latest record into the ``routes`` table.

    The table is seeded from the given ``routes``. Records with a null event time or route key
    column are written to the ``quarantine`` table.
    """

    fixed = ("buckets",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        routes: DataFrame,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, target)
        self.buckets = buckets
        self.routes = MergeOnReadTable(
            spark,
            f"{target}/routes",
            f"{ROUTE_DDL}, {_SEQUENCE_DDL}",
            ROUTE_KEY,
            _current,
            buckets,
        )
        self.quarantine = BatchTable(spark, f"{target}/quarantine", FEED_DDL)
        self._starting_list = conform_to_schema(routes, ROUTE_SCHEMA)

    def prepare(self) -> None:
        if not self.routes.exists():
            self.routes.append(_with_null_sequence_columns(self._starting_list))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.filter(is_incomplete()), batch_id)
        self.routes.append(
            latest_per_key(
                batch.filter(~is_incomplete()), ROUTE_KEY, _SEQUENCE_COLUMNS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.routes.read().select(*ROUTE_COLUMNS, "record_id")


class CurrentListRanking(DeliveryJob):
    """Writes the route list's current top airports to the CSV ``report`` and per-delivery snapshots to ``rankings``.

    A record can move a route to another airport id, so counts can also decrease. Counts are maintained
    incrementally: each batch looks up only its own routes in ``routes`` and appends the deltas to ``counts``.
    """

    columns = ("delivery_no", *_SEQUENCE_COLUMNS, *ROUTE_KEY, "source_airport_id")
    fixed = ("buckets",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        routes: DataFrame,
        top_n: int = TOP_N,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, target)
        self.top_n = validate_integer("top_n", top_n)
        self.buckets = buckets
        self.report = f"{target}/report"
        self._starting_list = routes
        routes_schema = (
            f"{ROUTE_KEY_DDL}, source_airport_id string, {_SEQUENCE_DDL}, copies long"
        )
        counts_schema = f"{AIRPORT_DDL}, count_rows long, count_routes long"
        rankings_schema = (
            f"delivery_no int, place int, {AIRPORT_DDL}, count_routes long"
        )
        self.routes = MergeOnReadTable(
            spark,
            f"{target}/routes",
            routes_schema,
            ROUTE_KEY,
            _current,
            buckets,
            fold_rereads=True,
        )
        self.counts = MergeOnReadTable(
            spark, f"{target}/counts", counts_schema, AIRPORT_KEY, _sum_counts, buckets
        )
        self.rankings = BatchTable(spark, f"{target}/rankings", rankings_schema)

    def prepare(self) -> None:
        if not self.counts.exists():
            row_count = count("*").alias("count_rows")
            route_count = count("destination_airport").alias("count_routes")
            self.counts.append(
                self._starting_list.groupBy(*AIRPORT_KEY).agg(row_count, route_count)
            )
        if not self.routes.exists():
            keyed_routes = self._starting_list.dropna(subset=list(ROUTE_KEY))
            self.routes.append(
                _with_null_sequence_columns(
                    count_by(keyed_routes, [*ROUTE_KEY, "source_airport_id"], "copies")
                )
            )

    def write_deliveries(
        self, records: DataFrame, deliveries: Deliveries, batch_id: int
    ) -> None:
        valid_records = records.filter(~is_incomplete()).select(
            "turn", *ROUTE_KEY, "source_airport_id", *_SEQUENCE_COLUMNS
        )
        updates = latest_per_key(valid_records, ["turn", *ROUTE_KEY], _SEQUENCE_COLUMNS)
        updates = materialize(updates.withColumn("copies", lit(1)), "newest")
        latest_per_route = materialize(
            latest_per_key(updates.drop("turn"), ROUTE_KEY, _SEQUENCE_COLUMNS),
            "per-route",
        )
        deltas = materialize(
            _compute_count_deltas(
                self.routes.with_keys_of(latest_per_route, is_key_list=True), updates
            ),
            "changes",
        )

        # Write each table before the tables it is derived from, so a retried batch reads unchanged inputs.
        initial_counts = self.counts.read().withColumn("turn", lit(0))
        top_airports = _top_airports_per_turn(
            initial_counts.unionByName(deltas), len(deliveries.numbers), self.top_n
        )
        top_airports = top_airports.select(
            deliveries.number_at(col("turn")).alias("delivery_no"),
            "place",
            *AIRPORT_KEY,
            "count_routes",
        )
        self.rankings.append(top_airports, batch_id, split_by="delivery_no")
        self.counts.append(_sum_counts(deltas), batch_id)
        self.routes.append(latest_per_route, batch_id)
        latest_ranking = self.rankings.read_batch(batch_id).filter(
            col("delivery_no") == deliveries.numbers[-1]
        )
        write_ranking(latest_ranking.drop("delivery_no"), self.report)

    def result(self) -> DataFrame:
        return self.rankings.read_latest("delivery_no")


def _with_null_sequence_columns(routes: DataFrame) -> DataFrame:
    return routes.withColumns({name: lit(None) for name in _SEQUENCE_COLUMNS})


def _current(rows: DataFrame) -> DataFrame:
    """Return each route's latest record, falling back to its seed rows if it has no updates."""
    seed_rows = rows.filter(isnull("event_ts"))
    updates = latest_per_key(
        rows.dropna(subset="event_ts"), ROUTE_KEY, _SEQUENCE_COLUMNS
    )
    # The seed data may contain any number of duplicates. A position-based row id lets the join spread them across tasks.
    indexed = seed_rows.withColumn("position", monotonically_increasing_id())
    unchanged = measure_skew(seed_rows, ROUTE_KEY).join(
        indexed, updates.select(*ROUTE_KEY), ROUTE_KEY, "left_anti"
    )
    return unchanged.drop("position").unionByName(updates)


def _sum_counts(counts: DataFrame, *more_keys: str) -> DataFrame:
    return counts.groupBy(*more_keys, *AIRPORT_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _compute_count_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute airport count deltas per delivery (indexed by ``turn``) from each delivery's latest record per route."""
    sequence_key = struct(*_SEQUENCE_COLUMNS)
    delivery_index = col("turn")
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("turn")
    rows = existing.withColumn("turn", lit(-1)).unionByName(updates)
    effective_rows = rows.withColumn(
        "newest_yet", F.max(sequence_key).over(route_window)
    ).filter(sequence_key == col("newest_yet"))
    lookahead_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(delivery_index.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    intervals = effective_rows.withColumn(
        "until", F.min(delivery_index).over(lookahead_window)
    )
    increment = struct(delivery_index, col("copies").alias("change"))
    decrement = struct(col("until").alias("turn"), (-col("copies")).alias("change"))
    deltas = intervals.select(*AIRPORT_KEY, inline(array(increment, decrement))).filter(
        delivery_index >= 0
    )
    return _sum_counts(
        deltas.withColumns({name: col("change") for name in _COUNT_COLUMNS}), "turn"
    )


def _top_airports_per_turn(deltas: DataFrame, num_deliveries: int, n: int) -> DataFrame:
    """Return the top ``n`` airports with at least one row after each delivery, using running totals of ``deltas``."""
    airport_window = Window.partitionBy(*AIRPORT_KEY).orderBy("turn")
    running_totals = {name: F.sum(name).over(airport_window) for name in _COUNT_COLUMNS}
    intervals = _sum_counts(deltas, "turn").withColumns(
        {
            **running_totals,
            "last": lead("turn", default=num_deliveries).over(airport_window) - 1,
        }
    )
    # Among counts valid for the same range of deliveries, only the top n can rank, so prune the rest before exploding.
    candidates = top_n_per_group(
        intervals.filter("count_rows > 0"), n, ["turn", "last"], airport_ranking_order()
    )
    per_delivery = candidates.select(
        explode(sequence("turn", "last")).alias("turn"), *AIRPORT_KEY, "count_routes"
    )
    return top_n_per_group(per_delivery, n, ["turn"], airport_ranking_order())
