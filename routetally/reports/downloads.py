"""Parse and validate the raw lines of a downloaded route list, and compare it with the stored list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, size, when

from routetally.functions.routes import is_known, parse_stop_count
from routetally.functions.text import parse_csv_line, is_blank, trim_to_null
from routetally.operators.ranks import rank_all
from routetally.reports.popularity import airport_counts, airport_ranking_order
from routetally.schemas import AIRPORT_KEY, ROUTE_COLUMNS

ACCEPTED = "accepted"
BLANK_LINE = "blank"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into a route, producing the same values as the ingest job."""
    non_blank_lines = lines.filter(~is_blank(col("raw_line")))
    return non_blank_lines.select(
        parse_csv_line(col("raw_line")).alias("fields")
    ).select(*_route_field_columns())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count``, the parsed route columns and an ``outcome``: the first failed check, or ``ACCEPTED``."""
    line = col("raw_line")
    field_count = when(is_blank(line), 0).otherwise(size("fields")).alias("field_count")
    parsed = lines.withColumn("fields", parse_csv_line(line)).select(
        *lines.columns, field_count, *_route_field_columns()
    )
    return parsed.withColumn(
        "outcome",
        when(col("field_count") == 0, BLANK_LINE)
        .when(col("field_count") != len(ROUTE_COLUMNS), "wrong_field_count")
        .when(array(*ROUTE_COLUMNS) == lit(list(ROUTE_COLUMNS)), "header")
        .when(~is_known(col("source_airport")), "no_source")
        .when(~is_known(col("destination_airport")), "no_destination")
        .when(parse_stop_count(col("stops")).isNull(), "bad_stops")
        .otherwise(ACCEPTED),
    )


def route_changes(stored_routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between the stored list and a download, with both counts."""
    return (
        _union_route_lists(stored_routes, lines)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("old_copies"),
            count_if("is_new").alias("new_copies"),
        )
        .filter(col("old_copies") != col("new_copies"))
    )


def ranking_changes(stored_routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each airport's route count and rank in the stored list and in a download, or null where absent."""
    counts = airport_counts(_union_route_lists(stored_routes, lines), within=["is_new"])
    is_old, is_new = ~col("is_new"), col("is_new")
    return (
        rank_all(counts, airport_ranking_order(), groups=["is_new"])
        .groupBy(*AIRPORT_KEY)
        .agg(
            F.max(when(is_old, col("count_routes"))).alias("old_count"),
            F.max(when(is_new, col("count_routes"))).alias("new_count"),
            F.max(when(is_old, col("place"))).alias("old_place"),
            F.max(when(is_new, col("place"))).alias("new_place"),
        )
    )


def _route_field_columns() -> Sequence[Column]:
    return [
        trim_to_null(get("fields", position)).alias(name)
        for position, name in enumerate(ROUTE_COLUMNS)
    ]


def _union_route_lists(stored_routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Trim both lists the same way and union them, so a single aggregation can compare them without a join."""
    old_routes = stored_routes.select(
        *(trim_to_null(col(name)).alias(name) for name in ROUTE_COLUMNS)
    )
    return old_routes.withColumn("is_new", lit(False)).unionByName(
        parse_lines(lines).withColumn("is_new", lit(True))
    )
