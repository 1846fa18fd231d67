"""Export route data in the formats required by downstream jobs and tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routetally.functions.routes import (
    parse_equipment_types,
    is_code_share,
    null_if_unknown,
    parse_stop_count,
)
from routetally.operators.records import conform_to_schema
from routetally.reports.estimates import build_destination_sketches
from routetally.schemas import ROUTE_SCHEMA, ROUTE_COLUMNS
from routetally.sinks.csv import write_csv
from routetally.sources.csv import VERBATIM_OPTIONS, read_csv


def store_typed(routes: DataFrame, target: str) -> DataFrame:
    """Overwrite the Parquet table at ``target`` with typed, null-normalized routes and return it.

    Codes and ids remain strings. Invalid values become null rather than failing the job.
    """
    cleaned_routes = routes.select(
        *(null_if_unknown(col(name)).alias(name) for name in ROUTE_COLUMNS)
    )
    typed_routes = cleaned_routes.withColumns(
        {
            "is_code_share": is_code_share(col("code_share")),
            "stop_count": parse_stop_count(col("stops")),
            "equipment_types": parse_equipment_types(col("equipment")),
        }
    ).drop("code_share", "stops", "equipment")
    typed_routes.write.parquet(target, mode="overwrite")
    return routes.sparkSession.read.schema(typed_routes.schema).parquet(target)


def export_sorted_columns(
    rows: DataFrame, target: str, mode: str = "overwrite"
) -> DataFrame:
    """Export only a table's route columns as CSV, with the columns in descending name order.

    Fails before writing if a route column is missing. Returns the contents of ``target`` after the write.
    """
    routes = conform_to_schema(rows, ROUTE_SCHEMA, names_descending=True)
    write_csv(routes, target, mode)
    return read_csv(rows.sparkSession, target, routes.schema, **VERBATIM_OPTIONS)


def store_destination_summaries(feed: DataFrame, target: str) -> DataFrame:
    """Write per-airport destination sketches for the deliveries in ``feed`` and return all stored sketches.

    Partitions of other deliveries are preserved, so the job can run incrementally and is safe to rerun.
    """
    sketches = build_destination_sketches(feed)
    writer = sketches.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "delivery_no"
    )
    writer.parquet(target, mode="overwrite")
    return feed.sparkSession.read.schema(sketches.schema).parquet(target)
