"""Schemas of the records that the jobs read and write."""

import re

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Route columns, in the order in which they appear in route files.
ROUTE_COLUMNS = (
    "airline",
    "airline_id",
    "source_airport",
    "source_airport_id",
    "destination_airport",
    "destination_airport_id",
    "code_share",
    "stops",
    "equipment",
)

# Two-character marker for an unknown value in route data. It is a literal string, not a null.
UNKNOWN = "\\N"

# Composite key that identifies an airport in rankings, since neither code nor id is unique alone.
AIRPORT_KEY = ("source_airport", "source_airport_id")

# Natural key of a route: records that match on these columns describe the same route.
ROUTE_KEY = ("airline", "source_airport", "destination_airport")

WINDOW_COLUMNS = ("window_start", "window_end")

# The same columns as DDL fragments for building table schemas.
ROUTE_DDL = ", ".join(f"{name} string" for name in ROUTE_COLUMNS)
FEED_DDL = f"record_id long, delivery_no int, event_ts timestamp, {ROUTE_DDL}"
ROUTE_KEY_DDL = "airline string, source_airport string, destination_airport string"
AIRPORT_DDL = "source_airport string, source_airport_id string"
WINDOW_DDL = "window_start timestamp, window_end timestamp"


def to_camel_case(name: str) -> str:
    """Convert a column name to the camelCase that some consumers and senders use, e.g. ``sourceAirportId``."""
    return re.sub("_(.)", lambda match: match[1].upper(), name)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# All route fields are strings, to preserve leading zeros in ids such as 007.
ROUTE_SCHEMA = StructType(_string_fields(*ROUTE_COLUMNS))

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("delivery_no", IntegerType()),
        StructField("event_ts", TimestampType()),
        *ROUTE_SCHEMA.fields,
    ]
)

AIRPORT_COUNT_SCHEMA = StructType(
    [*_string_fields(*AIRPORT_KEY), StructField("count_routes", LongType())]
)

AIRPORT_WINDOW_COUNT_SCHEMA = StructType(
    [
        *_string_fields(*AIRPORT_KEY, *WINDOW_COLUMNS),
        StructField("count_routes", LongType()),
    ]
)
