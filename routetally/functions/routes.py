"""Column expressions for locating and parsing the route fields of a CSV line."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract_all,
    size,
    trim,
    try_element_at,
    when,
)

from routetally.functions.text import null_if_empty
from routetally.schemas import ROUTE_COLUMNS, UNKNOWN


def has_all_route_columns(
    header: Column, column_names: Sequence[str] = ROUTE_COLUMNS
) -> Column:
    """Return whether the header array contains each of ``column_names`` exactly once."""
    return reduce(
        and_,
        (size(array_remove(header, name)) == size(header) - 1 for name in column_names),
    )


def find_route_positions(
    header: Column, column_names: Sequence[str] = ROUTE_COLUMNS
) -> Column:
    """Return the 1-based position of each route column in the header array."""
    return array(*(array_position(header, name).cast("int") for name in column_names))


def extract_route_values(fields_col: str, positions_col: str) -> list[Column]:
    """Extract the route columns from a line's fields by position. Empty and missing values become null."""
    return [
        null_if_empty(try_element_at(fields_col, col(positions_col)[index])).alias(name)
        for index, name in enumerate(ROUTE_COLUMNS)
    ]


def is_known(value: Column) -> Column:
    """Return whether a value is neither null nor the ``UNKNOWN`` sentinel."""
    return value.isNotNull() & (value != UNKNOWN)


def null_if_unknown(value: Column) -> Column:
    """Trim spaces from a value, returning null if the result is empty or the ``UNKNOWN`` sentinel."""
    return nullif(null_if_empty(trim(value)), lit(UNKNOWN))


def is_code_share(code_share: Column) -> Column:
    """Return whether the route is a codeshare operated by another airline. Never null."""
    return coalesce(code_share.isin("Y", "y"), lit(False))


def parse_stop_count(stops: Column) -> Column:
    """Parse a stop count of one to nine digits, which cannot overflow an int. Any other value becomes null."""
    return when(stops.rlike(r"\A[0-9]{1,9}\z"), stops.try_cast("int"))


def parse_equipment_types(equipment: Column) -> Column:
    """Split the aircraft types on spaces and commas, preserving order and duplicates. Never null."""
    return regexp_extract_all(coalesce(equipment, lit("")), lit("[^ ,]+"), 0)
