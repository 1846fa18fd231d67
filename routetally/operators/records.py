"""Schema conformance, timestamp handling and deduplication for records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from routetally.functions.times import ntz_to_utc, format_utc
from routetally.operators.ranks import top_n_per_group


def conform_to_schema(
    df: DataFrame, schema: StructType, names_descending: bool = False
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    A missing column or an incompatible cast fails here, before any data is read. Columns are
    returned in schema order or, with ``names_descending``, sorted by name in descending order.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    names = sorted(schema.names, reverse=True) if names_descending else schema.names
    return df.to(StructType([schema[name] for name in names]))


def with_utc_timestamp(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Interpret ``timestamp_col`` as UTC if it was stored without a time zone."""
    if isinstance(df.schema[timestamp_col].dataType, TimestampNTZType):
        return df.withColumn(timestamp_col, ntz_to_utc(col(timestamp_col)))
    return df


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format every timestamp column as a UTC string with second precision, as used in reports."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: format_utc(col(name)) for name in timestamp_cols})


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to the ``by`` columns. Each task shuffles only one row per key."""
    return top_n_per_group(df, 1, keys, [desc(name) for name in by]).drop("place")
