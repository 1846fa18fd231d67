"""Counts per key, overall and per time window.

These are all plain aggregations, so each task partially aggregates its rows before the shuffle
and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lead, struct

from routetally.functions.times import Windows, add_seconds
from routetally.operators.records import with_utc_timestamp
from routetally.validation import validate_integer

# Spark's watermark starts at 1970 and would drop earlier timestamps, so they are shifted forward by this offset.
_TWO_MILLENNIA_SECONDS = 2000 * 366 * 24 * 3600


def count_by(
    rows: DataFrame, keys: Sequence[str], name: str, counted: str | None = None
) -> DataFrame:
    """Count rows per key or, if ``counted`` is given, the non-null values in that column.

    Works on batch and streaming DataFrames. Null keys form their own group.
    """
    return rows.groupBy(*keys).agg(count(counted or "*").alias(name))


def sum_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Sum the partial counts in column ``name`` per key."""
    return rows.groupBy(*keys).agg(F.sum(name).alias(name))


def explode_windows(
    rows: DataFrame, keys: Sequence[str], time_col: str, windows: Windows
) -> DataFrame:
    """Return each row's keys, ``window_start`` and ``window_end``, once per window that contains the row."""
    return (
        with_utc_timestamp(rows, time_col)
        .select(*keys, windows.assign(time_col))
        .select(*keys, *_window_bounds())
    )


def windowed_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: Windows,
    aggregates: Sequence[Column],
    delay_seconds: int | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and window, dropping rows with a null timestamp.

    Returns the keys, ``window_start``, ``window_end`` and the aggregates. On a stream, ``delay_seconds``
    is the watermark delay: a window is finalized and its state evicted once the latest event time is
    that far past its end. Without a delay, every window stays open.
    """
    events = with_utc_timestamp(rows, time_col).filter(col(time_col).isNotNull())
    shift_seconds = 0
    if delay_seconds is not None:
        shift_seconds = _TWO_MILLENNIA_SECONDS // windows.slide * windows.slide
        events = events.withColumn(time_col, add_seconds(col(time_col), shift_seconds))
        events = events.withWatermark(
            time_col, f"{validate_integer('delay', delay_seconds, minimum=0)} seconds"
        )
    aggregated = events.groupBy(*keys, windows.assign(time_col)).agg(*aggregates)
    return aggregated.select(
        *keys, *_window_bounds(-shift_seconds), *aggregated.columns[-len(aggregates) :]
    )


def windowed_count(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: Windows,
    name: str,
    delay_seconds: int | None = None,
) -> DataFrame:
    """Count rows by key and window. See :func:`windowed_aggregate`."""
    return windowed_aggregate(
        rows, keys, time_col, windows, [count("*").alias(name)], delay_seconds
    )


def windowed_count_runs(
    rows: DataFrame, keys: Sequence[str], time_col: str, windows: Windows, name: str
) -> DataFrame:
    """Count rows in heavily overlapping windows without exploding each row into all of its windows.

    Returns the keys, ``first_window``, ``last_window`` and the key's count in every window whose index
    is in that range. A count changes only where rows enter or leave, so it is the running sum of those
    deltas. A key's count changes at most once per slide, regardless of how many rows it has.
    """
    range_counts = (
        with_utc_timestamp(rows, time_col)
        .filter(col(time_col).isNotNull())
        .groupBy(
            *keys,
            windows.first_holding(col(time_col)).alias("enters"),
            (windows.last_holding(col(time_col)) + 1).alias("leaves"),
        )
        .count()
    )
    entry_delta = struct(
        col("enters").alias("first_window"), col("count").alias("change")
    )
    exit_delta = struct(
        col("leaves").alias("first_window"), (-col("count")).alias("change")
    )
    window_spec = Window.partitionBy(*keys).orderBy("first_window")
    runs = range_counts.select(*keys, inline(array(entry_delta, exit_delta))).select(
        *keys,
        "first_window",
        (lead("first_window").over(window_spec) - 1).alias("last_window"),
        F.sum("change")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        .alias(name),
    )
    return runs.filter((col("last_window") >= col("first_window")) & (col(name) > 0))


def _window_bounds(shift_seconds: int = 0) -> list[Column]:
    bounds = {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
    return [
        (add_seconds(ts, shift_seconds) if shift_seconds else ts).alias(name)
        for name, ts in bounds.items()
    ]
