"""Time window and UTC formatting helpers, all independent of the session time zone."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    greatest,
    least,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)

from routetally.validation import OptionError, validate_integer

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(_NTZ_EPOCH)).cast(
        "string"
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_NTZ_EPOCH)).cast("decimal(18,6)"))


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned, end-exclusive windows of ``width`` seconds that start every ``slide`` seconds.

    The window with index ``k`` starts ``k * slide`` seconds after the epoch.
    """

    width: int
    slide: int

    def __post_init__(self):
        validate_integer("window", self.width)
        validate_integer("slide", self.slide)
        if self.slide > self.width:
            raise OptionError(
                f"slide ({self.slide}) must not exceed window ({self.width})"
            )

    @classmethod
    def tumbling(cls, width: int) -> "Windows":
        """Create contiguous, non-overlapping windows of ``width`` seconds."""
        return cls(width, width)

    @property
    def most_holding(self) -> int:
        """The maximum number of windows that can contain a single timestamp."""
        return math.ceil(self.width / self.slide)

    def assign(self, time_col: str) -> Column:
        """Return a grouping column that assigns each row to every window containing its timestamp."""
        return window(time_col, f"{self.width} seconds", f"{self.slide} seconds")

    def bounds(self, window_index: Column) -> list[Column]:
        """Return the ``window_start`` and ``window_end`` columns for a window index."""
        return [
            timestamp_seconds(window_index * self.slide).alias("window_start"),
            timestamp_seconds(window_index * self.slide + self.width).alias(
                "window_end"
            ),
        ]

    def first_holding(self, timestamp: Column) -> Column:
        """Return the index of the earliest window containing ``timestamp``; all earlier windows have ended by then."""
        return period_index(add_seconds(timestamp, -self.width), self.slide) + 1

    def last_holding(self, timestamp: Column) -> Column:
        """Return the index of the latest window containing ``timestamp``."""
        return period_index(timestamp, self.slide)

    def count_holding(self, timestamp: Column) -> Column:
        """Count the windows containing ``timestamp``."""
        return self.last_holding(timestamp) - self.first_holding(timestamp) + 1

    def count_closed(self, timestamp: Column, cutoff: Column) -> Column:
        """Count the windows containing ``timestamp`` that end at or before ``cutoff``. Returns 0 if either is null."""
        windows_behind = greatest(
            self.first_holding(cutoff) - self.first_holding(timestamp), lit(0)
        )
        return least(windows_behind, self.count_holding(timestamp))
