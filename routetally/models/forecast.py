"""Forecast each airport's traffic from its own seasonal pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from routetally.functions.times import MINUTE, period_index
from routetally.operators.counts import count_by
from routetally.schemas import AIRPORT_KEY
from routetally.validation import validate_integer

# A slot's peak count is capped at this many Poisson standard deviations above the mean of its other counts.
_SURGE_DEVIATIONS = 3

# Record count at which an airport's seasonal pattern and its overall mean get equal weight.
_SHRINKAGE_RECORDS = 6


def backtest(
    feed: DataFrame, window_seconds: int = 5 * MINUTE, cycle: int = 6
) -> DataFrame:
    """Forecast the feed's last ``cycle`` windows from the earlier ones and return forecasts with actual counts.

    Traffic is assumed to repeat every ``cycle`` windows. An airport's forecast for a window is its mean
    in the same slot of earlier cycles, with a one-off spike capped. The fewer records the airport has,
    the more this is shrunk towards its mean over all slots. Airports without earlier records have no
    forecast. Fitting uses only aggregations, so no airport's time series is ever collected.
    """
    validate_integer("window", window_seconds)
    validate_integer("cycle", cycle)
    window_no = col("window_no")
    count = col("count_routes")
    events = feed.filter(col("event_ts").isNotNull())
    events = events.withColumn(
        "window_no", period_index(col("event_ts"), window_seconds)
    )
    first_window, last_window = (
        events.agg(F.min(window_no), F.max(window_no)).fillna(0).first()
    )
    holdout_start = last_window - cycle + 1

    train_count = when(window_no < holdout_start, count).otherwise(0)

    def aggregate_slot(target_window):
        slot_count = when(
            pmod(window_no - target_window, cycle) == 0, train_count
        ).otherwise(0)
        return struct(
            lit(target_window).cast("long").alias("window_no"),
            F.sum(when(window_no == target_window, count).otherwise(0)).alias(
                "count_routes"
            ),
            F.sum(slot_count).alias("slot_total"),
            F.max(slot_count).alias("slot_peak"),
            lit(max(0, (target_window - first_window) // cycle)).alias("cycles"),
        )

    slot_stats = (
        count_by(events, [*AIRPORT_KEY, "window_no"], "count_routes")
        .groupBy(*AIRPORT_KEY)
        .agg(
            F.sum(train_count).alias("records"),
            array(*map(aggregate_slot, range(holdout_start, last_window + 1))).alias(
                "slots"
            ),
        )
        .filter(col("records") > 0)
        .select(*AIRPORT_KEY, "records", inline("slots"))
    )

    records = col("records")
    cycles = col("cycles")
    peak = col("slot_peak")
    overall_mean = records / max(1, holdout_start - first_window)
    non_peak_total = col("slot_total") - peak
    non_peak_mean = when(cycles > 1, non_peak_total / (cycles - 1))
    capped_peak = least(
        peak, non_peak_mean + _SURGE_DEVIATIONS * sqrt(non_peak_mean + 1)
    )
    slot_mean = coalesce(try_divide(non_peak_total + capped_peak, cycles), overall_mean)
    seasonal_weight = records / (records + _SHRINKAGE_RECORDS)
    return slot_stats.select(
        *AIRPORT_KEY,
        timestamp_seconds(window_no * window_seconds).alias("window_start"),
        count,
        (seasonal_weight * slot_mean + (1 - seasonal_weight) * overall_mean).alias(
            "forecast"
        ),
    )
