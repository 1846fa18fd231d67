"""Airport traffic over time, recomputed from a stored feed.

Every record with a non-null ``event_ts`` is counted, including late records and those without a
destination. Records are pre-aggregated by airport and window, so even a hub has at most one row
per window in any per-airport sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from routetally.functions.times import (
    HOUR,
    MINUTE,
    Windows,
    floor_div,
    period_index,
    add_seconds,
)
from routetally.operators.counts import (
    count_by,
    sum_by,
    windowed_count,
    windowed_count_runs,
)
from routetally.operators.joins import null_safe_join, measure_skew
from routetally.operators.ranks import top_n, top_n_per_group
from routetally.options import SLIDING, TOP_N
from routetally.reports.popularity import airport_ranking_order
from routetally.schemas import AIRPORT_KEY, WINDOW_COLUMNS
from routetally.storage import cached, materialize

TRAILING_HOUR = Windows(width=HOUR, slide=MINUTE)


def window_counts(feed: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Count records per airport and window in a batch or streaming DataFrame."""
    return windowed_count(feed, AIRPORT_KEY, "event_ts", windows, "count_routes")


def top_per_window(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` busiest airports per window from precomputed window counts."""
    ranked = top_n_per_group(counts, n, ["window_start"], airport_ranking_order())
    return ranked.select(*WINDOW_COLUMNS, "place", *AIRPORT_KEY, "count_routes")


def trailing_top(
    feed: DataFrame, windows: Windows = TRAILING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return each window's ``n`` busiest airports and their shares, for long windows with a short slide."""
    window_index = explode(sequence("first_window", "last_window")).alias("window_no")
    runs = windowed_count_runs(feed, AIRPORT_KEY, "event_ts", windows, "count_routes")
    # Of the runs with the same window range, only the top n can rank in any window, so explode only those.
    candidates = top_n_per_group(
        runs, n, ["first_window", "last_window"], airport_ranking_order()
    )
    ranked = top_n_per_group(
        candidates.select(window_index, *AIRPORT_KEY, "count_routes"),
        n,
        ["window_no"],
        airport_ranking_order(),
    )
    range_totals = runs.groupBy("first_window", "last_window").agg(
        F.sum("count_routes").alias("window_rows")
    )
    window_totals = sum_by(
        range_totals.select(window_index, "window_rows"), ["window_no"], "window_rows"
    )
    share = (col("count_routes") / col("window_rows")).alias("window_share")
    return ranked.join(window_totals, "window_no").select(
        *windows.bounds(col("window_no")), "place", *AIRPORT_KEY, "count_routes", share
    )


def rank_moves(
    feed: DataFrame, windows: Windows = SLIDING, n: int = TOP_N
) -> DataFrame:
    """Return each window's ``n`` busiest airports with their rank and count in the previous window.

    The previous rank may be outside the top ``n``. It is computed as one plus the number of
    higher-ranked airports, which avoids a full sort of each window.
    """
    join_keys = ["window_start", *AIRPORT_KEY]
    with cached(window_counts(feed, windows).drop("window_end")) as counts:
        current_top = materialize(
            top_n_per_group(counts, n, ["window_start"], airport_ranking_order()),
            "best",
        )
        sort_key = struct((-col("count_routes")).alias("behind"), *AIRPORT_KEY).alias(
            "standing"
        )
        previous_counts = counts.select(
            add_seconds(col("window_start"), windows.slide).alias("window_start"),
            *AIRPORT_KEY,
            sort_key,
        )
        keys_to_rank = null_safe_join(
            previous_counts, current_top.select(*join_keys), join_keys, "left_semi"
        )
        keys_to_rank = materialize(
            keys_to_rank.groupBy("window_start").agg(
                collect_list("standing").alias("held")
            ),
            "held",
        )
        comparisons = measure_skew(previous_counts, ["window_start"]).join(
            previous_counts, keys_to_rank, ["window_start"]
        )
        ranked_at_or_above = comparisons.select(
            "window_start", "standing", explode("held").alias("own")
        ).filter("standing <= own")
        previous_ranks = materialize(
            count_by(ranked_at_or_above, ["window_start", "own"], "previous_place"),
            "previous",
        )
    return null_safe_join(
        current_top,
        previous_ranks.select("window_start", "own.*", "previous_place"),
        join_keys,
        "left",
    ).select(
        "window_start",
        "place",
        *AIRPORT_KEY,
        "count_routes",
        col("previous_place").cast("int"),
        coalesce(-col("behind"), lit(0)).alias("previous_count"),
    )


def top_streaks(
    feed: DataFrame, windows: Windows = SLIDING, n: int = TOP_N
) -> DataFrame:
    """Find each run of consecutive windows in which an airport is among the ``n`` busiest."""
    # Gaps and islands: the window index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*AIRPORT_KEY).orderBy("window_start")
    )
    return (
        top_per_window(window_counts(feed, windows), n)
        .withColumn(
            "streak", period_index(col("window_start"), windows.slide) - row_number
        )
        .groupBy(*AIRPORT_KEY, "streak")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count("*").alias("count_windows"),
        )
        .drop("streak")
    )


def top_series(feed: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return zero-filled per-minute counts and running totals for charting the ``n`` busiest airports.

    The series covers every hour in which the feed has a record.
    """
    counts = materialize(_minute_counts(feed), "minutes")
    top_airports = top_n(
        sum_by(counts, AIRPORT_KEY, "count_routes"), n, airport_ranking_order()
    ).drop("count_routes")
    top_airports = materialize(top_airports, "leaders")
    minutes_per_hour = HOUR // MINUTE
    time_spine = (
        counts.select(
            (floor_div(col("minute"), minutes_per_hour) * minutes_per_hour).alias(
                "minute"
            )
        )
        .distinct()
        .select(
            explode(sequence("minute", col("minute") + minutes_per_hour - 1)).alias(
                "minute"
            )
        )
        .withColumn("place", explode(sequence(lit(1), lit(n))))
    )
    # Safe to broadcast: top_airports has at most n rows.
    top_counts = null_safe_join(
        counts, broadcast(top_airports), AIRPORT_KEY, "left_semi"
    )
    series = null_safe_join(
        time_spine.join(top_airports, "place"),
        top_counts,
        [*AIRPORT_KEY, "minute"],
        "left",
    ).fillna({"count_routes": 0})
    return series.select(
        *AIRPORT_KEY,
        timestamp_seconds(col("minute") * MINUTE).alias("minute_start"),
        "count_routes",
        F.sum("count_routes")
        .over(Window.partitionBy("place").orderBy("minute"))
        .alias("running_count"),
    )


def peak_windows(feed: DataFrame, windows: Windows = SLIDING) -> DataFrame:
    """Return each airport's busiest window (the earliest if tied) and its number of active windows."""
    peak = F.min(struct(-col("count_routes"), *WINDOW_COLUMNS, "count_routes"))
    return (
        window_counts(feed, windows)
        .groupBy(*AIRPORT_KEY)
        .agg(peak.alias("peak"), F.count("*").alias("active_windows"))
        .select(
            *AIRPORT_KEY,
            "peak.window_start",
            "peak.window_end",
            "peak.count_routes",
            "active_windows",
        )
    )


def surges(
    feed: DataFrame, prior_minutes: int = 10, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Find minutes in which an airport's count reaches both ``min_count`` and ``factor`` times its trailing mean."""
    count = col("count_routes")
    lookback_window = (
        Window.partitionBy(*AIRPORT_KEY)
        .orderBy("minute")
        .rangeBetween(-prior_minutes, -1)
    )
    return (
        _minute_counts(feed)
        .withColumn("prior_count", coalesce(F.sum(count).over(lookback_window), lit(0)))
        .filter(
            (count >= min_count)
            & (count * prior_minutes >= col("prior_count") * factor)
        )
        .select(
            *AIRPORT_KEY,
            timestamp_seconds(col("minute") * MINUTE).alias("window_start"),
            count,
            "prior_count",
        )
    )


def with_window_range(feed: DataFrame, windows: Windows) -> DataFrame:
    """Add each record's ``first_window`` and ``last_window`` indexes, dropping records with a null ``event_ts``."""
    event_ts = col("event_ts")
    return _drop_null_event_ts(feed).withColumns(
        {
            "first_window": windows.first_holding(event_ts),
            "last_window": windows.last_holding(event_ts),
        }
    )


def _drop_null_event_ts(feed: DataFrame) -> DataFrame:
    return feed.filter(col("event_ts").isNotNull())


def _minute_counts(feed: DataFrame) -> DataFrame:
    feed_with_minute = _drop_null_event_ts(feed).withColumn(
        "minute", period_index(col("event_ts"), MINUTE)
    )
    return count_by(feed_with_minute, [*AIRPORT_KEY, "minute"], "count_routes")
