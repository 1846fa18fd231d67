"""DuckDB queries for the window counts and rankings over the stored feed."""

from routetally.plans.shared_sql import (
    AIRPORT,
    AIRPORT_ORDER_BY,
    ROUTE_COUNT_ORDER_BY,
    FEED_WITH_MAX_EVENT_TIME,
    ROUTE_COLUMNS_SQL,
    bounds,
    explode_windows,
    is_late_for_window,
    period_start,
    airport_join_condition,
    format_utc,
    window_counts,
)

_PLACE = f"row_number() OVER (PARTITION BY start ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place"
_SLIDING_COUNTS = window_counts("route_feed", 10, 5)
_SLIDING_PLACES = f"(SELECT *, {_PLACE} FROM {_SLIDING_COUNTS})"
_MINUTE_COUNTS = window_counts("route_feed", 60, 60)

TUMBLING_WINDOW_COUNTS = f"""
SELECT {AIRPORT}, {bounds(7200)}, count_routes FROM {window_counts("route_feed", 7200, 7200)}
"""

SLIDING_WINDOW_COUNTS = (
    f"SELECT {AIRPORT}, {bounds(10)}, count_routes FROM {_SLIDING_COUNTS}"
)

SLIDING_WINDOW_TOP_AIRPORTS = f"""
SELECT {bounds(10)}, place, {AIRPORT}, count_routes FROM {_SLIDING_PLACES} WHERE place <= 10
"""

TRAILING_HOUR_TOP_AIRPORTS = f"""
SELECT {bounds(3600)}, {_PLACE}, {AIRPORT}, count_routes,
       count_routes / sum(count_routes) OVER (PARTITION BY start) AS window_share
FROM {window_counts("route_feed", 3600, 60)} QUALIFY place <= 10
"""

WINDOW_RANK_MOVES = f"""
WITH places AS {_SLIDING_PLACES}
SELECT {format_utc("w.start")} AS window_start, w.place, w.source_airport, w.source_airport_id, w.count_routes,
       p.place AS previous_place, coalesce(p.count_routes, 0) AS previous_count
FROM places w LEFT JOIN places p ON p.start = w.start - 5 AND {airport_join_condition("w", "p")}
WHERE w.place <= 10
"""

TOP_TEN_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(start) OVER (PARTITION BY {AIRPORT} ORDER BY start) IS DISTINCT FROM start - 5 AS begins
    FROM {_SLIDING_PLACES} WHERE place <= 10),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY {AIRPORT} ORDER BY start) AS streak FROM marked)
SELECT {AIRPORT}, {format_utc("min(start)")} AS streak_start, {format_utc("max(start) + 10")} AS streak_end,
       count(*) AS count_windows
FROM numbered GROUP BY {AIRPORT}, streak
"""

TOP_AIRPORT_SERIES = f"""
WITH timed AS (SELECT * FROM route_feed WHERE event_ts IS NOT NULL),
leaders AS (SELECT {AIRPORT} FROM timed GROUP BY {AIRPORT} ORDER BY count(*) DESC, {AIRPORT_ORDER_BY} LIMIT 10),
hours AS (SELECT DISTINCT {period_start("epoch_us(event_ts)", 3600)} AS hour_start FROM timed),
minutes AS (SELECT hour_start + unnest(range(0, 3600, 60)) AS start FROM hours),
slots AS (SELECT *, unnest((SELECT list(start) FROM minutes)) AS start FROM leaders),
series AS (
    SELECT s.*, coalesce(count_routes, 0) AS count_routes
    FROM slots s LEFT JOIN {_MINUTE_COUNTS} c ON c.start = s.start AND {airport_join_condition("s", "c")})
SELECT {AIRPORT}, {format_utc("start")} AS minute_start, count_routes,
       (sum(count_routes) OVER (PARTITION BY {AIRPORT} ORDER BY start))::BIGINT AS running_count
FROM series
"""

AIRPORT_PEAK_WINDOW = f"""
SELECT {AIRPORT}, {bounds(10)}, count_routes, count(*) OVER (PARTITION BY {AIRPORT}) AS active_windows
FROM {_SLIDING_COUNTS} QUALIFY row_number() OVER (PARTITION BY {AIRPORT} ORDER BY count_routes DESC, start) = 1
"""

AIRPORT_SURGES = f"""
WITH minutes AS {_MINUTE_COUNTS},
compared AS (
    SELECT m.*, coalesce(sum(p.count_routes), 0)::BIGINT AS prior_count
    FROM minutes m LEFT JOIN minutes p ON p.start BETWEEN m.start - 600 AND m.start - 60 AND {airport_join_condition("m", "p")}
    WHERE m.count_routes >= 5 GROUP BY ALL)
SELECT {AIRPORT}, {format_utc("start")} AS window_start, count_routes, prior_count
FROM compared WHERE 10 * count_routes >= 3 * prior_count
"""

WATERMARK_DELAY_LOSSES = " UNION ALL ".join(
    f"""
    SELECT {delay} AS delay_seconds, count(*) FILTER (missed = 0) AS kept_rows,
           count(*) FILTER (missed = 1) AS partly_lost_rows, count(*) FILTER (missed = 2) AS lost_rows
    FROM (SELECT count(*) FILTER ({is_late_for_window(10, delay)}) AS missed
          FROM {explode_windows(FEED_WITH_MAX_EVENT_TIME, 10, 5)} GROUP BY record_id)"""
    for delay in (1, 15, 60, 600)
)

WATERMARK_DELAY_NEEDED = f"""
WITH needs AS (
    SELECT greatest(0, max({period_start("clock", 1)} - (start + 10) + 1)) AS delay_seconds
    FROM {explode_windows(FEED_WITH_MAX_EVENT_TIME, 10, 5)} GROUP BY record_id),
shares AS (SELECT DISTINCT delay_seconds, cume_dist() OVER (ORDER BY delay_seconds) AS kept_share FROM needs)
SELECT target_share, min(delay_seconds) AS delay_seconds, min(kept_share) AS kept_share
FROM (SELECT *, unnest([0.95, 0.99, 0.999, 1.0]::DOUBLE[]) AS target_share FROM shares)
WHERE kept_share >= target_share GROUP BY target_share
"""

FEED_RESENDS_PER_DELIVERY = f"""
WITH numbered AS (
    SELECT delivery_no, row_number() OVER (PARTITION BY event_ts, {ROUTE_COLUMNS_SQL} ORDER BY delivery_no, record_id) AS arrival
    FROM route_feed)
SELECT delivery_no, count(*) AS count_rows, count(*) FILTER (arrival = 1) AS new_records,
       count(*) FILTER (arrival > 1) AS resent_rows
FROM numbered GROUP BY delivery_no
"""

FEED_SILENCES = f"""
WITH steps AS (
    SELECT lag(epoch_us(event_ts)) OVER (ORDER BY event_ts) AS earlier, epoch_us(event_ts) AS later FROM route_feed)
SELECT {format_utc(period_start("earlier", 1))} AS silent_from, {format_utc(period_start("later", 1))} AS silent_until,
       later - earlier AS silent_micros
FROM steps WHERE later - earlier > 10 * 1000000
"""
