"""DuckDB queries for the expected output of the streaming jobs after all input is processed."""

from routetally.plans.shared_sql import (
    AIRPORT,
    ROUTE_COUNT_ORDER_BY,
    FEED_WITH_MAX_EVENT_TIME,
    ROUTE_COLUMNS_SQL,
    SENT_FILES,
    bounds,
    empty_as_null,
    fields,
    explode_windows,
    is_late_for_window,
    period_start,
    format_utc,
    window_counts,
)

_ROUTE_KEY = "airline, source_airport, destination_airport"
_WHOLE_KEY = "airline IS NOT NULL AND source_airport IS NOT NULL AND destination_airport IS NOT NULL"
_PLACE = f"row_number() OVER (PARTITION BY start ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place"
_TWO_HOUR_COUNTS = window_counts("route_feed", 7200, 7200)
_SLIDING_ROWS = f"(SELECT *, {is_late_for_window(10, 15)} AS missed FROM {explode_windows(FEED_WITH_MAX_EVENT_TIME, 10, 5)})"

_CLOSED_COUNTS = f"""(
    SELECT {AIRPORT}, start, count(*) AS count_routes FROM {_SLIDING_ROWS}
    WHERE NOT missed AND (start + 10 + 15) * 1000000 <= (SELECT max(epoch_us(event_ts)) FROM route_feed)
    GROUP BY ALL)"""


def sliding_log(top_n: int, width: int, slide: int, delay: int) -> str:
    """Build the sliding-window log query for the given options."""
    return f"""
    WITH raised AS (
        SELECT delivery_no, {AIRPORT}, start,
               sum(count(*)) OVER (PARTITION BY {AIRPORT}, start ORDER BY delivery_no) AS count_routes
        FROM {explode_windows(empty_as_null(FEED_WITH_MAX_EVENT_TIME), width, slide)}
        WHERE NOT {is_late_for_window(width, delay)} GROUP BY delivery_no, {AIRPORT}, start)
    SELECT DISTINCT delivery_no,
           concat_ws(',', {format_utc("start")}, {format_utc(f"start + {width}")},
                     coalesce(source_airport_id, 'null'), coalesce(source_airport, 'null'), count_routes) AS log_line
    FROM raised QUALIFY row_number() OVER (PARTITION BY delivery_no, start ORDER BY {ROUTE_COUNT_ORDER_BY}) <= {top_n}
    """


TOP_AIRPORTS_SLIDING_LOG = sliding_log(top_n=10, width=10, slide=5, delay=15)

TOP_AIRPORTS_SLIDING_LOG_RESUMED = sliding_log(top_n=2, width=25, slide=7, delay=1)

TOP_AIRPORTS_STREAM_ONCE_EVENT_TIME = f"""
SELECT {AIRPORT}, {bounds(7200)}, count_routes FROM {_TWO_HOUR_COUNTS} ORDER BY start, {ROUTE_COUNT_ORDER_BY} LIMIT 10
"""

TOP_AIRPORTS_SLIDING_FINAL = f"""
SELECT {bounds(10)}, {_PLACE}, {AIRPORT}, count_routes FROM {_CLOSED_COUNTS} QUALIFY place <= 10
"""

TOP_AIRPORTS_SCHEDULED_RUNS = f"""
WITH counts AS (
    SELECT run.delivery_no, {AIRPORT}, count(*) AS count_routes
    FROM (SELECT DISTINCT delivery_no FROM route_feed) run JOIN route_feed f ON f.delivery_no <= run.delivery_no
    GROUP BY ALL)
SELECT delivery_no, row_number() OVER (PARTITION BY delivery_no ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place,
       {AIRPORT}, count_routes
FROM counts QUALIFY place <= 10
"""

STREAM_ROUTE_FILES_COUNTS = f"""
WITH lines AS (SELECT unnest(lines) AS line FROM {SENT_FILES} WHERE status = 'standard')
SELECT nullif(f[3], '') AS source_airport, nullif(f[4], '') AS source_airport_id, count(*) AS count_routes
FROM (SELECT {fields("line")} AS f FROM lines) GROUP BY ALL
"""

STREAM_FEED_ARCHIVE = f"""
SELECT delivery_no, coalesce({format_utc(period_start("epoch_us(event_ts)", 3600))}, 'unknown') AS event_hour,
       count(*) AS row_count, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM route_feed GROUP BY ALL
"""

MERGE_FEED_INTO_ROUTES = f"""
WITH winners AS (
    SELECT {ROUTE_COLUMNS_SQL}, record_id FROM route_feed WHERE {_WHOLE_KEY} AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_ROUTE_KEY} ORDER BY event_ts DESC, record_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT {ROUTE_COLUMNS_SQL}, NULL FROM routes ANTI JOIN winners USING ({_ROUTE_KEY})
"""

COMPACT_FEED_ARCHIVE = f"""
WITH archive AS (SELECT *, {period_start("epoch_us(event_ts)", 3600)} AS start FROM route_feed),
tagged AS (SELECT *, CASE WHEN start < max(start) OVER () THEN NULL ELSE record_id END AS untouched FROM archive)
SELECT record_id, delivery_no, coalesce({format_utc("start")}, 'unknown') AS event_hour, count(*) OVER record AS copies
FROM tagged WINDOW record AS (PARTITION BY untouched, event_ts, {ROUTE_COLUMNS_SQL})
QUALIFY row_number() OVER (record ORDER BY delivery_no, record_id) = 1
"""

STREAM_CURRENT_LIST_RANKING = f"""
WITH runs AS (SELECT DISTINCT delivery_no AS run FROM route_feed),
winners AS (
    SELECT run, {ROUTE_COLUMNS_SQL} FROM runs JOIN route_feed ON delivery_no <= run WHERE {_WHOLE_KEY} AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, {_ROUTE_KEY} ORDER BY event_ts DESC, record_id DESC) = 1),
lists AS (
    SELECT * FROM winners
    UNION ALL
    SELECT * FROM (SELECT run, {ROUTE_COLUMNS_SQL} FROM runs, routes) ANTI JOIN winners USING (run, {_ROUTE_KEY})),
counts AS (SELECT run, {AIRPORT}, count(destination_airport) AS count_routes FROM lists GROUP BY ALL)
SELECT run AS delivery_no, row_number() OVER (PARTITION BY run ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place,
       {AIRPORT}, count_routes
FROM counts QUALIFY place <= 10
"""

STREAM_ROUTE_HISTORY = f"""
WITH records AS (
    SELECT *, [code_share, stops, equipment] AS details FROM route_feed WHERE {_WHOLE_KEY} AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_ROUTE_KEY}, event_ts ORDER BY record_id DESC) = 1),
starts AS (
    SELECT * FROM records
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY {_ROUTE_KEY} ORDER BY event_ts))
SELECT {_ROUTE_KEY}, event_ts AS valid_from,
       lead(event_ts) OVER (PARTITION BY {_ROUTE_KEY} ORDER BY event_ts) AS valid_to, code_share, stops, equipment
FROM starts
"""

LATE_ROW_BACKFILL = f"""
SELECT {AIRPORT}, {bounds(10)}, count(*) FILTER (NOT missed) AS streamed_count, count(*) AS full_count
FROM {_SLIDING_ROWS} GROUP BY {AIRPORT}, start HAVING bool_or(missed)
"""

STREAM_CLOSED_WINDOW_COUNTS = (
    f"SELECT {AIRPORT}, {bounds(10)}, count_routes FROM {_CLOSED_COUNTS}"
)

STREAM_WINDOW_COUNTS_UPSERT = f"""
SELECT {AIRPORT}, {bounds(10)}, count(*) AS count_routes, count(DISTINCT delivery_no)::INT AS count_updates,
       max(delivery_no) AS last_delivery_no
FROM {_SLIDING_ROWS} WHERE NOT missed GROUP BY {AIRPORT}, start
"""

STREAM_LIVE_LEADERBOARD = f"""
SELECT {bounds(7200)}, {_PLACE}, {AIRPORT}, count_routes::VARCHAR AS count_text
FROM {_TWO_HOUR_COUNTS} QUALIFY place <= 3
"""

STREAM_LATE_ROWS = f"""
SELECT record_id, delivery_no, 'late' AS reason, count(*)::INT AS windows_missed,
       clock - epoch_us(event_ts) AS behind_micros
FROM {_SLIDING_ROWS} WHERE missed GROUP BY ALL
UNION ALL
SELECT record_id, delivery_no, 'no_time', 2, NULL FROM route_feed WHERE event_ts IS NULL
"""

STREAM_DELIVERY_REPORT = f"""
WITH deliveries AS (
    SELECT delivery_no, count(*) AS count_rows, count(*) - count(event_ts) AS untimed_rows,
           {format_utc(period_start("clock", 1) + " - 15")} AS cutoff_time
    FROM {FEED_WITH_MAX_EVENT_TIME} GROUP BY delivery_no, clock),
effects AS (
    SELECT delivery_no, count(DISTINCT record_id) FILTER (missed) AS late_rows,
           count(DISTINCT start) FILTER (NOT missed) AS changed_windows
    FROM {_SLIDING_ROWS} GROUP BY delivery_no)
SELECT deliveries.*, coalesce(late_rows, 0) AS late_rows, coalesce(changed_windows, 0) AS changed_windows
FROM deliveries LEFT JOIN effects USING (delivery_no)
"""

STREAM_COUNTS_WITHOUT_RESENDS = f"""
WITH records AS (
    SELECT DISTINCT event_ts, {ROUTE_COLUMNS_SQL} FROM {FEED_WITH_MAX_EVENT_TIME}
    WHERE clock IS NULL OR epoch_us(event_ts) > floor(clock / 1000)::BIGINT * 1000 - 600 * 1000000)
SELECT {AIRPORT}, {bounds(7200)}, count_routes FROM {window_counts("records", 7200, 7200)}
"""

STREAM_TOP_COUNTRIES = f"""
WITH counts AS (
    SELECT start, country, count(*) AS count_routes
    FROM {explode_windows("route_feed", 600, 600)} LEFT JOIN airports ON airport_id = source_airport_id GROUP BY ALL)
SELECT {bounds(600)},
       row_number() OVER (PARTITION BY start ORDER BY count_routes DESC, country NULLS FIRST)::INT AS place,
       country, count_routes
FROM counts QUALIFY place <= 10
"""

STREAM_AIRPORT_SESSIONS = f"""
WITH instants AS (
    SELECT {AIRPORT}, epoch_us(event_ts) AS micros, count(*) AS records
    FROM route_feed WHERE event_ts IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, micros - lag(micros) OVER (PARTITION BY {AIRPORT} ORDER BY micros) AS gap FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60 * 1000000) OVER (PARTITION BY {AIRPORT} ORDER BY micros) AS session_no
    FROM gaps)
SELECT {AIRPORT}, make_timestamp(min(micros)) AS first_ts, make_timestamp(max(micros)) AS last_ts,
       sum(records)::BIGINT AS count_routes
FROM numbered GROUP BY {AIRPORT}, session_no
"""

STREAM_NEW_ROUTES = f"""
SELECT {_ROUTE_KEY}, delivery_no, record_id FROM route_feed ANTI JOIN routes USING ({_ROUTE_KEY}) WHERE {_WHOLE_KEY}
QUALIFY row_number() OVER (PARTITION BY {_ROUTE_KEY} ORDER BY delivery_no, record_id) = 1
"""

STREAM_TOP_EVENT_TYPES = f"""
SELECT {bounds(3600)},
       row_number() OVER (PARTITION BY start ORDER BY count_events DESC, event_type NULLS FIRST)::INT AS place,
       event_type, count_events
FROM (SELECT start, event_type, count(*) AS count_events FROM {explode_windows("events", 3600, 1800, "ts")} GROUP BY ALL)
QUALIFY place <= 3
"""
