"""SQL fragments and helpers shared by the DuckDB queries."""

from routetally.schemas import ROUTE_COLUMNS

ROUTE_COLUMNS_SQL = ", ".join(ROUTE_COLUMNS)
ROUTE_NAMES = str(list(ROUTE_COLUMNS))
AIRPORT = "source_airport, source_airport_id"
AIRPORT_ORDER_BY = "source_airport NULLS FIRST, source_airport_id NULLS FIRST"
ROUTE_COUNT_ORDER_BY = f"count_routes DESC, {AIRPORT_ORDER_BY}"

LINKS = r"""
SELECT DISTINCT source_airport AS src, destination_airport AS dst FROM routes
WHERE source_airport <> destination_airport AND source_airport <> '\N' AND destination_airport <> '\N'
"""


def airport_join_condition(left: str, right: str) -> str:
    return f"""{left}.source_airport IS NOT DISTINCT FROM {right}.source_airport
               AND {left}.source_airport_id IS NOT DISTINCT FROM {right}.source_airport_id"""


def is_not_blank(expr: str) -> str:
    return rf"regexp_matches({expr}, '[^\x00-\x20]')"


def trim_to_null(expr: str) -> str:
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields and strips their enclosing quotes."""
    return rf"""list_transform(regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1),
                               lambda f: regexp_replace(f, '^"(.*)"$', '\1'))"""


def empty_as_null(table: str) -> str:
    """Return a subquery that replaces empty strings in the route columns with null, as a CSV round trip does."""
    columns = ", ".join(f"nullif({name}, '') AS {name}" for name in ROUTE_COLUMNS)
    return f"(SELECT * REPLACE ({columns}) FROM {table})"


def format_utc(epoch_seconds: str) -> str:
    return f"strftime(make_timestamp(({epoch_seconds})::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')"


def bounds(width: int) -> str:
    """Return SQL for the window bounds as UTC strings, given a ``start`` column in epoch seconds."""
    return f"{format_utc('start')} AS window_start, {format_utc(f'start + {width}')} AS window_end"


def period_start(epoch_micros: str, period_seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its period, in epoch seconds."""
    return f"(floor(({epoch_micros}) / {period_seconds * 1_000_000})::BIGINT * {period_seconds})"


def explode_windows(
    table: str, width: int, slide: int, time_col: str = "event_ts"
) -> str:
    """Return a subquery that explodes each timestamped row into its windows, adding the window's ``start``."""
    return f"""(
        SELECT * FROM (
            SELECT *, {period_start(f"epoch_us({time_col})", slide)} - unnest(range(0, {width}, {slide})) AS start
            FROM {table})
        WHERE epoch_us({time_col}) < (start + {width}) * 1000000)"""


def window_counts(table: str, width: int, slide: int) -> str:
    return f"(SELECT {AIRPORT}, start, count(*) AS count_routes FROM {explode_windows(table, width, slide)} GROUP BY ALL)"


_DOWNLOAD_VALUES = ", ".join(
    f"{trim_to_null(f'f[{i}]')} AS {name}"
    for i, name in enumerate(ROUTE_COLUMNS, start=1)
)

DOWNLOAD = f"""(
    SELECT {_DOWNLOAD_VALUES}
    FROM (SELECT {fields("raw_line")} AS f FROM route_lines WHERE {is_not_blank("raw_line")}))"""

# One row per incoming file, with its header, data lines and validation status.
SENT_FILES = rf"""(
    SELECT file_id, header, lines[2:] AS lines,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN header = {ROUTE_NAMES} THEN 'standard'
                WHEN list_sort(list_filter(header, lambda name: list_contains({ROUTE_NAMES}, name)))
                     = list_sort({ROUTE_NAMES}) THEN 'mappable'
                ELSE 'refused' END AS status
    FROM (SELECT *, {fields("lines[1]")} AS header
          FROM (SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: {is_not_blank("l")}) AS lines
                FROM route_files)))"""

# The feed plus `clock`, the maximum event time across all earlier deliveries, in epoch microseconds.
FEED_WITH_MAX_EVENT_TIME = """(
    SELECT * FROM route_feed JOIN (
        SELECT delivery_no, max(max(epoch_us(event_ts)))
               OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM route_feed GROUP BY delivery_no) USING (delivery_no))"""


def is_late_for_window(width: int, delay: int | str) -> str:
    """Return a predicate for whether a ``FEED_WITH_MAX_EVENT_TIME`` row arrived after the window at ``start`` closed."""
    return f"coalesce((start + {width} + {delay}) * 1000000 <= clock, false)"
