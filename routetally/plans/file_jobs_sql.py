"""DuckDB reference SQL for the file jobs."""

from routetally.plans.shared_sql import (
    AIRPORT,
    ROUTE_COUNT_ORDER_BY,
    DOWNLOAD,
    ROUTE_NAMES,
    SENT_FILES,
    empty_as_null,
    fields,
    is_not_blank,
    trim_to_null,
)
from routetally.schemas import ROUTE_COLUMNS, to_camel_case

INGEST_ROUTES = f"SELECT * FROM {DOWNLOAD}"

TOP_AIRPORTS_BATCH = f"""
SELECT {AIRPORT}, count(destination_airport) AS count_routes FROM {empty_as_null("routes")}
GROUP BY ALL ORDER BY {ROUTE_COUNT_ORDER_BY} LIMIT 10
"""

DOWNLOAD_TO_RANKINGS = f"""
WITH download AS {DOWNLOAD},
counts AS (
    SELECT 'batch' AS job, {AIRPORT}, count(destination_airport) AS count_routes FROM download GROUP BY ALL
    UNION ALL
    SELECT 'stream', {AIRPORT}, count(*) FROM download GROUP BY ALL)
SELECT job, row_number() OVER (PARTITION BY job ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place, {AIRPORT}, count_routes
FROM counts QUALIFY place <= 10
"""


def _column_stats_sql(folder: str, table: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{folder}' AS folder, {position} AS column_no, '{to_camel_case(name)}' AS header_name,
                   count(*) AS row_count, count({name}) AS filled_count,
                   coalesce(sum(length({name}::VARCHAR)), 0)::BIGINT AS total_length FROM {table}"""
        for position, name in enumerate(columns, start=1)
    )


_RANKED = AIRPORT.split(", ")

# A placeholder works for the window bounds because it has the same string length as the real ones.
CAMEL_CASE_JOB_OUTPUTS = f"""
WITH ingested AS {DOWNLOAD},
ranked AS (SELECT *, '2000-01-01 00:00:00' AS window_start, window_start AS window_end FROM ({DOWNLOAD_TO_RANKINGS}))
{_column_stats_sql("routes", "ingested", *ROUTE_COLUMNS)}
UNION ALL {_column_stats_sql("batch", "ranked WHERE job = 'batch'", *_RANKED, "count_routes")}
UNION ALL
{_column_stats_sql("stream", "ranked WHERE job = 'stream'", *_RANKED, "window_start", "window_end", "count_routes")}
"""

_BY_HEADER = ", ".join(
    f"nullif(f[list_position(header, '{name}')], '') AS {name}"
    for name in ROUTE_COLUMNS
)

READ_ROUTE_FILES_BY_HEADER = f"""
WITH lines AS (
    SELECT file_id, header, unnest(lines) AS line FROM {SENT_FILES} WHERE status IN ('standard', 'mappable'))
SELECT file_id, {_BY_HEADER} FROM (SELECT *, {fields("line")} AS f FROM lines)
"""

ROUTE_FILE_AUDIT = f"""
WITH files AS {SENT_FILES},
lines AS (SELECT file_id, unnest(lines) AS line FROM files WHERE status <> 'ignored')
SELECT file_id, status, count(line) AS data_lines,
       count(line) FILTER (len({fields("line")}) <> len(header)) AS ragged_lines
FROM files LEFT JOIN lines USING (file_id) GROUP BY file_id, status
"""

INGEST_WITH_QUARANTINE = rf"""
WITH parsed AS (
    SELECT line_id, {is_not_blank("raw_line")} AS filled,
           list_transform({fields("raw_line")}, lambda field: coalesce({trim_to_null("field")}, '')) AS v
    FROM route_lines)
SELECT line_id, CASE WHEN filled THEN len(v) ELSE 0 END::INT AS field_count,
       CASE WHEN NOT filled THEN 'blank'
            WHEN len(v) <> 9 THEN 'wrong_field_count'
            WHEN v = {ROUTE_NAMES} THEN 'header'
            WHEN v[3] IN ('', '\N') THEN 'no_source'
            WHEN v[5] IN ('', '\N') THEN 'no_destination'
            WHEN NOT regexp_full_match(v[8], '[0-9]{{1,9}}') THEN 'bad_stops'
            ELSE 'accepted' END AS outcome
FROM parsed
"""

ROUTES_TO_TYPED_TABLE = r"""
SELECT airline, airline_id, source_airport, source_airport_id, destination_airport, destination_airport_id,
       coalesce(code_share IN ('Y', 'y'), false) AS is_code_share,
       CASE WHEN regexp_full_match(stops, '[0-9]{1,9}') THEN stops::INT END AS stop_count,
       list_filter(regexp_split_to_array(coalesce(equipment, ''), '[ ,]'), lambda t: t <> '') AS equipment_types
FROM (SELECT nullif(nullif(trim(COLUMNS(*), ' '), ''), '\N') FROM routes)
"""

EXPORT_ROUTES_SORTED_COLUMNS = """
SELECT stops, source_airport_id, source_airport, equipment, destination_airport_id, destination_airport,
       code_share, airline_id, airline
FROM route_feed
"""
