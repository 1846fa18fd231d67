"""DuckDB reference SQL for the route rankings and data quality checks."""

from routetally.plans.shared_sql import (
    AIRPORT,
    AIRPORT_ORDER_BY,
    ROUTE_COUNT_ORDER_BY,
    DOWNLOAD,
    ROUTE_COLUMNS_SQL,
    airport_join_condition,
    trim_to_null,
)
from routetally.schemas import ROUTE_COLUMNS

_COUNTS = f"(SELECT {AIRPORT}, count(destination_airport) AS count_routes FROM routes GROUP BY ALL)"

_MENTIONS = """(
    SELECT 'source' AS side, source_airport AS airport, source_airport_id AS airport_id FROM routes
    UNION ALL
    SELECT 'destination', destination_airport, destination_airport_id FROM routes)"""

_TRIMMED_ROUTES = f"(SELECT {', '.join(f'{trim_to_null(name)} AS {name}' for name in ROUTE_COLUMNS)} FROM routes)"

AIRPORT_ROUTE_COUNTS = f"""
SELECT {AIRPORT}, count(*) AS count_rows, count(destination_airport) AS count_routes,
       count(DISTINCT destination_airport) AS count_destinations, count(DISTINCT airline) AS count_airlines
FROM routes GROUP BY ALL
"""

AIRPORT_FULL_RANKING = f"""
SELECT *, row_number() OVER places AS place,
       sum(count_routes) OVER places / nullif(sum(count_routes) OVER (), 0) AS running_share
FROM {_COUNTS} WINDOW places AS (ORDER BY {ROUTE_COUNT_ORDER_BY})
"""

TOP_AIRPORTS_BY_DESTINATIONS = f"""
SELECT row_number() OVER (ORDER BY count_destinations DESC, {AIRPORT_ORDER_BY})::INT AS place, *
FROM (SELECT {AIRPORT}, count(DISTINCT destination_airport) AS count_destinations FROM routes GROUP BY ALL)
QUALIFY place <= 10
"""

TOP_AIRPORTS_OWN_NONSTOP = f"""
WITH counts AS (
    SELECT {AIRPORT},
           count(destination_airport) FILTER (regexp_full_match(stops, ' *0+ *')
               AND NOT regexp_full_match(coalesce(code_share, ''), ' *[Yy] *')) AS count_routes,
           count(*) AS count_rows
    FROM routes GROUP BY ALL)
SELECT row_number() OVER (ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place, *
FROM counts WHERE count_routes > 0 QUALIFY place <= 10
"""

TOP_AIRPORTS_PER_AIRLINE = f"""
SELECT airline, airline_id,
       row_number() OVER (PARTITION BY airline, airline_id ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place,
       {AIRPORT}, count_routes,
       count_routes / nullif(sum(count_routes) OVER (PARTITION BY airline, airline_id), 0) AS route_share
FROM (SELECT airline, airline_id, {AIRPORT}, count(destination_airport) AS count_routes FROM routes GROUP BY ALL)
QUALIFY place <= 10
"""

AIRPORT_AIRLINE_CONCENTRATION = f"""
WITH counts AS (
    SELECT {AIRPORT}, airline, airline_id, count(*) AS flown
    FROM routes WHERE destination_airport IS NOT NULL GROUP BY ALL)
SELECT {AIRPORT}, (sum(flown) OVER here)::BIGINT AS count_routes, airline AS top_airline, airline_id AS top_airline_id,
       flown / count_routes AS top_share, sum(flown * flown) OVER here / (count_routes * count_routes) AS concentration
FROM counts WINDOW here AS (PARTITION BY {AIRPORT})
QUALIFY row_number() OVER (PARTITION BY {AIRPORT} ORDER BY flown DESC, airline NULLS FIRST, airline_id NULLS FIRST) = 1
"""

TOP_AIRPORTS_PER_EQUIPMENT = rf"""
WITH typed AS (SELECT *, unnest(list_distinct(regexp_split_to_array(equipment, '[ ,]'))) AS equipment_type FROM routes),
counts AS (
    SELECT equipment_type, {AIRPORT}, count(destination_airport) AS count_routes
    FROM typed WHERE equipment_type NOT IN ('', '\N') GROUP BY ALL)
SELECT equipment_type, row_number() OVER (PARTITION BY equipment_type ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place,
       {AIRPORT}, count_routes
FROM counts QUALIFY place <= 10
"""

TOP_DESTINATIONS_PER_AIRPORT = f"""
SELECT *, rank() OVER (PARTITION BY {AIRPORT} ORDER BY count_routes DESC)::INT AS place
FROM (SELECT {AIRPORT}, destination_airport, count(*) AS count_routes
      FROM routes WHERE destination_airport IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

TOP_AIRPORT_PAIRS = r"""
WITH pairs AS (
    SELECT least(source_airport, destination_airport) AS airport_a,
           greatest(source_airport, destination_airport) AS airport_b,
           count(*) FILTER (source_airport < destination_airport) AS count_a_to_b,
           count(*) FILTER (source_airport > destination_airport) AS count_b_to_a,
           count(*) AS count_routes
    FROM routes
    WHERE source_airport <> destination_airport AND source_airport <> '\N' AND destination_airport <> '\N'
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY count_routes DESC, airport_a, airport_b)::INT AS place, *
FROM pairs QUALIFY place <= 10
"""

AIRPORT_IN_OUT_COUNTS = f"""
SELECT *, count_out - count_in AS balance
FROM (SELECT airport, airport_id, count(*) FILTER (side = 'source') AS count_out,
             count(*) FILTER (side = 'destination') AS count_in
      FROM {_MENTIONS} GROUP BY ALL)
"""

TOP_AIRPORTS_PER_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY {ROUTE_COUNT_ORDER_BY})::INT AS place,
       {AIRPORT}, airport_name, count_routes
FROM {_COUNTS} LEFT JOIN airports ON airport_id = source_airport_id QUALIFY place <= 10
"""

ROUTE_COUNT_SUBTOTALS = f"""
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS grain, country, city,
       count(destination_airport) AS count_routes, count(DISTINCT [{AIRPORT}]) AS count_airports
FROM routes LEFT JOIN airports ON airport_id = source_airport_id GROUP BY ROLLUP (country, city)
"""

TOP_SUPPLIERS_BY_LINES = """
SELECT row_number() OVER (ORDER BY count_lines DESC, s_name NULLS FIRST, s_suppkey)::INT AS place, *
FROM (SELECT s_name, s_suppkey, count(l_partkey) AS count_lines
      FROM lineitem JOIN supplier ON s_suppkey = l_suppkey GROUP BY ALL)
QUALIFY place <= 10
"""

ROUTE_LOOKUP = f"SELECT {ROUTE_COLUMNS_SQL} FROM routes WHERE source_airport_id = '101' AND destination_airport_id = '27'"

ROUTE_COLUMN_PROFILE = " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = '\N') AS marker_count,
           count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length
    FROM routes""" for name in ROUTE_COLUMNS)

DISTINCT_ROUTES = (
    f"SELECT {ROUTE_COLUMNS_SQL}, count(*) AS copies FROM routes GROUP BY ALL"
)

ROUTES_WITHOUT_RETURN = r"""
SELECT airline, airline_id, source_airport, destination_airport, count(*) AS count_routes
FROM routes there ANTI JOIN routes back
    ON back.source_airport = there.destination_airport AND back.destination_airport = there.source_airport
    AND back.airline IS NOT DISTINCT FROM there.airline AND back.airline_id IS NOT DISTINCT FROM there.airline_id
WHERE source_airport <> '\N' AND destination_airport <> '\N' GROUP BY ALL
"""

AIRPORT_KEY_CONFLICTS = rf"""
SELECT *, count(*) OVER (PARTITION BY airport) AS ids_of_code, count(*) OVER (PARTITION BY airport_id) AS codes_of_id
FROM (SELECT airport, airport_id, count(*) AS mentions FROM {_MENTIONS}
      WHERE airport <> '\N' AND airport_id <> '\N' GROUP BY ALL)
QUALIFY ids_of_code > 1 OR codes_of_id > 1
"""

_CLEAN = r"""nullif(nullif(
    translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), '\N')"""

AIRPORT_COUNTS_CLEAN_KEYS = f"""
WITH clean AS (
    SELECT *, {_CLEAN.format("source_airport")} AS airport, {_CLEAN.format("source_airport_id")} AS airport_id
    FROM routes),
most_used AS (
    SELECT airport, airport_id FROM clean WHERE airport_id IS NOT NULL GROUP BY airport, airport_id
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, airport_id) = 1)
SELECT airport, most_used.airport_id, count(destination_airport) AS count_routes,
       count(DISTINCT [{AIRPORT}]) AS merged_keys
FROM clean LEFT JOIN most_used USING (airport) WHERE airport IS NOT NULL GROUP BY ALL
"""

AIRPORT_IDENTITY_GROUPS = rf"""
WITH RECURSIVE keys AS (SELECT * FROM {_COUNTS} WHERE source_airport <> '\N' AND source_airport_id <> '\N'),
joined(code, other) AS (
    SELECT source_airport, source_airport FROM keys
    UNION
    SELECT code, b.source_airport
    FROM joined JOIN keys a ON a.source_airport = other JOIN keys b ON b.source_airport_id = a.source_airport_id)
SELECT {AIRPORT}, group_airport, count(*) OVER same AS group_keys, (sum(count_routes) OVER same)::BIGINT AS group_routes
FROM keys JOIN (SELECT code, min(other) AS group_airport FROM joined GROUP BY code) ON code = source_airport
WINDOW same AS (PARTITION BY group_airport)
"""

UNKNOWN_AIRPORT_IDS = f"""
SELECT side, airport_id, count(*) AS count_rows FROM {_MENTIONS} ANTI JOIN airports USING (airport_id) GROUP BY ALL
"""

ROUTE_CHANGES_BETWEEN_DOWNLOADS = f"""
SELECT {ROUTE_COLUMNS_SQL}, count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM {_TRIMMED_ROUTES} UNION ALL SELECT *, true FROM {DOWNLOAD})
GROUP BY {ROUTE_COLUMNS_SQL} HAVING old_copies <> new_copies
"""

_RANKED = f"""(
    SELECT *, row_number() OVER (ORDER BY {ROUTE_COUNT_ORDER_BY}) AS place
    FROM (SELECT {AIRPORT}, count(destination_airport) AS count_routes FROM {{}} GROUP BY ALL))"""

RANKING_MOVES_BETWEEN_DOWNLOADS = f"""
SELECT coalesce(o.source_airport, n.source_airport) AS source_airport,
       coalesce(o.source_airport_id, n.source_airport_id) AS source_airport_id,
       o.count_routes AS old_count, n.count_routes AS new_count, o.place AS old_place, n.place AS new_place
FROM {_RANKED.format(_TRIMMED_ROUTES)} o FULL JOIN {_RANKED.format(DOWNLOAD)} n ON {airport_join_condition("o", "n")}
"""
