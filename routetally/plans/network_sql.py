"""DuckDB reference SQL for the graph queries that have exact results."""

from routetally.plans.shared_sql import LINKS

LEGS_FROM_TOP_AIRPORT = f"""
WITH RECURSIVE links AS ({LINKS}),
reached(airport, legs, previous_airport) USING KEY (airport) AS (
    (SELECT src, 0, NULL::VARCHAR FROM links GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
    UNION ALL
    SELECT dst, min(legs) + 1, min(src) FROM reached JOIN links ON src = airport
    WHERE dst NOT IN (SELECT airport FROM recurring.reached) GROUP BY dst)
SELECT airport, legs, previous_airport
FROM (SELECT src AS airport FROM links UNION SELECT dst FROM links) LEFT JOIN reached USING (airport)
"""

ROUTE_NETWORK_COMPONENTS = f"""
WITH RECURSIVE links AS ({LINKS}),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
named(airport, component) USING KEY (airport) AS (
    SELECT DISTINCT src, src FROM edges
    UNION ALL
    SELECT dst, min(near.component)
    FROM named near JOIN edges ON src = near.airport JOIN recurring.named far ON far.airport = dst
    WHERE near.component < far.component GROUP BY dst)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM named
"""

TOP_TRANSFER_AIRPORTS = f"""
WITH links AS ({LINKS}),
counts AS (
    SELECT a.dst AS airport, count(*) AS count_connections
    FROM links a JOIN links b ON b.src = a.dst AND b.dst <> a.src GROUP BY ALL)
SELECT row_number() OVER (ORDER BY count_connections DESC, airport)::INT AS place, * FROM counts QUALIFY place <= 10
"""
