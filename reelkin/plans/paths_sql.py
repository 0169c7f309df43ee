"""DuckDB reference queries for the distance and path jobs."""

from reelkin.plans.inputs_sql import GRAPH, NAMES

DISTANCES = f"""
WITH RECURSIVE {GRAPH},
walks(vertex, hops) AS (
    SELECT 5306::BIGINT, 0
    UNION SELECT dst, hops + 1 FROM walks JOIN edges ON src = vertex WHERE hops < 10
)
SELECT vertex, min(hops) AS distance FROM walks GROUP BY vertex
"""

LAST_HOPS = f"""
WITH {GRAPH}
SELECT vertex, count(*) AS arrivals, distance + 1 AS hops
FROM ({DISTANCES}) JOIN edges ON src = vertex WHERE dst = 173 AND distance < 10
GROUP BY vertex, distance QUALIFY distance = min(distance) OVER ()
"""

HOPS_BETWEEN = f"""
SELECT 5306::BIGINT AS start_id, 173::BIGINT AS target_id, min(hops) AS hops,
    coalesce(sum(arrivals), 0)::BIGINT AS arrivals
FROM ({LAST_HOPS})
"""

DEGREES_OF_SEPARATION = f"""
WITH {NAMES}
SELECT start_id, target_id, s.name AS start_name, t.name AS target_name, hops, arrivals
FROM ({HOPS_BETWEEN})
LEFT JOIN names s ON s.vertex = start_id LEFT JOIN names t ON t.vertex = target_id
"""

SHORTEST_PATH = f"""
WITH RECURSIVE {GRAPH}, {NAMES},
walks_back(vertex, hops) AS (
    SELECT 173::BIGINT, 0
    UNION SELECT src, hops + 1 FROM walks_back JOIN edges ON dst = vertex WHERE hops < 10
),
remaining AS (SELECT vertex, min(hops) AS hops FROM walks_back GROUP BY vertex),
path(step, vertex, hops) AS (
    SELECT 0, vertex, hops FROM remaining WHERE vertex = 5306
    UNION ALL
    SELECT p.step + 1, min(r.vertex), r.hops
    FROM path p JOIN edges ON src = p.vertex
    JOIN remaining r ON r.vertex = dst AND r.hops = p.hops - 1
    GROUP BY p.step, r.hops
)
SELECT step, vertex, name FROM path LEFT JOIN names USING (vertex)
"""

HUB_NEIGHBORS = f"""
WITH {GRAPH}
SELECT dst AS vertex, count(*) AS arrivals, count(DISTINCT src)::INT AS source_count,
    dst IN (SELECT vertex FROM hubs) AS in_frontier
FROM edges WHERE src IN (SELECT vertex FROM hubs) GROUP BY dst
"""

HUB_CLOSENESS = f"""
WITH RECURSIVE {GRAPH},
walks(hub, reached, hops) AS (
    SELECT vertex, vertex, 0 FROM hubs
    UNION SELECT hub, dst, hops + 1 FROM walks JOIN edges ON src = reached WHERE hops < 10
),
distances AS (SELECT hub, min(hops) AS d FROM walks WHERE hub <> reached GROUP BY hub, reached)
SELECT vertex, degree, count(d) AS reached, count(*) FILTER (d <= 2) AS within_two,
    avg(d) AS mean_distance, max(d) AS max_distance, coalesce(sum(1 / d), 0) AS harmonic
FROM hubs LEFT JOIN distances ON hub = vertex GROUP BY vertex, degree
"""
