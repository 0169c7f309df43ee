"""DuckDB reference queries for the degree jobs."""

from reelkin.plans.inputs_sql import GRAPH, NAMES

VERTEX_DEGREES = f"""
WITH {GRAPH}, {NAMES}
SELECT vertex, name, degree, line_count FROM degrees LEFT JOIN names USING (vertex)
"""

MOST_CONNECTED_VERTEX = f"""
SELECT vertex, name, degree FROM ({VERTEX_DEGREES}) ORDER BY degree DESC, vertex DESC LIMIT 1
"""

GREATEST_DEGREE = f"SELECT vertex, degree FROM ({MOST_CONNECTED_VERTEX})"

NAMED_HUBS = f"""
SELECT (row_number() OVER (ORDER BY degree DESC, vertex DESC))::INT AS rank, vertex, name, degree
FROM ({VERTEX_DEGREES}) WHERE degree > 0 QUALIFY rank <= 10
"""

VERTEX_NAME = f"WITH {NAMES} SELECT * FROM names WHERE vertex = 5306"

DEGREE_DISTRIBUTION = f"""
WITH {GRAPH},
measured(measure, degree) AS (
    SELECT 'out', count(dst) FROM vertices LEFT JOIN edges ON src = vertex GROUP BY vertex
    UNION ALL SELECT 'in', count(src) FROM vertices LEFT JOIN edges ON dst = vertex GROUP BY vertex
    UNION ALL SELECT 'distinct', neighbor_count FROM neighbor_counts
)
SELECT measure, degree, count(*) AS vertex_count,
    (sum(count(*)) OVER (PARTITION BY measure ORDER BY degree DESC))::BIGINT AS at_least_count
FROM measured GROUP BY measure, degree
"""

REWRITTEN_ADJACENCY = f"""
WITH {GRAPH},
placed AS (
    SELECT vertex, neighbor, src IS NULL AND neighbor IS NOT NULL AS added,
        ((row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1) // 500)::INT AS chunk
    FROM vertices LEFT JOIN links USING (vertex)
    LEFT JOIN (SELECT DISTINCT * FROM edges) ON src = vertex AND dst = neighbor
)
SELECT vertex, chunk, concat_ws(' ', vertex, string_agg(neighbor, ' ' ORDER BY neighbor)) AS line,
    count(neighbor)::INT AS neighbor_count, (count(*) FILTER (added))::INT AS added_count
FROM placed GROUP BY vertex, chunk
"""
