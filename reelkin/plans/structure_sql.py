"""DuckDB reference queries for the centrality, cohesion and community detection jobs."""

from reelkin.plans.inputs_sql import GRAPH

_WALK = """
outgoing AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
scores(step, vertex, score, restart) AS (
    SELECT 0, vertex, restart, restart FROM restarts
    UNION ALL
    SELECT step + 1, vertex, 0.15 * restart + 0.85 * (
        coalesce(received, 0) + restart * (
            SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges ON src = vertex)
    ), restart
    FROM scores LEFT JOIN (
        SELECT dst, sum(score * share) AS received FROM scores JOIN outgoing ON src = vertex
        GROUP BY dst
    ) ON dst = vertex
    WHERE step < 10
)
SELECT vertex, score FROM scores WHERE step = 10 AND score > 0"""

PAGERANK = f"""
WITH RECURSIVE {GRAPH},
restarts AS (SELECT vertex, 1 / count(*) OVER () AS restart FROM vertices), {_WALK}
"""

PERSONALIZED_PAGERANK = f"""
WITH RECURSIVE {GRAPH},
restarts AS (
    SELECT vertex, (vertex = 5306)::DOUBLE AS restart
    FROM (SELECT vertex FROM vertices UNION SELECT 5306)
), {_WALK}
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
floods(vertex, origin) AS (
    SELECT vertex, vertex FROM vertices
    WHERE vertex NOT IN (SELECT vertex FROM links WHERE neighbor < vertex)
    UNION SELECT neighbor, origin FROM floods JOIN links USING (vertex) WHERE neighbor > origin
)
SELECT vertex, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM floods GROUP BY vertex
"""

LABEL_COMMUNITIES = f"""
WITH RECURSIVE {GRAPH},
voters AS (SELECT * FROM links UNION ALL SELECT vertex, vertex FROM vertices),
labelled(step, vertex, community) AS (
    SELECT 0, vertex, vertex FROM vertices
    UNION ALL
    SELECT step + 1, neighbor, community FROM labelled JOIN voters USING (vertex) WHERE step < 10
    GROUP BY step, neighbor, community
    QUALIFY row_number() OVER (PARTITION BY neighbor ORDER BY count(*) DESC, community DESC) = 1
)
SELECT vertex, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labelled WHERE step = 10
"""

TRIANGLE_CLUSTERING = f"""
WITH {GRAPH},
closed AS (
    SELECT a.vertex, count(*) AS found
    FROM links a JOIN links b ON a.vertex = b.vertex AND a.neighbor < b.neighbor
    JOIN links c ON c.vertex = a.neighbor AND c.neighbor = b.neighbor
    GROUP BY a.vertex
)
SELECT vertex, neighbor_count, coalesce(found, 0) AS triangles,
    coalesce(found / (neighbor_count * (neighbor_count - 1) / 2), 0) AS clustering
FROM neighbor_counts LEFT JOIN closed USING (vertex)
"""

LINK_SUGGESTIONS = f"""
WITH {GRAPH},
subjects AS (SELECT * FROM neighbor_counts ORDER BY neighbor_count DESC, vertex DESC LIMIT 10),
candidates AS (
    SELECT s.vertex, s.neighbor_count, b.neighbor, count(*) AS shared
    FROM subjects s JOIN links a ON a.vertex = s.vertex JOIN links b ON b.vertex = a.neighbor
    WHERE b.neighbor <> s.vertex GROUP BY ALL
)
SELECT c.vertex,
    (row_number() OVER (PARTITION BY c.vertex ORDER BY shared DESC, neighbor))::INT AS rank,
    neighbor AS candidate, shared,
    shared / (c.neighbor_count + n.neighbor_count - shared) AS jaccard
FROM (SELECT * FROM candidates ANTI JOIN links USING (vertex, neighbor)) c
JOIN neighbor_counts n ON n.vertex = neighbor
QUALIFY rank <= 10
"""
