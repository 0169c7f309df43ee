"""DuckDB reference queries for the file ingestion jobs."""

from reelkin.plans.inputs_sql import (
    INCOMING_RATINGS,
    GRAPH,
    NAMES,
    PEOPLE,
    csv_with_header_cte,
)

PEOPLE_LINE_STATUSES = f"""
WITH {PEOPLE}
SELECT line_no, file_name, status, id, name, age, num_friends
FROM checked_people LEFT JOIN numbered_people USING (line_no)
"""

RATING_LINE_STATUSES = f"""
WITH {INCOMING_RATINGS}
SELECT line_no, file_name,
    CASE WHEN NOT whole THEN 'malformed' WHEN user_id IS NULL THEN 'bad_value' ELSE 'ok' END
        AS status,
    user_id, movie_id, delivered.rating, rated_at
FROM headed LEFT JOIN delivered USING (line_no)
"""

CLEANED_MOVIE_CELLS = f"""
WITH {csv_with_header_cte("movie_lines", "movieId", "title", "genres")}
SELECT line_no, movieId AS movie_id, title, genres FROM headed WHERE whole
"""

ADJACENCY_LINE_STATUSES = rf"""
WITH {GRAPH}
SELECT line_no,
    CASE WHEN src IS NOT NULL THEN 'ok' WHEN regexp_full_match(line, '[\s\v]*') THEN 'blank'
        ELSE 'bad_token' END AS status,
    src, neighbors
FROM graph_lines LEFT JOIN lists USING (line_no)
"""

NAME_ROWS = f"""
WITH {NAMES}
SELECT *, line_no = min(line_no) OVER (PARTITION BY id) AS is_first FROM name_rows
"""
