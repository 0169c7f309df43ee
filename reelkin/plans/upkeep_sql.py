"""DuckDB reference queries for the audit, upsert and archive jobs."""

from reelkin.plans.inputs_sql import (
    INCOMING_RATINGS,
    VALID_RATINGS,
    csv_with_header_cte,
)

RATINGS_AUDIT = """
WITH identified AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
counts(rule, bad_rows) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings
        WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - count(*)
        FROM (SELECT DISTINCT * FROM ratings)
    UNION ALL SELECT 'rated_again', count(*) - count(DISTINCT (user_id, movie_id))
        FROM (SELECT DISTINCT * FROM identified)
)
SELECT *, (SELECT count(*) FROM ratings) AS total_rows FROM counts
"""

MERGED_RATINGS = f"""
WITH {VALID_RATINGS}, {INCOMING_RATINGS},
winners AS (
    SELECT user_id, movie_id, rating, rated_at
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM delivered)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)
SELECT w.*, CASE
    WHEN count(s.rating) = 0 THEN 'inserted'
    WHEN bool_or(s.rating = w.rating AND s.rated_at IS NOT DISTINCT FROM w.rated_at) THEN 'kept'
    ELSE 'updated' END AS change
FROM winners w LEFT JOIN usable s ON s.user_id = w.user_id AND s.movie_id = w.movie_id
GROUP BY ALL
"""

MERGED_MOVIES = f"""
WITH {csv_with_header_cte("movie_lines", "movieId", "title", "genres")},
delivered AS (
    SELECT TRY_CAST(movieId AS BIGINT) AS movie_id, nullif(title, '') AS title,
        nullif(genres, '') AS genres, line_no AS source_line_no
    FROM headed WHERE whole AND regexp_full_match(movieId, '[0-9]{{1,18}}')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
)
SELECT d.*, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
    ELSE 'kept' END AS change
FROM delivered d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL
SELECT movie_id, title, genres, NULL, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

ARCHIVE_STATS = """
SELECT CASE WHEN rated_at BETWEEN 0 AND 253402300799
        THEN year(DATE '1970-01-01' + (rated_at // 86400)::INT)::VARCHAR
        ELSE 'unknown' END AS period,
    count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
    count(*) - count(title) AS untitled_count,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT * FROM ratings) LEFT JOIN movies USING (movie_id)
GROUP BY ALL
"""
