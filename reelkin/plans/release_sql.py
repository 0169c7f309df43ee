"""DuckDB reference query for the published dataset, excluding public ids."""

RELEASED_ROWS = """
WITH kept AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        AND rating BETWEEN 0.5 AND 5 AND 2 * rating = round(2 * rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
),
rated AS (SELECT * FROM kept QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
tagged AS (
    SELECT DISTINCT * FROM movie_tags
    WHERE movie_id IS NOT NULL AND tag <> '' AND user_id IN (SELECT user_id FROM rated)
)
SELECT 'ratings' AS dataset, * FROM rated
UNION ALL BY NAME SELECT 'tags' AS dataset, * FROM tagged
UNION ALL BY NAME SELECT 'movies' AS dataset, *
FROM (SELECT movie_id FROM rated UNION SELECT movie_id FROM tagged)
LEFT JOIN movies USING (movie_id)
"""
