"""DuckDB reference queries for the catalog and tag jobs."""

from reelkin.plans.inputs_sql import GENRES, unquote_sql

_TAG_COUNTS = """
tag_counts AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS tag, count(DISTINCT user_id) AS user_count
    FROM movie_tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND trim(tag, ' ') <> ''
    GROUP BY ALL
)"""

NORMALIZED_CATALOG = rf"""
WITH {GENRES},
titles AS (
    SELECT movie_id, {unquote_sql("title")} AS text,
        TRY_CAST(regexp_extract(text, '\(([0-9]{{4}})\)$', 1) AS INT) AS release_year,
        CASE WHEN release_year IS NULL THEN text ELSE {unquote_sql("text[:-7]")} END AS name
    FROM movies
)
SELECT movie_id, name, release_year, coalesce(genre_list, []) AS genre_list,
    CASE WHEN name IS NULL THEN movie_id
        ELSE min(movie_id) OVER (PARTITION BY lower(name), release_year) END AS first_id
FROM titles
LEFT JOIN (SELECT movie_id, list(genre ORDER BY genre) AS genre_list FROM movie_genres GROUP BY ALL)
    USING (movie_id)
"""

TOP_TAGS_PER_MOVIE = f"""
WITH {_TAG_COUNTS}
SELECT movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY user_count DESC, tag))::INT AS rank,
    tag, user_count
FROM tag_counts QUALIFY rank <= 10
"""

SIMILAR_ITEMS_BY_TAGS = f"""
WITH {_TAG_COUNTS},
units AS (
    SELECT *, user_count / sqrt(sum(user_count * user_count) OVER (PARTITION BY movie_id)) AS weight
    FROM tag_counts
),
scores AS (
    SELECT b.movie_id, sum(a.weight * b.weight) AS score, count(*) AS shared_tags
    FROM units a JOIN units b USING (tag) WHERE a.movie_id = 1 AND b.movie_id <> 1 GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, shared_tags DESC, movie_id))::INT AS rank,
    movie_id, title, score, shared_tags
FROM scores LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10
"""
