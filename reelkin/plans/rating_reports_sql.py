"""DuckDB reference queries for the rating reports."""

from reelkin.plans.inputs_sql import (
    DATED_RATINGS,
    GENRES,
    KEPT,
    VALID_RATINGS,
    csv_with_header_cte,
)

RATING_COUNTS = """
SELECT movie_id, title, count(*) AS rating_count FROM ratings JOIN movies USING (movie_id)
GROUP BY ALL
"""

MOST_RATED = f"""
SELECT (row_number() OVER (ORDER BY rating_count DESC, movie_id))::INT AS rank, *
FROM ({RATING_COUNTS}) QUALIFY rank <= 10
"""

POPULARITY_REPORT = f"""
SELECT *, printf('%5d | %s', movie_id, coalesce(title, 'null')) AS report_line FROM ({MOST_RATED})
"""

RATING_TEXT_COUNTS = f"""
WITH {csv_with_header_cte("rating_lines", "rating")}
SELECT rating, count(*) AS rating_count FROM headed WHERE whole AND rating IS NOT NULL
GROUP BY rating ORDER BY rating
"""

RATING_HISTOGRAM = f"""
SELECT (row_number() OVER (ORDER BY rating))::INT AS rank, * FROM ({RATING_TEXT_COUNTS})
"""

MOVIE_RATING_STATS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, title, count(rating) AS rating_count, count(DISTINCT user_id) AS user_count,
    avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
    median(rating) AS median_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable FULL JOIN movies USING (movie_id) GROUP BY ALL
"""

TOP_RATED_BY_GENRE = f"""
WITH {VALID_RATINGS}, {GENRES},
contenders AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM usable GROUP BY movie_id HAVING rating_count > 50
)
SELECT genre,
    (row_number() OVER (
        PARTITION BY genre ORDER BY round(mean_rating, 9) DESC, rating_count DESC, movie_id
    ))::INT AS rank,
    movie_id, title, rating_count, mean_rating
FROM contenders JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
QUALIFY rank <= 10
"""

POPULAR_BY_MONTH = f"""
WITH {DATED_RATINGS},
charts AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY n DESC, movie_id) AS place
    FROM (
        SELECT date_trunc('month', rating_day) AS first_day, movie_id, title, count(*) AS n
        FROM dated JOIN movies USING (movie_id) GROUP BY ALL
    )
)
SELECT strftime(c.first_day, '%Y-%m') AS month, c.place::INT AS rank, c.movie_id, c.title,
    c.n AS rating_count, coalesce(p.n, 0) AS previous_count, p.place AS previous_rank
FROM charts c
LEFT JOIN charts p ON p.movie_id = c.movie_id AND p.first_day = c.first_day - INTERVAL 1 MONTH
WHERE c.place <= 10
"""

_MEASURES = """
count(*) AS rating_count, count(DISTINCT user_id) AS user_count, avg(rating) AS mean_rating"""

GENRE_YEAR_SUMMARY = f"""
WITH {DATED_RATINGS}, {GENRES},
used AS (
    SELECT *, year(rating_day)::INT AS rating_year FROM dated
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
),
by_genre AS (SELECT * FROM used JOIN movie_genres USING (movie_id))
SELECT 'genre_year' AS level, genre, rating_year, {_MEASURES}
FROM by_genre GROUP BY genre, rating_year
UNION ALL SELECT 'genre', genre, NULL, {_MEASURES} FROM by_genre GROUP BY genre
UNION ALL SELECT 'year', NULL, rating_year, {_MEASURES} FROM used GROUP BY rating_year
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM used HAVING count(*) > 0
"""

USER_RATING_PROFILE = f"""
WITH {KEPT}, {GENRES},
favourites AS (
    SELECT user_id, genre AS top_genre FROM kept JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS movie_count, avg(rating) AS mean_rating,
    CASE WHEN abs(avg(above)) < 1e-9 THEN 0 ELSE avg(above) END AS generosity, top_genre
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY movie_id) AS above FROM kept)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_genre
"""

_HAS_MOVIE = "whole AND regexp_full_match(movieId, '[0-9]{1,18}')"

MOST_RATED_IN_DELIVERIES = f"""
SELECT (row_number() OVER (ORDER BY rating_count DESC, movie_id))::INT AS rank,
    movie_id, nullif(title, '') AS title, rating_count
FROM (
    WITH {csv_with_header_cte("rating_lines", "movieId")}
    SELECT TRY_CAST(movieId AS BIGINT) AS movie_id, count(*) AS rating_count
    FROM headed WHERE {_HAS_MOVIE} GROUP BY ALL
) JOIN (
    WITH {csv_with_header_cte("movie_lines", "movieId", "title")}
    SELECT TRY_CAST(movieId AS BIGINT) AS movie_id, arg_max_null(title, line_no) AS title
    FROM headed WHERE {_HAS_MOVIE} GROUP BY ALL
) USING (movie_id)
QUALIFY rank <= 10
"""

RATER_RETENTION = f"""
WITH {DATED_RATINGS},
activity AS (
    SELECT DISTINCT user_id, date_trunc('month', rating_day) AS active_month,
        min(date_trunc('month', rating_day)) OVER (PARTITION BY user_id) AS first_month
    FROM dated WHERE user_id IS NOT NULL
),
cohorts AS (SELECT first_month, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT strftime(first_month, '%Y-%m') AS cohort,
    date_diff('month', first_month, active_month)::INT AS months_since,
    cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (first_month) GROUP BY first_month, active_month, cohort_size
"""
