"""DuckDB reference queries for the final results of the rating streaming jobs."""

from reelkin.plans.inputs_sql import DATED_RATINGS, KEPT, VALID_RATINGS, cosine_subquery

DAILY_HISTOGRAM = f"""
WITH {DATED_RATINGS}
SELECT rating_day, rating, count(*) AS rating_count,
    (sum(count(*)) OVER (PARTITION BY rating_day))::BIGINT AS day_count
FROM dated WHERE isfinite(rating) GROUP BY rating_day, rating
"""

TRENDING_ITEMS = f"""
WITH {DATED_RATINGS},
windowed AS (
    SELECT (rated_at // 604800 - unnest([0, 1, 2, 3])) * 604800 AS window_start, movie_id, title
    FROM dated JOIN movies USING (movie_id)
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS rank,
    movie_id, title, count(*) AS rating_count
FROM windowed GROUP BY window_start, movie_id, title QUALIFY rank <= 10
"""

LATEST_RATINGS = f"""
WITH {KEPT}
SELECT user_id, movie_id, kept.rating, kept.rated_at, count(*) AS version_count
FROM kept JOIN (SELECT DISTINCT * FROM usable) USING (user_id, movie_id) GROUP BY ALL
"""

WATCHED_MOVIE_SIMILARITIES = f"""
WITH {VALID_RATINGS}
SELECT item_b AS movie_id, score, strength, score > 0.97 AND strength > 50 AS recommended
FROM {cosine_subquery("usable")} WHERE item_a = 1
"""

RATING_SESSIONS = f"""
WITH {DATED_RATINGS},
moments AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS silence
    FROM dated WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY user_id ORDER BY rated_at)
        AS sitting
    FROM moments
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS rating_count,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""
