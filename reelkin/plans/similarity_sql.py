"""DuckDB reference queries for the similarity jobs."""

from reelkin.plans.inputs_sql import VALID_RATINGS, cosine_subquery, unquote_sql

CO_RATING_PAIRS = f"""
WITH {VALID_RATINGS}
SELECT a.user_id, a.movie_id AS item_a, b.movie_id AS item_b,
    a.rating AS rating_a, b.rating AS rating_b
FROM usable a JOIN usable b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

ITEM_COSINE = f"WITH {VALID_RATINGS} SELECT * FROM {cosine_subquery('usable')} WHERE item_a < item_b"

FRESH_STORE_SUMMARY = f"""
SELECT 'computed' AS action, count(*) AS pair_count,
    coalesce(sum(strength), 0)::BIGINT AS strength_sum, avg(score) AS mean_score
FROM ({ITEM_COSINE})
"""

MOVIES_ABOVE_THRESHOLDS = f"""
WITH {VALID_RATINGS}
SELECT item_b AS movie_id, score, strength FROM {cosine_subquery("usable")}
WHERE item_a = 1 AND score > 0.97 AND strength > 50
"""

CLOSEST_MOVIES = f"""
SELECT *, (row_number() OVER (ORDER BY score DESC, strength DESC, movie_id))::INT AS rank
FROM ({MOVIES_ABOVE_THRESHOLDS}) QUALIFY rank <= 10
"""

SIMILAR_ITEMS = f"""
SELECT rank, movie_id, {unquote_sql("title")} AS title, score, strength
FROM ({CLOSEST_MOVIES}) LEFT JOIN movies USING (movie_id)
"""

SIMILARITY_REPORT_LINES = f"""
SELECT rank,
    printf('%5d %s%s    score: %.6f%%    strength: %d', movie_id, shown,
        repeat(' ', 40 - length(shown)), score * 100, strength) AS report_line
FROM (SELECT *, coalesce(title, 'null') AS shown FROM ({SIMILAR_ITEMS}))
"""

REFRESHED_PAIRS = f"""
WITH {VALID_RATINGS},
earlier AS (SELECT * FROM usable WHERE rated_at IS NULL OR rated_at < 1727740800)
SELECT item_a, item_b, o.score AS old_score, coalesce(o.strength, 0) AS old_strength,
    n.score, n.strength
FROM {cosine_subquery("usable")} n LEFT JOIN {cosine_subquery("earlier")} o USING (item_a, item_b)
WHERE item_a < item_b AND n.strength > coalesce(o.strength, 0)
"""
