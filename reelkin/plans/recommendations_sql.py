"""DuckDB reference queries for the recommendation jobs."""

from reelkin.plans.inputs_sql import (
    KEPT,
    LIKES,
    TRAIN_TEST_SPLIT,
    VALID_RATINGS,
    cosine_subquery,
)

NEAREST_NEIGHBORS = f"""
WITH {VALID_RATINGS}
SELECT item_a AS movie_id,
    (row_number() OVER (PARTITION BY item_a ORDER BY score DESC, strength DESC, item_b))::INT
        AS rank,
    item_b AS similar_id, score, strength
FROM {cosine_subquery("usable")} WHERE score > 0.97 AND strength > 50 QUALIFY rank <= 10
"""

USER_RECOMMENDATIONS = f"""
WITH {LIKES},
candidates AS (
    SELECT user_id, similar_id AS movie_id, sum(score) AS weight, count(*)::INT AS support
    FROM likes JOIN ({NEAREST_NEIGHBORS}) USING (movie_id) GROUP BY user_id, similar_id
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, movie_id))::INT
        AS rank,
    movie_id, weight, support
FROM candidates ANTI JOIN usable USING (user_id, movie_id) QUALIFY rank <= 10
"""

BACKTEST_PREDICTIONS = f"""
WITH {TRAIN_TEST_SPLIT},
alike AS (SELECT * FROM {cosine_subquery("training")} WHERE score > 0.97 AND strength > 50)
SELECT h.user_id, h.movie_id, h.rating AS actual, count(score)::INT AS neighbor_count,
    sum(score * t.rating) / sum(score) AS predicted
FROM held_out h JOIN training t ON t.user_id = h.user_id
LEFT JOIN alike ON item_a = h.movie_id AND item_b = t.movie_id
GROUP BY ALL
"""

ITEM_PEARSON = f"""
WITH {KEPT}
SELECT a.movie_id AS item_a, b.movie_id AS item_b, count(*) AS strength,
    avg(a.rating) AS mean_a, avg(b.rating) AS mean_b,
    CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN NULL
        WHEN abs(corr(a.rating, b.rating)) < 1e-9 THEN 0
        ELSE corr(a.rating, b.rating) END AS correlation
FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING strength > 50
"""

ALSO_LIKED_RULES = f"""
WITH {LIKES},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes)
SELECT a.movie_id, b.movie_id AS also_id, count(*) AS support, support / a.fans AS confidence,
    confidence / (b.fans / (SELECT count(DISTINCT user_id) FROM likes)) AS lift,
    support / (a.fans + b.fans - support) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.fans, b.fans HAVING support >= 10
"""

FREQUENT_MOVIE_SETS = f"""
WITH RECURSIVE {LIKES},
holders(user_id, movie_ids, support) AS (
    SELECT user_id, [movie_id], 0::BIGINT FROM likes
    UNION ALL
    SELECT user_id, list_append(movie_ids, movie_id),
        count(*) OVER (PARTITION BY movie_ids, movie_id) AS users
    FROM holders JOIN likes USING (user_id) WHERE movie_id > movie_ids[-1]
    QUALIFY users >= 10 AND users * 2000 >= (SELECT count(DISTINCT user_id) FROM likes)
)
SELECT DISTINCT movie_ids, len(movie_ids)::INT AS set_size, support FROM holders WHERE set_size > 1
"""

SIMILAR_USERS = f"""
WITH {KEPT},
subjects AS (SELECT user_id FROM kept GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
scores AS (
    SELECT a.user_id, b.user_id AS similar_id, count(*) AS strength,
        coalesce(sum(a.rating * b.rating) / nullif(
            sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0) AS score
    FROM kept a JOIN kept b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    WHERE a.user_id IN (SELECT user_id FROM subjects) GROUP BY ALL HAVING strength >= 5
)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, strength DESC, similar_id
    ))::INT AS rank,
    similar_id, score, strength
FROM scores QUALIFY rank <= 10
"""

SIMILAR_ITEM_CLUSTERS = f"""
WITH RECURSIVE nearest AS ({NEAREST_NEIGHBORS}),
mutual AS (
    SELECT movie_id, similar_id FROM nearest INTERSECT SELECT similar_id, movie_id FROM nearest
),
chains(movie_id, origin) AS (
    SELECT movie_id, movie_id FROM mutual
    UNION SELECT similar_id, origin FROM chains JOIN mutual USING (movie_id)
)
SELECT movie_id, count(DISTINCT similar_id)::INT AS link_count, min(origin) AS cluster_id,
    count(DISTINCT origin) AS cluster_size
FROM chains JOIN mutual USING (movie_id) GROUP BY movie_id
"""
