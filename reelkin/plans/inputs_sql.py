"""DuckDB common table expressions for the cleaned inputs, shared by the ``*_sql`` modules."""

VALID_RATINGS = """
usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

KEPT = f"""{VALID_RATINGS},
kept AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

TRAIN_TEST_SPLIT = f"""{KEPT},
held_out AS (
    SELECT * FROM kept
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) = 1
),
training AS (SELECT * FROM kept EXCEPT SELECT * FROM held_out)"""

LIKES = f"""{VALID_RATINGS},
likes AS (SELECT DISTINCT user_id, movie_id FROM usable WHERE rating >= 4)"""

DATED_RATINGS = """
dated AS (
    SELECT *, DATE '1970-01-01' + TRY_CAST(rated_at // 86400 AS INT) AS rating_day
    FROM ratings WHERE rated_at BETWEEN 0 AND 253402300799
)"""

GENRES = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)')
)"""

PEOPLE = """
checked_people AS (
    SELECT *, CASE
        WHEN len(cells) < 4 THEN 'short'
        WHEN regexp_full_match(cells[1], '[+-]?[0-9]{1,18}')
            AND regexp_full_match(cells[3], '[+-]?[0-9]{1,9}')
            AND regexp_full_match(cells[4], '[+-]?[0-9]{1,9}') THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM (SELECT *, string_split(line, ',') AS cells FROM people_lines)
),
numbered_people AS (
    SELECT line_no, TRY_CAST(cells[1] AS BIGINT) AS id, cells[2] AS name,
        TRY_CAST(cells[3] AS INT) AS age, TRY_CAST(cells[4] AS INT) AS num_friends
    FROM checked_people WHERE status = 'ok'
),
people AS (SELECT * EXCLUDE (line_no) FROM numbered_people)"""

PURCHASES = """
purchases AS (
    SELECT TRY_CAST(cells[1] AS BIGINT) AS customer_id,
        TRY_CAST(cells[3] AS DECIMAL(38, 4)) AS amount
    FROM (SELECT string_split(line, ',') AS cells FROM purchase_lines)
    WHERE regexp_full_match(cells[1], '[+-]?[0-9]{1,18}')
        AND regexp_full_match(cells[3], '[+-]?[0-9]{1,12}([.][0-9]{1,4})?')
)"""

GRAPH = r"""
lists AS (
    SELECT line_no, ids[1] AS src, ids[2:] AS neighbors
    FROM (
        SELECT line_no, TRY_CAST(regexp_extract_all(line, '[0-9]+') AS BIGINT[]) AS ids
        FROM graph_lines
        WHERE regexp_full_match(line, '[\s\v]*[0-9]{1,18}([\s\v]+[0-9]{1,18})*[\s\v]*')
    )
),
edges AS (SELECT src, unnest(neighbors) AS dst FROM lists),
vertices AS (SELECT src AS vertex FROM lists UNION SELECT dst FROM edges),
links AS (
    SELECT src AS vertex, dst AS neighbor FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst
),
neighbor_counts AS (
    SELECT vertex, count(neighbor) AS neighbor_count
    FROM vertices LEFT JOIN links USING (vertex) GROUP BY vertex
),
degrees AS (
    SELECT src AS vertex, sum(len(neighbors))::BIGINT AS degree, count(*) AS line_count
    FROM lists GROUP BY src
),
hubs AS (SELECT * FROM degrees WHERE degree > 0 ORDER BY degree DESC, vertex DESC LIMIT 10)"""


def unquote_sql(expr: str) -> str:
    """Build SQL that removes double quotes and surrounding whitespace from ``expr``."""
    return rf"""regexp_replace(replace({expr}, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""


_HAS_BALANCED_QUOTES = """len(string_split(line, '"')) % 2 = 1"""

NAMES = rf"""
name_rows AS (
    SELECT line_no, TRY_CAST(tokens[1] AS BIGINT) AS id, tokens[2] AS name
    FROM (
        SELECT line_no, list_transform(
            regexp_extract_all(line, '(?:[^\s\v"]|"[^"]*")+'), lambda t: {unquote_sql("t")}) AS tokens
        FROM name_lines WHERE {_HAS_BALANCED_QUOTES}
    )
    WHERE len(tokens) > 1 AND regexp_full_match(tokens[1], '[0-9]{{1,18}}')
),
names AS (SELECT id AS vertex, arg_min(name, line_no) AS name FROM name_rows GROUP BY id)"""


def csv_with_header_cte(table: str, *columns: str) -> str:
    """Build the ``headed`` CTE: CSV rows parsed by header, with ``whole`` true if well-formed."""
    select_list = ", ".join(
        f"""cells[list_position(header, '{name}')] AS "{name}\"""" for name in columns
    )
    return f"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"?)*)', 1), lambda c: {unquote_sql("c")}
    ) AS cells
    FROM {table}
),
headed AS (
    SELECT line_no, file_name, {_HAS_BALANCED_QUOTES} AND len(cells) >= len(header) AS whole, {select_list}
    FROM split_lines
    JOIN (SELECT file_name, arg_min(cells, line_no) AS header FROM split_lines GROUP BY file_name)
        USING (file_name)
    WHERE cells[1] <> header[1]
)"""


INCOMING_RATINGS = f"""{csv_with_header_cte("rating_lines", "userId", "movieId", "rating", "timestamp")},
delivered AS (
    SELECT line_no, TRY_CAST(userId AS BIGINT) AS user_id, TRY_CAST(movieId AS BIGINT) AS movie_id,
        TRY_CAST(rating AS DOUBLE) AS rating, TRY_CAST("timestamp" AS BIGINT) AS rated_at
    FROM headed
    WHERE whole AND regexp_full_match(userId, '[0-9]{{1,18}}')
        AND regexp_full_match(movieId, '[0-9]{{1,18}}')
        AND regexp_full_match(headed.rating, '-?[0-9]{{1,9}}([.][0-9]+)?')
        AND regexp_full_match("timestamp", '[0-9]{{0,18}}')
)"""


def cosine_subquery(source: str) -> str:
    """Build a subquery for the cosine similarity of each ordered item pair in a ratings table."""
    return f"""(
    SELECT item_a, item_b, coalesce(xy / nullif(sqrt(xx) * sqrt(yy), 0), 0) AS score, strength
    FROM (
        SELECT a.movie_id AS item_a, b.movie_id AS item_b, count(*) AS strength,
            sum(a.rating * b.rating) AS xy, sum(a.rating * a.rating) AS xx,
            sum(b.rating * b.rating) AS yy
        FROM {source} a JOIN {source} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY ALL
    )
)"""
