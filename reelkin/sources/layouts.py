"""Field definitions for the raw people, purchase, rating, catalogue and zone files."""

from reelkin.functions.text import ID_PATTERN
from reelkin.sources.delimited import Field

MONEY = "decimal(38,4)"

PEOPLE = (
    Field("id", "bigint"),
    Field("name"),
    Field("age", "int"),
    Field("num_friends", "int"),
)

PURCHASES = (
    Field("customer_id", "bigint"),
    Field("product"),
    Field("amount", MONEY, "[+-]?[0-9]{1,12}([.][0-9]{1,4})?"),
)

RATINGS = (
    Field("user_id", "bigint", ID_PATTERN, header="userId"),
    Field("movie_id", "bigint", ID_PATTERN, header="movieId"),
    Field("rating", "double", "-?[0-9]{1,9}([.][0-9]+)?"),
    Field("rated_at", "bigint", "[0-9]{0,18}", header="timestamp"),
)

MOVIES = (
    Field("movie_id", "bigint", ID_PATTERN, header="movieId"),
    Field("title"),
    Field("genres"),
)

TAGS = (
    Field("user_id", "bigint", ID_PATTERN, header="userId"),
    Field("movie_id", "bigint", ID_PATTERN, header="movieId"),
    Field("tag"),
    Field("tagged_at", "bigint", "[0-9]{0,18}", header="timestamp"),
)

ZONE_PROPERTIES = {
    "name": "string",
    "kind": "string",
    "district": "string",
    "population": "bigint",
    "active": "boolean",
}
