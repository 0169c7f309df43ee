"""DuckDB reference queries for the people reports."""

from reelkin.plans.inputs_sql import PEOPLE

TYPED_PEOPLE = f"WITH {PEOPLE} SELECT * FROM people"

PEOPLE_NAMES = f"WITH {PEOPLE} SELECT name FROM people"

PEOPLE_UNDER_21 = f"WITH {PEOPLE} SELECT * FROM people WHERE age < 21"

TEENAGERS = f"WITH {PEOPLE} SELECT * FROM people WHERE age BETWEEN 13 AND 19"

PEOPLE_PER_AGE = (
    f"WITH {PEOPLE} SELECT age, count(*) AS people_count FROM people GROUP BY age"
)

AGES_IN_TEN_YEARS = f"WITH {PEOPLE} SELECT name, age + 10 AS age FROM people"

PEOPLE_PREVIEW = (
    f"WITH {PEOPLE} SELECT * FROM numbered_people ORDER BY line_no LIMIT 20"
)

PEOPLE_PROFILE = f"""
SELECT 'under_21' AS section, * FROM ({PEOPLE_UNDER_21})
UNION ALL BY NAME SELECT 'names' AS section, * FROM ({PEOPLE_NAMES})
UNION ALL BY NAME SELECT 'age_counts' AS section, * FROM ({PEOPLE_PER_AGE})
UNION ALL BY NAME SELECT 'age_plus_10' AS section, * FROM ({AGES_IN_TEN_YEARS})
"""

FRIENDS_BY_AGE = f"""
WITH {PEOPLE}
SELECT age, count(*) AS people_count, avg(num_friends) AS mean_friends,
    median(num_friends::DOUBLE) AS median_friends, max(num_friends) AS max_friends
FROM people GROUP BY age
"""
