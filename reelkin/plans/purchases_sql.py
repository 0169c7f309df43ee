"""DuckDB reference queries for the purchase reports."""

from reelkin.plans.inputs_sql import PURCHASES

CUSTOMER_TOTALS = f"""
WITH {PURCHASES}
SELECT customer_id, sum(amount) AS total FROM purchases GROUP BY customer_id
ORDER BY total DESC, customer_id
"""

SPEND_BY_CUSTOMER = f"""
SELECT row_number() OVER (ORDER BY total DESC, customer_id) AS rank, * FROM ({CUSTOMER_TOTALS})
"""

SPEND_CONCENTRATION = f"""
WITH banded AS (
    SELECT (1 + 100 * (rank - 1) // count(*) OVER ())::INT AS band, total FROM ({SPEND_BY_CUSTOMER})
),
bands AS (
    SELECT band, count(*) AS customer_count, sum(total) AS band_total, min(total) AS min_total,
        max(total) AS max_total, sum(sum(total)) OVER (ORDER BY band) AS running_total
    FROM banded GROUP BY band
)
SELECT *, running_total::DOUBLE / nullif(sum(band_total) OVER (), 0)::DOUBLE AS running_share
FROM bands
"""
