"""DuckDB reference queries for the final results of the purchase and adjacency streaming jobs."""

from reelkin.plans.inputs_sql import GRAPH, PURCHASES

CUSTOMER_SPEND = f"""
WITH {PURCHASES}
SELECT customer_id, sum(amount) AS total, count(*) AS purchase_count,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_total
FROM purchases GROUP BY customer_id
"""

DIRECTED_DEGREES = f"""
WITH {GRAPH}
SELECT vertex,
    (SELECT count(*) FROM edges WHERE src = vertex) AS out_degree,
    (SELECT count(*) FROM edges WHERE dst = vertex) AS in_degree,
    (SELECT count(DISTINCT dst) FROM edges WHERE src = vertex) AS distinct_out
FROM vertices
"""
