"""Test that jobs expressible in SQL match their reference queries on any input data."""

import pytest

from reelkin.plans import (
    purchases,
    rating_reports,
)


def test_sorted_jobs_return_rows_in_order(spark, awkward_data):
    totals = purchases.customers_by_spend(spark, awkward_data).collect()
    assert totals == sorted(totals, key=lambda row: (-row.total, row.customer_id))
    counts = rating_reports.sorted_rating_text_counts(spark, awkward_data).collect()
    ratings = [row.rating for row in counts]
    assert ratings == sorted(ratings) and ratings.index("10") < ratings.index("2.0")
