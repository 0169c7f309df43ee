"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from reelkin.plans import (
    catalog,
    people,
    rating_reports,
)


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(job):
        job(spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_most_rated_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of(rating_reports.most_rated)
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_invalid_rating_filters_are_pushed_down(plan_of):
    filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(rating_reports.top_rated_by_genre))
    )
    assert "IsNotNull(user_id)" in filters and "LessThan(rating,Infinity)" in filters


def test_per_group_limits_apply_before_the_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(catalog.top_tags_per_movie)
    )


def test_filters_do_not_duplicate_split_expression(plan_of):
    assert plan_of(people.people_aged).count("split(") == 1
