"""Distinct counts per title: right for missing values, and made where the rows lie."""

from __future__ import annotations

from reelhouse.plans.analytics import crew_roles_per_title, title_locale_diversity


def _dealt_once(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return plan.count("Exchange hashpartitioning(title_id") == 1 and "Expand" not in plan


def test_crew_roles_count_distinct_credits_and_deal_the_rows_once(spark):
    rows = [
        ("t1", 1, "p1", "actor", None, "A"), ("t1", 1, "p1", "actor", None, "A"), ("t1", 2, "p1", "actor", None, "B"), ("t1", 3, None, "actor", "", None),
        ("t1", 4, "p2", "writer", "story", None), ("t1", 5, "p3", None, None, None), (None, 1, "p1", "actor", None, None),
    ]
    credits = spark.createDataFrame(rows, "title_id string, ordering int, person_id string, category string, job string, characters string")
    got = crew_roles_per_title(credits)
    assert sorted(map(tuple, got.collect())) == [("t1", "actor", 3, 1, 1, 2, 0.75), ("t1", "writer", 1, 1, 1, 0, 0.25)]
    assert _dealt_once(got)


def test_locale_diversity_counts_values_and_deals_the_rows_once(spark):
    rows = [("t1", 1, "US", None), ("t1", 1, "US", None), ("t1", 2, "FR", "fr"), ("t2", None, None, None), (None, 1, "US", "en")]
    got = title_locale_diversity(spark.createDataFrame(rows, "title_id string, ordering int, region string, language string"))
    assert sorted(map(tuple, got.collect())) == [("t1", 2, 1, 2), ("t2", 0, 0, 0)]
    assert _dealt_once(got)
