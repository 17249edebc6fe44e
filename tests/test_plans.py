"""Physical-plan properties: no Python in the hot path, no cartesian products,
map-side top-k, and predicates and columns pushed into the Parquet scan."""

import pytest

from coview.operators.parsing import parse_click_lines
from coview.plans import also_viewed, clicks, hot_items, related_items
from coview.sources.days import in_range


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def ranked_pairs(spark, tables_dir):
    return related_items.rank_related(related_items.related_pairs(related_items.session_views(spark, tables_dir)))


# The computing plans (the published jobs return their checkpointed result).
JOBS = {
    "also_viewed": also_viewed.click_log_lists,
    "related_items": ranked_pairs,
    "hot_items": hot_items.hot_lists_as_of,
    "true_cosine_neighbors": related_items.true_cosine_neighbors,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["related_items", "hot_items"])
def test_top_k_is_pruned_before_the_shuffle(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_day_range_and_columns_reach_the_scan(spark, sf001):
    lines = clicks.click_lines(spark, sf001).where(in_range("log_day", "2024-04-01", "2024-04-30"))
    plan = parse_click_lines(lines).select("item_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_day), GreaterThanOrEqual(log_day" in plan
    assert "file_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
