"""Physical plans of the reports: no Python evaluation, no whole-table window.

The only window without a partition key is the one over the slice offsets of
exact ranking, which has one row per slice however large the data is.
"""

from __future__ import annotations

import re

import pytest

from basketlens.plans import cleaning
from basketlens.plans import from_folder as q
from basketlens.sources.tables import read_raw_tables
from tests.conftest import data_dir

REPORTS = [
    "rfm_segmentation", "top_categories", "demographics_detailed", "demographics_summary",
    "loyalty_levels", "rating_insights", "customer_ltv", "churn_status", "customer_summary",
    "monetary_rank", "vip_threshold", "clean_orders", "clean_customers",
]
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonUDF")


def _nodes(node):
    """Every physical operator under ``node``, through adaptive stages and subqueries."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(node.executedPlan())
        return
    if name.endswith("QueryStageExec"):
        yield from _nodes(node.plan())
        return
    if name == "ReusedExchangeExec":
        yield from _nodes(node.child())
        return
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    subqueries = node.subqueries()
    for i in range(subqueries.size()):
        yield from _nodes(subqueries.apply(i))


def _seq(seq):
    return [seq.apply(i).toString() for i in range(seq.size())]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, name):
    df = getattr(q, name)(spark, data_dir("odd"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    assert not PYTHON_NODES.search(plan.toString())
    windows = [n for n in _nodes(plan) if n.getClass().getSimpleName() == "WindowExec"]
    for w in windows:
        partition, order = _seq(w.partitionSpec()), _seq(w.orderSpec())
        # unpartitioned windows only run over the per-slice offsets of exact ranking
        assert partition or (len(order) == 1 and order[0].startswith("slice"))
    if name in ("rfm_segmentation", "customer_ltv", "loyalty_levels", "monetary_rank"):
        assert windows


def test_filters_and_columns_reach_the_scan(spark):
    plan = q.round_money(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(order_value)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_value:double,loaded_at:timestamp_ntz>" in plan
    plan = q.filter_rating_range(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "LessThanOrEqual(rating,5.0)" in plan


def test_orders_are_shuffled_once_for_rows_and_mean(spark):
    cleaned = cleaning.clean_orders(read_raw_tables(spark, data_dir("odd"))["orders"])
    cleaned.collect()
    assert "ReusedExchange" in cleaned._jdf.queryExecution().executedPlan().toString()
