"""Plan properties: catalog reads stay JVM-side, never cross-join, and push filters to the scan."""

import pytest

from stockyard.plans import jobs

AS_OF = "2026-07-01 00:00:00"


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: jobs.hot_selling(s, d, as_of=AS_OF),
    lambda s, d: jobs.list_products(s, d),
    lambda s, d: jobs.units_sold(s, d, as_of=AS_OF),
    lambda s, d: jobs.product_cards(s, d),
    lambda s, d: jobs.check_references(s, d),
    lambda s, d: jobs.validate_user_events(s, d),
])
def test_no_python_or_cartesian(spark, sf_dir, build):
    text = plan_text(build(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_sales_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(jobs.units_sold(spark, sf_dir, as_of=AS_OF))
    assert "PushedFilters: [IsNotNull(created_at), In(status" in text
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in text


def test_partial_aggregation_before_shuffle(spark, sf_dir):
    text = plan_text(jobs.units_sold(spark, sf_dir, as_of=AS_OF))
    assert "partial_sum(quantity" in text


def test_a_page_is_picked_before_variants_are_counted(spark, sf_dir):
    plan = jobs.list_products(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    counted = plan[plan.index("count(1)"):]
    assert "LeftSemi" in counted and "GlobalLimit 15" in counted[counted.index("LeftSemi"):]
