"""Plan checks: line-level work stays in the JVM, has no cartesian products and no window
that moves every row into one partition."""

import contextlib
import io
import re

from martwright.context import INITIAL_LOAD
from martwright.operators import quality as q
from martwright.operators.cleanse import CLEANERS
from martwright.operators.facts import fact_rows, resolve_keys
from martwright.operators.promotions import order_lines, promotion_candidates, resolve_promotions
from martwright.operators.sales import sales_enriched
from martwright.plans.initial import initial_mart
from martwright.plans.report_jobs import monthly_channel_kpis_of
from martwright.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def assert_line_level_plan(df):
    plan = plan_of(df)
    for name in FORBIDDEN:
        assert name not in plan, name
    # A window over line-level rows must be partitioned (formatted plans list the
    # partition spec right after the window expressions).
    for spec in re.findall(r"Arguments: \[.*?\], (\[.*?\]), \[", plan):
        assert spec != "[]", spec


def test_line_level_plans(spark, sf001):
    clean = {n: CLEANERS[n](read_table(spark, sf001, n), INITIAL_LOAD) for n in ("shop_orders", "order_items", "promotions")}
    resolution = resolve_promotions(promotion_candidates(order_lines(clean["order_items"], clean["shop_orders"]),
                                                         clean["promotions"], [1, 2]), INITIAL_LOAD)
    assert_line_level_plan(resolution)
    assert "WindowGroupLimit" in plan_of(resolution)
    mart = initial_mart(spark, sf001)
    s = mart.silver
    enriched = sales_enriched(s("orders_clean"), s("order_items_clean"), s("promotion_resolution"),
                              s("customers_clean"), s("products_clean"), s("stores_clean"), INITIAL_LOAD,
                              hot_customers=[1], hot_products=[1])
    assert_line_level_plan(enriched)
    star = mart.star()
    assert_line_level_plan(resolve_keys(fact_rows(s("sales_enriched")), star, hot_customers=[1], hot_products=[1]))
    assert_line_level_plan(monthly_channel_kpis_of(star))
    assert_line_level_plan(q.evaluate_row_rules(star["fact_sales"], q.fact_row_rules()))


def test_scans_read_only_needed_columns(spark, sf001):
    star = initial_mart(spark, sf001).star()
    plan = plan_of(monthly_channel_kpis_of(star))
    fact_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "sales_key" in line]
    for line in fact_schema:
        assert "source_record_hash" not in line and "unit_price" not in line
