import pytest

from martwright.context import INCREMENTAL_REFRESH
from martwright.operators.facts import merge_fact
from martwright.plans.initial import initial_mart
from martwright.plans.refresh import affected_lines, refresh, staged_fact_rows
from martwright.plans.refresh_jobs import (incremental_changes, merge_fact as merge_fact_job, refresh_idempotence,
                                           refresh_restart)
from martwright.sources.tables import read_batches, read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_changed_only_merge_equals_full_comparison(spark, request, which):
    folder = request.getfixturevalue(which)
    initial = initial_mart(spark, folder)
    batches = read_batches(spark, folder)
    refreshed = refresh(spark, initial, batches, changed_only=False)
    star = refreshed.star()
    staged = staged_fact_rows(refreshed.silver("sales_enriched"), star)
    affected = affected_lines(initial, batches, refreshed.silver("order_items_clean"))
    full = merge_fact(initial.star()["fact_sales"], staged, INCREMENTAL_REFRESH)
    limited = merge_fact(initial.star()["fact_sales"], staged, INCREMENTAL_REFRESH, affected=affected)
    cols = [c for c in full.columns]
    assert full.count() == limited.count() == star["fact_sales"].count()
    assert full.exceptAll(limited.select(*cols)).count() == 0
    assert limited.select(*cols).exceptAll(full).count() == 0
    assert affected.count() < staged.count()


def test_promotion_batch_changes_neither_merged_fact_nor_change_list(spark, odd_dir):
    items = read_table(spark, odd_dir, "order_item_batch").select("order_item_id")
    orders = read_table(spark, odd_dir, "order_batch").select("order_id")
    changes = incremental_changes(spark, odd_dir)
    assert changes.count() > 0
    assert changes.join(items, "order_item_id", "left_anti").join(orders, "order_id", "left_anti").count() == 0
    rows = merge_fact_job(spark, odd_dir).select("order_item_id", "order_id", "net_amount", "discount_amount")
    before = initial_mart(spark, odd_dir).star()["fact_sales"].select(rows.columns)
    changed = rows.exceptAll(before)
    assert changed.join(items, "order_item_id", "left_anti").join(orders, "order_id", "left_anti").count() == 0


def test_interrupted_and_repeated_refreshes_change_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = refresh_restart(spark, folder).collect()
    assert len(tables) == 23 and all(r.row_count > 0 and r.differing_rows == 0 for r in tables)
    again = refresh_idempotence(spark, folder).first()
    assert again.rows_before == again.rows_after > 0 and again.rows_changed == 0
