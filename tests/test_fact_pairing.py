"""Keys of repeated rows don't depend on how tables are split, and only changed months are written."""

import pytest
from pyspark.sql import functions as F
from martwright.operators.facts import AGREEMENT, TIE_ORDER, fact_changes, incremental_defaults
from martwright.operators.keys import next_key
from martwright.plans.initial import initial_mart
from martwright.plans.load_jobs import dim_key_ties
from martwright.plans.refresh import refreshed_mart, staged_fact_rows
from martwright.plans.refresh_jobs import merge_fact_pairing


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def merge_inputs(spark, folder):
    initial, refreshed = refreshed_mart(spark, folder, changed=("shop_orders", "order_items"))
    return initial.star()["fact_sales"], staged_fact_rows(refreshed.silver("sales_enriched"), refreshed.star())


def tie(row):
    return tuple((row[c] is not None, row[c]) for c in TIE_ORDER)


def test_keys_follow_ids_and_hashes(spark, folder):
    tables = {}
    for r in dim_key_ties(spark, folder).collect():
        tables.setdefault(r.table_name, []).append(r)
    assert len(tables) == 5
    for name, rows in tables.items():
        known = sorted((r for r in rows if r.row_key > 0), key=lambda r: r.row_key)
        assert [r.row_key for r in known] == list(range(1, len(known) + 1))
        order = [(r.business_id, *((r.customer_key, r.product_key, r.store_key, r.promotion_key) if name == "fact_sales" else ()), r.record_hash)
                 for r in known]
        assert order == sorted(order)
        unknown = [r for r in rows if r.row_key < 0]
        assert [(r.business_id, r.record_hash) for r in unknown] == ([] if name == "fact_sales" else [(-1, None)])
    promotions = {r.promotion_key: r.promotion_id for r in initial_mart(spark, folder).star()["dim_promotion"].collect()}
    assert promotions == {r.row_key: r.business_id for r in tables["dim_promotion"]}


def test_pairing_equals_a_plain_loop(spark, folder):
    fact, staged = merge_inputs(spark, folder)
    top = next_key(fact, "sales_key")
    lines, want = {}, {r.sales_key: ("kept", r.customer_key, r.net_amount) for r in fact.collect()}
    for side, rows in ((0, incremental_defaults(fact)), (1, staged)):
        for r in rows.collect():
            lines.setdefault(r.order_item_id, ([], []))[side].append(r)
    for item in sorted(lines):
        stored, fresh = sorted(lines[item][0], key=lambda r: r.sales_key), sorted(lines[item][1], key=tie)
        left = []
        for row in stored:
            same = next((i for i, f in enumerate(fresh) if all(f[c] == row[c] for c in AGREEMENT)), None)
            left.append(row) if same is None else fresh.pop(same)
        for row, f in zip(left, fresh):
            want[row.sales_key] = ("rewritten", f.customer_key, f.net_amount)
        for f in fresh[len(left):]:
            want[top] = ("new", f.customer_key, f.net_amount)
            top += 1
    got = {r.sales_key: (r.change_kind, r.customer_key, r.net_amount) for r in merge_fact_pairing(spark, folder).collect()}
    assert got == want and {"rewritten", "new"} <= {k for k, _, _ in got.values()}


def test_changes_do_not_depend_on_partitions(spark, odd_dir):
    fact, staged = merge_inputs(spark, odd_dir)
    first = fact_changes(fact, staged)
    second = fact_changes(fact.repartition(7, "net_amount"), staged.repartition(3, F.rand(5)))
    for a, b in zip(first, second):
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
