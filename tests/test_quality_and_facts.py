from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martwright.context import INCREMENTAL_REFRESH, INITIAL_LOAD, RunContext
from martwright.operators import quality as q
from martwright.operators.facts import FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, merge_fact
from martwright.operators.reconciliation import reconcile

FACT_SCHEMA = ("sales_key bigint, order_id bigint, order_item_id bigint, order_date_key int, customer_key bigint, "
               "product_key bigint, store_key bigint, promotion_key bigint, channel_key bigint, "
               "payment_method_key bigint, order_status_key bigint, quantity int, unit_price decimal(12,2), "
               "gross_amount decimal(14,2), discount_pct decimal(5,2), discount_amount decimal(14,2), "
               "net_amount decimal(14,2), source_discount_amount decimal(14,2), source_line_amount decimal(14,2), "
               "is_cancelled boolean, is_returned boolean, source_record_hash string, created_at timestamp, "
               "updated_at timestamp")
T0 = datetime(2026, 1, 1)


def fact_row(sk, item, qty=1, gross="10.00", disc="1.00", net="9.00", h="h", ck=1, pk=1):
    return (sk, 1, item, 20240101, ck, pk, -1, -1, 1, 1, 1, qty, D("10.00"), D(gross) if gross else None,
            D("10.00"), D(disc) if disc else None, D(net) if net else None, D("0.00"), D(gross) if gross else None,
            False, False, h, T0, T0)


def test_row_rules_each_have_a_failing_case(spark):
    rows = [fact_row(1, 1), fact_row(2, 2, qty=0), fact_row(3, 3, qty=-1, gross="-10.00", disc="-1.00", net="-9.00"),
            fact_row(4, 4, disc="12.00", net="-2.00"), fact_row(5, 5, net="9.50"), fact_row(6, 6, ck=-1, pk=-1),
            fact_row(7, 7, gross=None, disc=None, net=None)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.rule_name: r.failed_records for r in q.evaluate_row_rules(fact, q.fact_row_rules()).collect()}
    assert got == {"fact_unknown_customer": 1, "fact_unknown_product": 1, "negative_quantity": 2,
                   "negative_net_amount": 2, "discount_greater_than_gross": 2, "fact_sales_not_empty": 0,
                   "fact_sales_no_null_keys": 0, "net_amount_calculation": 1}
    empty = spark.createDataFrame([], FACT_SCHEMA)
    got = {r.rule_name: (r.failed_records, r.check_status) for r in q.evaluate_row_rules(empty, q.fact_row_rules()).collect()}
    assert got["fact_sales_not_empty"] == (1, "FAIL") and got["negative_quantity"] == (0, "PASS")


def test_duplicates_count_ids_not_rows(spark):
    fact = spark.createDataFrame([fact_row(1, 7), fact_row(2, 7), fact_row(3, 7), fact_row(4, 8), fact_row(5, 9),
                                  fact_row(6, 9)], FACT_SCHEMA)
    assert q.duplicated_order_items(fact).first().failed_records == 2


def test_results_replace_rows_of_the_same_run_and_gate_raises(spark):
    fact = spark.createDataFrame([fact_row(1, 1, qty=0)], FACT_SCHEMA)
    suite = q.evaluate_row_rules(fact, q.fact_row_rules())
    first = q.quality_results(None, suite, INITIAL_LOAD)
    other = q.quality_results(first, suite, RunContext("other-run", INITIAL_LOAD.now))
    again = q.quality_results(other, suite, INITIAL_LOAD)
    counts = {r.run_id: r["count"] for r in again.groupBy("run_id").count().collect()}
    assert counts == {"initial-load": 8, "other-run": 8}
    with pytest.raises(q.QualityGateFailed):
        q.quality_gate(again, "initial-load")
    ok = q.quality_results(None, q.evaluate_row_rules(spark.createDataFrame([fact_row(1, 1)], FACT_SCHEMA),
                                                      q.fact_row_rules()), INITIAL_LOAD)
    ordered = [r.rule_name for r in q.quality_gate(ok, "initial-load").collect()]
    assert ordered == sorted(ordered)


def _staged(spark, rows):
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    return fact.select("order_id", "order_item_id", *FACT_KEYS, *FACT_MEASURES, "source_record_hash")


def test_merge_rewrites_changed_inserts_new_keeps_rest_and_is_idempotent(spark):
    fact = spark.createDataFrame([fact_row(1, 10), fact_row(2, 11), fact_row(3, 12), fact_row(4, 12, h="h2")],
                                 FACT_SCHEMA)
    staged = _staged(spark, [fact_row(0, 10, ck=9),            # only a key differs: unchanged
                             fact_row(0, 11, qty=2, h="x"),    # changed: rewritten in place
                             fact_row(0, 12), fact_row(0, 12, h="h2"),  # both copies unchanged
                             fact_row(0, 13), fact_row(0, 14)])  # new lines
    once = merge_fact(fact, staged, INCREMENTAL_REFRESH, marker="chg")
    got = {r.sales_key: r for r in once.collect()}
    assert {k: r.chg for k, r in got.items()} == {1: "kept", 2: "updated", 3: "kept", 4: "kept", 5: "inserted",
                                                  6: "inserted"}
    assert got[1].customer_key == 1 and got[2].quantity == 2 and got[2].created_at == T0
    assert got[2].updated_at > T0 and got[5].order_item_id == 13 and got[6].order_item_id == 14
    twice = merge_fact(once.drop("chg"), staged, INCREMENTAL_REFRESH, marker="chg")
    assert {r.chg for r in twice.collect()} == {"kept"}


def test_merge_compares_measures_after_defaults_and_hash_only(spark):
    fact = spark.createDataFrame([fact_row(1, 10, gross=None, disc=None, net=None),
                                  fact_row(2, 11)], FACT_SCHEMA)
    zeroed = fact_row(0, 10, gross="0.00", disc="0.00", net="0.00")
    edited = fact_row(0, 11, disc="2.00", net="8.00")
    staged = _staged(spark, [zeroed, edited])
    got = {r.sales_key: r.chg for r in merge_fact(fact, staged, INCREMENTAL_REFRESH, marker="chg").collect()}
    assert got == {1: "kept", 2: "updated"}
    got = {r.sales_key: r.chg for r in merge_fact(fact, staged, INCREMENTAL_REFRESH, hash_only=True,
                                                  marker="chg").collect()}
    assert got == {1: "kept", 2: "kept"}
    assert FACT_COLUMNS[0] == "sales_key"


def test_registry_inserts_only_absent_rules_and_drives_the_suite(spark):
    reg = q.rule_registry(spark, INITIAL_LOAD)
    edited = reg.withColumn("is_active", F.col("rule_id") != "DQ008")
    again = q.rule_registry(spark, INITIAL_LOAD, edited)
    assert again.count() == 12 and again.where(~F.col("is_active")).count() == 1
    fact = spark.createDataFrame([fact_row(1, 1, qty=0)], FACT_SCHEMA)
    star = {"fact_sales": fact}
    rows = q.evaluate_row_rules(fact, q.fact_row_rules())
    active = again.where(F.col("is_active")).select("rule_name")
    kept = {r.rule_name for r in rows.join(active, "rule_name", "left_semi").collect()}
    assert "negative_quantity" not in kept and "fact_unknown_customer" in kept
    assert star


def test_star_query_groups_by_attributes_and_filters_on_dimensions(spark):
    from martwright.operators.star import star_query
    fact = spark.createDataFrame([fact_row(1, 1), fact_row(2, 2, net="5.00"), fact_row(3, 3, ck=2)], FACT_SCHEMA)
    fact = fact.withColumn("order_status_key", F.when(F.col("sales_key") == 3, 2).otherwise(1).cast("bigint"))
    status = spark.createDataFrame([(1, "completed", False, False), (2, "cancelled", True, False)],
                                   "order_status_key bigint, order_status_name string, is_cancelled boolean, "
                                   "is_returned boolean")
    star = {"fact_sales": fact, "dim_order_status": status}
    for name in ("dim_date", "dim_customer", "dim_product", "dim_store", "dim_promotion", "dim_channel",
                 "dim_payment_method"):
        star[name] = spark.createDataFrame([], "k bigint")
    by = {r.order_status_name: r for r in star_query(star, ["net_sales", "order_lines"], ["order_status_name"]).collect()}
    assert by["completed"].net_sales == D("14.00") and by["cancelled"].order_lines == 1
    flagged = star_query(star, ["order_lines"], ["dim_order_status.is_cancelled"]).collect()
    assert sorted((r.dim_order_status_is_cancelled, r.order_lines) for r in flagged) == [(False, 2), (True, 1)]
    kept = star_query(star, ["order_lines"], where=F.col("order_status_name") != "cancelled",
                      where_attributes=["order_status_name"]).first()
    assert kept.order_lines == 2


def test_orders_reconcile_with_their_lines(spark):
    orders = spark.createDataFrame([(1, D("30.00")), (2, D("9.00")), (3, None), (4, D("1.00"))],
                                   "order_id long, total_amount decimal(14,2)")
    lines = [(10, 1, "20.00", "20.00"), (11, 1, "10.00", "12.00"), (20, 2, "8.00", "8.00"), (30, 3, "5.00", None), (50, 5, None, "7.00")]
    lines = spark.createDataFrame([(i, o, a and D(a), g and D(g)) for i, o, a, g in lines],
                                  "order_item_id long, order_id long, source_line_amount decimal(14,2), gross_amount decimal(18,2)")
    winners = spark.createDataFrame([(11, D("50.00")), (20, None)], "order_item_id long, discount_pct decimal(5,2)")
    found = {r.order_id: r[1:] for r in reconcile(orders, lines, winners).collect()}
    assert found == {1: (30, 30, 26, 0, "match"), 2: (9, 8, 8, 1, "mismatch"), 3: (None, 5, None, None, "unknown"),
                     4: (1, None, None, None, "no_lines"), 5: (None, None, None, None, "no_order")}
