from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martwright.context import INCREMENTAL_REFRESH, INITIAL_LOAD
from martwright.operators.dimensions import versioned_initial
from martwright.operators.merge import (DuplicateSourceKey, delete_where, detect_changes, insert_if_absent,
                                        replace_by_key, scd1, scd2, update_where, upsert)
from martwright.operators.cleanse import clean_customers

T = "id bigint, v string, src string"


def test_upsert_replaces_all_target_rows_of_a_key_inserts_new_and_keeps_rest(spark):
    target = spark.createDataFrame([(1, "a", "t"), (1, "a2", "t"), (2, "b", "t"), (None, "n", "t")], T)
    batch = spark.createDataFrame([(1, None, "s"), (3, "c", "s"), (3, "c", "s"), (None, "m", "s")], T)
    out = upsert(target, batch, "id", {"src": F.lit("incremental")}, marker="chg").collect()
    got = sorted((r.id if r.id is not None else -9, r.v or "", r.src, r.chg) for r in out)
    assert got == sorted([(1, "", "incremental", "updated"), (1, "", "incremental", "updated"),
                          (2, "b", "t", "kept"), (-9, "n", "t", "kept"),
                          (3, "c", "incremental", "inserted"), (-9, "m", "incremental", "inserted")])


def test_upsert_rejects_different_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a", "t")], T)
    batch = spark.createDataFrame([(1, "x", "s"), (1, "y", "s")], T)
    with pytest.raises(DuplicateSourceKey):
        upsert(target, batch, "id")


def test_update_reads_old_row_and_delete_keeps_null_condition(spark):
    df = spark.createDataFrame([(1, D("10.00")), (2, None), (3, D("5.00"))], "id int, p decimal(12,2)")
    up = {r.id: r.p for r in update_where(df, F.col("p") > 6, {"p": F.col("p") * 2, "id": F.col("id")}).collect()}
    assert up == {1: D("20.00"), 2: None, 3: D("5.00")}
    assert sorted(r.id for r in delete_where(df, F.col("p") > 6).collect()) == [2, 3]


def test_replace_by_key_is_idempotent(spark):
    t = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "line int, order_id int")
    rows = spark.createDataFrame([(9, 10), (9, 10)], "line int, order_id int")
    once = replace_by_key(t, rows, "order_id")
    twice = replace_by_key(once, rows, "order_id")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([(3, 20), (9, 10)])


def test_insert_if_absent_ignores_known_ids(spark):
    t = spark.createDataFrame([(1, "a")], "id int, v string")
    rows = spark.createDataFrame([(1, "changed"), (2, "b"), (2, "b")], "id int, v string")
    assert sorted(insert_if_absent(t, rows, "id").collect()) == [(1, "a"), (2, "b")]


CUST = ("customer_id bigint, customer_code string, customer_name string, email string, country string, "
        "signup_date date, customer_status string")


def _customers(spark, rows):
    return clean_customers(spark.createDataFrame(rows, CUST), INITIAL_LOAD)


def test_scd2_case_only_edit_opens_version_and_new_id_gets_key(spark):
    from datetime import date
    # customers made up for the test
    base = [(1, "C1", "ana", "a@x", "spain", date(2020, 1, 1), "active"),
            (2, "C2", "bo", "b@x", "peru", date(2020, 1, 1), "active")]
    dim = versioned_initial(_customers(spark, base), "customer", INITIAL_LOAD)
    snap = _customers(spark, [(1, "C1", "ANA", "a@x", "spain", date(2020, 1, 1), "active"), base[1],
                              (3, "C3", "cy", None, "chile", date(2021, 1, 1), "inactive")])
    changes = {r.customer_id: r.change_type for r in detect_changes(snap, dim, "customer_id").collect()}
    assert changes == {1: "changed", 3: "new"}
    from martwright.operators.dimensions import VERSIONED
    key, bid, attrs, _ = VERSIONED["customer"]
    out = scd2(dim, snap, key, bid, attrs, INCREMENTAL_REFRESH).collect()
    by = {}
    for r in out:
        by.setdefault(r.customer_id, []).append(r)
    assert len(by[1]) == 2 and sum(r.is_current for r in by[1]) == 1
    closed = [r for r in by[1] if not r.is_current][0]
    assert closed.effective_to == INCREMENTAL_REFRESH.now.replace(tzinfo=None) or closed.effective_to is not None
    assert sorted(r.customer_key for r in out if r.customer_key > 2) == [3, 4]
    assert [r.customer_key for r in by[3]] == [4]
    assert len(by[2]) == 1 and by[2][0].is_current


def test_scd1_stand_ins_and_channel_case(spark):
    from datetime import date
    from martwright.operators.dimensions import PROMOTION_ATTRIBUTES, promotion_initial
    from martwright.operators.cleanse import clean_promotions
    P = ("promotion_id bigint, promotion_code string, product_id bigint, start_date date, end_date date, "
         "discount_pct decimal(5,2), channel string")
    base = [(1, "A", 5, date(2024, 1, 1), None, D("10.00"), "store"),
            (2, "B", 6, date(2024, 1, 1), date(2024, 2, 1), D("10.00"), "all")]
    dim = promotion_initial(clean_promotions(spark.createDataFrame(base, P), INITIAL_LOAD), INITIAL_LOAD)
    snap = clean_promotions(spark.createDataFrame(
        [(1, "A", 5, date(2024, 1, 1), date(9999, 12, 31), D("10.00"), "STORE"),
         (2, "B", 6, date(2024, 1, 1), date(2024, 2, 1), D("20.00"), "all"),
         (7, "N", 6, date(2024, 1, 1), date(2024, 2, 1), D("5.00"), "all")], P), INITIAL_LOAD)
    out = {r.promotion_id: r for r in scd1(dim, snap, "promotion_key", "promotion_id", PROMOTION_ATTRIBUTES,
                                           INCREMENTAL_REFRESH).collect()}
    assert out[1].updated_at == out[1].created_at  # only stand-in and case differences
    assert out[2].discount_pct == D("20.00") and out[2].promotion_key == 2 and out[2].updated_at > out[2].created_at
    assert out[7].promotion_key == 3 and out[-1].promotion_key == -1


def test_upsert_replace_policy_for_keys_without_uniqueness(spark):
    target = spark.createDataFrame([(1, "a", "t"), (2, "b", "t")], T)
    batch = spark.createDataFrame([(1, "x", "s"), (1, "y", "s"), (2, "z", "s")], T)
    out = upsert(target, batch, "id", marker="chg", conflicts="replace").collect()
    assert sorted((r.id, r.v, r.chg) for r in out) == [(1, "x", "updated"), (1, "y", "updated"), (2, "z", "updated")]


def test_backfill_adds_missing_column_fills_nulls_and_is_idempotent(spark):
    from datetime import datetime
    from martwright.context import timestamp_lit, utc
    from martwright.operators.merge import add_columns_backfill
    stamp = timestamp_lit(utc(2026, 1, 1))
    df = spark.createDataFrame([(1, datetime(2025, 5, 1)), (2, None)], "id int, source_updated_at timestamp")
    once = add_columns_backfill(df, {"source_updated_at": ("timestamp", stamp)})
    twice = add_columns_backfill(once, {"source_updated_at": ("timestamp", stamp)})
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.id: r.source_updated_at for r in once.collect()}
    assert got[1] == datetime(2025, 5, 1) and got[2] == datetime(2026, 1, 1)
    missing = add_columns_backfill(df.drop("source_updated_at"), {"source_updated_at": ("timestamp", stamp)})
    assert {r.source_updated_at for r in missing.collect()} == {datetime(2026, 1, 1)}


def test_insert_if_absent_twice_adds_nothing_the_second_time(spark):
    t = spark.createDataFrame([(1, "a")], "id int, v string")
    rows = spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string")
    once = insert_if_absent(t, rows, "id")
    assert sorted(insert_if_absent(once, rows, "id").collect()) == sorted(once.collect())


def test_scd1_keeps_every_row_of_a_repeated_id(spark):
    from martwright.operators.dimensions import PROMOTION_ATTRIBUTES, promotion_initial
    from martwright.operators.cleanse import clean_promotions
    P = ("promotion_id bigint, promotion_code string, product_id bigint, start_date date, end_date date, "
         "discount_pct decimal(5,2), channel string")

    def clean(*rows):
        made = [(i, code, 7, None, None, D("10.00"), "web") for i, code in rows]
        return clean_promotions(spark.createDataFrame(made, P), INITIAL_LOAD)
    dim = promotion_initial(clean((1, "A"), (1, "B"), (2, "C")), INITIAL_LOAD)
    before = {(r.promotion_key, r.promotion_id, r.promotion_code) for r in dim.collect()}

    def after(*rows):
        out = scd1(dim, clean(*rows), "promotion_key", "promotion_id", PROMOTION_ATTRIBUTES, INCREMENTAL_REFRESH)
        return {(r.promotion_key, r.promotion_id, r.promotion_code) for r in out.collect()}
    assert after((1, "A"), (1, "B"), (2, "C")) == before
    changed = after((1, "A"), (1, "X"), (1, "Y"), (2, "C"))
    assert sorted(c for _, i, c in changed if i == 1) == ["A", "X", "Y"]
    assert len({k for k, _, _ in changed}) == len(before) + 1
