"""Audit tables outlive runs: results, rules and the run log."""

import pytest
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD, RunContext
from martwright.operators import quality as q
from martwright.plans.initial import initial_mart
from martwright.plans.quality_jobs import RULE_TABLE, dq_primary_keys, dq_report, dq_results, dq_results_history, dq_rule_registry, run_quality
from martwright.sources.stored import ChangedMeanwhile, StoredTable
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse


def values(table):
    return sorted(r[0] for r in table.read().collect())


def test_a_change_becomes_current_in_one_step(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.read() is None
    table.change(lambda old: spark.range(3))
    assert values(table) == [0, 1, 2]
    with pytest.raises(Exception):
        table.change(lambda old: old.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert values(table) == [0, 1, 2]
    table.change(lambda old: old.where("id > 0"))
    assert values(table) == [1, 2]


def test_a_change_based_on_old_rows_is_refused_or_repeated(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.change(lambda old: spark.range(1))
    with pytest.raises(ChangedMeanwhile):
        table.replace(spark.range(9), after=0)
    late = iter([5])

    def make(old):
        for extra in late:  # another writer is faster the first time
            StoredTable(spark, str(tmp_path)).change(lambda rows: rows.union(spark.range(extra, extra + 1)))
        return old.union(spark.range(7, 8))

    table.change(make)
    assert values(table) == [0, 5, 7]


def test_parts_are_replaced_without_touching_others(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    rows = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, 'b'), (3, NULL), (4, 'b') AS t(id, part)")
    first = table.replace(rows, 0, parts=[], by="part")
    second = table.replace(rows.where("part = 'a'").withColumn("id", F.lit(9)), 1, parts=["a", "b"], by="part")
    assert set(first) == {"a", "b", ""} and set(second) == {"a", ""}
    assert second[""] == first[""] and second["a"] != first["a"]
    assert values(table) == [3, 9]


def test_a_rerun_replaces_only_its_own_results(spark, sf001):
    stored = read_table(spark, sf001, "quality_history")
    got = dq_results_history(spark, sf001)
    others = stored.where("run_id <> 'manual_run'").select(got.columns)
    assert stored.count() > others.count() > 0
    kept = got.where("run_id <> 'manual_run'")
    assert kept.exceptAll(others).count() == others.exceptAll(kept).count() == 0
    fresh = {r.rule_name: r for r in got.where("run_id = 'manual_run'").collect()}
    assert set(fresh) == set(q.RULE_TABLES) and got.where("run_id = 'manual_run'").count() == 12
    assert all((r.check_status == "PASS") == (r.failed_records == 0) for r in fresh.values())
    assert {r.rule_name: r.failed_records for r in dq_results(spark, sf001).collect()} == {n: r.failed_records for n, r in fresh.items()}


def test_repeated_runs_store_one_row_per_rule(spark, sf001):
    dq_results(spark, sf001)
    assert dq_results(spark, sf001).count() == dq_report(spark, sf001).count() == dq_rule_registry(spark, sf001).count() == 12


def test_a_rule_that_is_switched_off_stays_off(spark, sf001):
    star, audit = initial_mart(spark, sf001).star(), Warehouse.fresh(spark, "test-registry")
    runs = [RunContext(run_id=f"run-{i}", now=INITIAL_LOAD.now) for i in (1, 2)]
    run_quality(star, runs[0], audit)
    audit.audit_table(RULE_TABLE).change(lambda rules: rules.withColumn("is_active", F.col("rule_name") != "negative_quantity"))
    results = run_quality(star, runs[1], audit)
    names = {i: {r.rule_name for r in results.where(F.col("run_id") == i).collect()} for i in ("run-1", "run-2")}
    assert names["run-1"] - names["run-2"] == {"negative_quantity"} and len(names["run-2"]) == 11


def test_primary_keys_find_nulls_and_repeats(spark, sf001):
    assert {r.check_status for r in dq_primary_keys(spark, sf001).collect()} == {"PASS"}
    star = initial_mart(spark, sf001).star()
    store = star["dim_store"]
    star["dim_store"] = store.unionByName(store.limit(2)).unionByName(store.limit(1).withColumn("store_key", F.lit(None).cast("long")))
    found = {r.table_name: r for r in q.primary_keys(star).collect()}["dim_store"]
    assert (found.null_keys, found.repeated_keys, found.check_status) == (1, 2, "FAIL")


def test_integrity_counts_missing_and_null_keys(spark, sf001):
    star = initial_mart(spark, sf001).star()
    star["dim_product"] = star["dim_product"].where("product_key <> 1")
    star["fact_sales"] = star["fact_sales"].withColumn("store_key", F.when(F.col("sales_key") > 3, F.col("store_key")))
    found = {r.relationship: r.failed_records for r in q.referential_integrity(star["fact_sales"], star).collect()}
    assert found["product"] == star["fact_sales"].where("product_key = 1").count() and found["store"] == 3
    assert found["customer"] == 0 and len(found) == 8
    plan = q.referential_integrity(star["fact_sales"], star)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 + 8


def test_the_run_log_is_saved_table_by_table(spark):
    wh = Warehouse.fresh(spark, "test-log")
    wh.write(spark.range(4), "gold", "good", INITIAL_LOAD, "load")
    with pytest.raises(ZeroDivisionError):
        wh.write(lambda: 1 / 0, "gold", "bad", INITIAL_LOAD, "load")
    later = Warehouse(spark, wh.root)
    later.write(spark.range(2), "gold", "good", INITIAL_LOAD, "load")
    log = sorted((r.target_table, r.status, r.rows_inserted, r.rows_deleted, r.error_message) for r in later.stored_run_log().collect())
    assert log == [("bad", "FAILED", None, None, "division by zero"), ("good", "SUCCESS", 2, 4, None), ("good", "SUCCESS", 4, 0, None)]
    assert later.stored_run_log().where("start_time IS NULL OR end_time < start_time").count() == 0
