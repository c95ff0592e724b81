import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martwright.operators import quality as q
from martwright.plans import initial
from martwright.plans.initial import initial_load
from martwright.sources.tables import SOURCES
from martwright.sources.warehouse import Warehouse


def test_load_without_orders_gives_empty_calendar_and_fact(spark, sf001):
    folder = tempfile.mkdtemp(prefix="no-orders-")
    for name in SOURCES:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name in ("shop_orders", "order_items"):
            df = df.limit(0)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    mart = initial_load(spark, folder)
    star = mart.star()
    assert star["dim_date"].count() == 0 and star["fact_sales"].count() == 0
    assert star["dim_channel"].collect()[0].channel_key == -1
    results = {r.rule_name: r.check_status for r in q.quality_suite(star).collect()}
    assert results["fact_sales_not_empty"] == "FAIL" and results["negative_quantity"] == "PASS"


def test_undated_order_gets_date_key_minus_one_and_fails_integrity(spark, sf001):
    folder = tempfile.mkdtemp(prefix="undated-")
    for name in SOURCES:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "shop_orders":
            df = df.withColumn("order_date", F.when(F.col("order_id") == 1, F.lit(None)).otherwise(F.col("order_date")))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    star = initial_load(spark, folder).star()
    undated = star["fact_sales"].where(F.col("order_id") == 1)
    assert undated.count() > 0 and {r.order_date_key for r in undated.collect()} == {-1}
    ri = {r.relationship: r.failed_records for r in q.referential_integrity(star["fact_sales"], star).collect()}
    assert ri["date"] == star["fact_sales"].where(F.col("order_date_key") == -1).count() > 0 and ri["channel"] == 0


def test_run_log_survives_a_failed_star_load(spark, odd_dir, monkeypatch):
    def fail(*_args, **_options):
        raise RuntimeError("no star today")
    monkeypatch.setattr(initial, "fact_sales_initial", fail)
    wh = Warehouse.fresh(spark, "failed-load")
    with pytest.raises(RuntimeError, match="no star today"):
        initial_load(spark, odd_dir, warehouse=wh)
    saved = {r.target_table for r in wh.stored_run_log().collect()}
    assert any("sales_enriched" in t for t in saved) and any("dim_customer" in t for t in saved)
