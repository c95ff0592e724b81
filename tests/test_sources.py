import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD
from martwright.plans.initial import ingest_bronze
from martwright.sources.conform import ORDER_LINE_TARGET, RequiredValueMissing, append_conformed
from martwright.sources.tables import SourceUnavailable, read_sources, source_row_counts
from martwright.sources.warehouse import Warehouse


def test_source_check_names_every_unreadable_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sources-")
    for name in ("customers", "products", "stores", "promotions"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    with pytest.raises(SourceUnavailable) as err:
        read_sources(spark, folder)
    assert "shop_orders" in str(err.value) and "order_items" in str(err.value)


def test_empty_table_reports_zero(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sources-")
    spark.read.parquet(os.path.join(sf001, "stores.parquet")).limit(0).write.parquet(os.path.join(folder, "stores.parquet"))
    counts = source_row_counts(spark, read_sources(spark, folder, ["stores"])).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("stores", 0)]


def test_bronze_keeps_rows_and_logs_a_failed_copy(spark):
    # made-up rows for the test
    good = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "customer_id bigint, v string")
    bad = spark.createDataFrame([(1,)], "product_id bigint").withColumn("boom", F.raise_error(F.lit("copy failed")))
    wh = Warehouse.fresh(spark, "bronze-test")
    with pytest.raises(Exception):
        ingest_bronze(wh, {"customers": good, "products": bad}, INITIAL_LOAD)
    log = {r.target_table: r for r in wh.stored_run_log().collect()}
    assert log["customers"].status == "SUCCESS" and log["customers"].rows_inserted == 3
    assert log["products"].status == "FAILED" and log["products"].rows_inserted is None
    assert "copy failed" in log["products"].error_message
    raw = wh.read("bronze", "customers")
    assert raw.count() == 3 and raw.where(F.col("bronze_source_batch") == "initial").count() == 3


def test_append_conformed_all_or_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="conform-"), "lines")
    ok = spark.createDataFrame([(1, 1, 1, 2, "1.50", "3.00"), (1, 1, 1, 2, "1.50", "3.00")],
                               "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
                               "unit_price string, line_amount string")
    got = append_conformed(ok, path, ORDER_LINE_TARGET)
    assert got.count() == 2 and dict(got.dtypes)["unit_price"] == "decimal(12,2)"
    bad = ok.withColumn("product_id", F.lit(None).cast("bigint"))
    with pytest.raises(RequiredValueMissing):
        append_conformed(bad, path, ORDER_LINE_TARGET)
    assert spark.read.parquet(path).count() == 2
