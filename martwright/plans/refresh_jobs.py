"""Jobs of the incremental refresh, each taking (spark, source folder).

The folder holds the six sources and their change batches. Jobs that inspect the refreshed
star read a refresh that is computed once per set of input files and then reused.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import INCREMENTAL_REFRESH, INITIAL_LOAD
from martwright.operators.facts import FACT_KEYS, FACT_MEASURES, merge_fact as merge_fact_rows
from martwright.operators.merge import detect_changes as changed_rows
from martwright.plans.initial import GOLD, LAYOUT, initial_mart
from martwright.plans.refresh import (RefreshInterrupted, refresh, refreshed_mart,
                                      staged_fact_rows)
from martwright.plans.single_tables import SingleTables
from martwright.sources.tables import read_batches, read_table
from martwright.sources.warehouse import Warehouse


def bronze_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the order-line change batch to the raw order lines and write the next state."""
    written = SingleTables(spark, folder).upserted("order_items")
    return written.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                          "line_amount", "bronze_source_batch")


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the upserted, cleaned snapshot that are new or differ from their current version."""
    tables = SingleTables(spark, folder)
    found = changed_rows(tables.snapshot("customers"), tables.dimension("dim_customer"), "customer_id")
    return found.select("customer_id", "record_hash", "change_type")


def scd2_customer(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_customer").select(
        "customer_key", "customer_id", "customer_name", "country", "customer_status", "effective_from",
        "effective_to", "is_current", "record_hash")


def scd2_product(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_product").select(
        "product_key", "product_id", "price", "is_active", "brand", "effective_from", "effective_to",
        "is_current", "record_hash")


def scd2_store(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_store").select(
        "store_key", "store_id", "region", "store_name", "effective_from", "effective_to", "is_current",
        "record_hash")


def scd1_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_promotion").select(
        "promotion_key", "promotion_id", "promotion_code", "product_id", "channel", "discount_pct", "start_date",
        "end_date")


def refresh_lookup_dims(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_channel").select("channel_key", "channel_name")


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).refreshed("dim_date").select(
        "date_key", "full_date", "day_name", "week_number", "month_number", "year_number", "is_weekend")


def merge_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the order and order-line batches; other sources stay as first loaded."""
    _, refreshed = refreshed_mart(spark, folder, changed=("shop_orders", "order_items"))
    return refreshed.star()["fact_sales"].select(
        "sales_key", "order_item_id", "order_id", "order_date_key", "customer_key", "product_key", "store_key",
        "channel_key", "order_status_key", "quantity", "gross_amount", "discount_amount", "net_amount",
        "is_cancelled", "is_returned")


def merge_fact_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """The merged fact's keys, and whether each row was kept, rewritten or added."""
    _, refreshed = refreshed_mart(spark, folder, changed=("shop_orders", "order_items"))
    now = INCREMENTAL_REFRESH.now_lit()
    kind = F.when(F.col("created_at") == now, "new").when(F.col("updated_at") == now, "rewritten").otherwise("kept")
    return refreshed.star()["fact_sales"].select(
        "sales_key", "order_item_id", "order_id", "customer_key", "product_key", "store_key", "promotion_key",
        "quantity", "net_amount", kind.alias("change_kind"))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole refresh into a fresh warehouse and return its run log."""
    initial = initial_mart(spark, folder)
    mart = refresh(spark, initial, read_batches(spark, folder))
    return mart.warehouse.run_log().select("run_id", "process_name", "layer_name", "target_table", "status",
                                           "rows_inserted", "rows_updated", "rows_deleted")


def _symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    cols = a.columns
    return a.exceptAll(b.select(*cols)).unionByName(b.select(*cols).exceptAll(a))


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a refresh after its dimension step, rerun it, and compare with one clean run.

    One row per table of the refreshed mart: its row count and the number of rows that
    differ (both ways) from a refresh that ran once without interruption.
    """
    initial, once = refreshed_mart(spark, folder)
    wh = Warehouse.fresh(spark, "refresh-restart")
    batches = read_batches(spark, folder)
    try:
        refresh(spark, initial, batches, warehouse=wh, stop_after="dimensions")
    except RefreshInterrupted:
        pass
    resumed = refresh(spark, initial, batches, warehouse=wh, resume=True)
    parts = []
    for layer, names in LAYOUT.items():
        for name in names:
            got = resumed.get(layer, name)
            diff = _symmetric_difference(got, once.get(layer, name))
            parts.append(got.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
                         .join(diff.agg(F.count(F.lit(1)).cast("bigint").alias("differing_rows"))
                               .withColumn("layer", F.lit(layer)), "layer"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the same refreshed lines a second time; nothing may change."""
    _, refreshed = refreshed_mart(spark, folder)
    star = refreshed.star()
    staged = staged_fact_rows(refreshed.silver("sales_enriched"), star)
    first = star["fact_sales"]
    wh = Warehouse.fresh(spark, "idempotence")
    second = wh.write(merge_fact_rows(first, staged, INCREMENTAL_REFRESH), GOLD, "fact_sales",
                      INCREMENTAL_REFRESH, "merge_fact")
    cols = ["order_item_id", *FACT_KEYS, *FACT_MEASURES]
    changed = second.select(*cols).exceptAll(first.select(*cols))
    return (first.agg(F.count(F.lit(1)).cast("bigint").alias("rows_before")).withColumn("_j", F.lit(1))
            .join(second.agg(F.count(F.lit(1)).cast("bigint").alias("rows_after")).withColumn("_j", F.lit(1)), "_j")
            .join(changed.agg(F.count(F.lit(1)).cast("bigint").alias("rows_changed")).withColumn("_j", F.lit(1)), "_j")
            .select("rows_before", "rows_after", "rows_changed"))


def incremental_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current and historical versions, fact rows and fact lines of batch orders after a refresh."""
    _, refreshed = refreshed_mart(spark, folder)
    star = refreshed.star()
    batch_orders = read_table(spark, folder, "order_batch").select("order_id").distinct()
    versions = [star[d].agg(F.count(F.when(F.col("is_current"), 1)).cast("bigint").alias(f"current_{n}"),
                            F.count(F.when(~F.col("is_current"), 1)).cast("bigint").alias(f"historical_{n}"))
                for d, n in (("dim_customer", "customers"), ("dim_product", "products"))]
    fact = star["fact_sales"]
    lines = fact.agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
    batch_lines = fact.join(batch_orders, "order_id", "left_semi") \
                      .agg(F.count(F.lit(1)).cast("bigint").alias("batch_order_lines"))
    parts = [*versions, lines, batch_lines]
    out = None
    for p in parts:
        long = p.unpivot([], p.columns, "metric", "value")
        out = long if out is None else out.unionByName(long)
    return out


def incremental_changes(spark: SparkSession, folder: str,
                        since=INITIAL_LOAD.now + timedelta(days=1)) -> DataFrame:
    """Fact lines that a refresh inserted ('new') or rewrote ('corrected') after ``since``.

    The refresh applies the customer, product, order and order-line batches.
    """
    from martwright.context import timestamp_lit
    _, refreshed = refreshed_mart(spark, folder, changed=("customers", "products", "shop_orders", "order_items"))
    fact = refreshed.star()["fact_sales"]
    t = timestamp_lit(since)
    kind = F.when(F.col("created_at") > t, F.lit("new")).when(F.col("updated_at") > t, F.lit("corrected"))
    return fact.select("order_item_id", "order_id", kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


# DuckDB statement of the change detection: customers upserted with their batch (kept rows,
# batch rows replacing every row of their id, new ids), hashed on raw values, compared with
# the initial dimension's current versions.
DETECT_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT * FROM customer_batch),
     snap AS (SELECT c.* FROM customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM b)
              UNION ALL SELECT b.* FROM customers c JOIN b ON c.customer_id = b.customer_id
              UNION ALL SELECT b.* FROM b WHERE b.customer_id NOT IN (SELECT customer_id FROM customers)),
     h AS (SELECT DISTINCT customer_id,
                  sha256(concat_ws('||', customer_code, customer_name, email, country, signup_date,
                                   customer_status)) AS record_hash
           FROM snap WHERE customer_id IS NOT NULL),
     cur AS (SELECT customer_id,
                    sha256(concat_ws('||', customer_code, customer_name, email, country, signup_date,
                                     customer_status)) AS record_hash
             FROM customers WHERE customer_id IS NOT NULL)
SELECT h.customer_id, h.record_hash,
       CASE WHEN EXISTS (SELECT 1 FROM cur WHERE cur.customer_id = h.customer_id) THEN 'changed' ELSE 'new' END
           AS change_type
FROM h
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.customer_id = h.customer_id
                                      AND coalesce(cur.record_hash, '') = coalesce(h.record_hash, ''))
"""

# DuckDB statement of the raw order-line upsert: kept rows, batch rows replacing every row of
# their id, and batch rows with new ids.
BRONZE_UPSERT_SQL = """
WITH b AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount, line_amount
           FROM order_item_batch)
SELECT t.order_item_id, t.order_id, t.product_id, t.quantity, t.unit_price, t.discount, t.line_amount,
       'initial' AS bronze_source_batch
FROM order_items t WHERE t.order_item_id NOT IN (SELECT order_item_id FROM b)
UNION ALL
SELECT b.*, 'incremental' FROM order_items t JOIN b ON t.order_item_id = b.order_item_id
UNION ALL
SELECT b.*, 'incremental' FROM b WHERE b.order_item_id NOT IN (SELECT order_item_id FROM order_items)
"""
