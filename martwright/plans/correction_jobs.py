"""Row-level corrections of source tables, each taking (spark, source folder).

Each job returns the corrected table's next state; nothing is updated in place.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import timestamp_lit, utc
from martwright.operators.merge import add_columns_backfill, delete_where, insert_if_absent, replace_by_key, \
    update_where
from martwright.session import use_utc
from martwright.sources.conform import ORDER_LINE_TARGET, append_conformed as conform_and_append
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

DEFAULT_STAMP = utc(2026, 1, 1)
BATCH_PERIOD_START = utc(2026, 1, 1)


def reprice_products(spark: SparkSession, folder: str, category: str = "Electronics",
                     factor: Decimal = Decimal("1.10")) -> DataFrame:
    """Raise the price of every product in ``category`` (trimmed, any case) by ``factor``."""
    products = read_table(spark, folder, "products")
    hit = F.lower(F.trim(F.col("category"))) == F.lit(category.strip().lower())
    repriced = update_where(products, hit, {
        "price": F.round(F.col("price") * F.lit(factor), 2).cast("decimal(12,2)")})
    return repriced.select("product_id", "category", "price", "is_active")


def delete_expired_promotions(spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """All promotions except those that ended before ``cutoff``; NULL end dates stay."""
    promotions = read_table(spark, folder, "promotions")
    kept = delete_where(promotions, F.col("end_date") < F.lit(cutoff))
    return kept.select("promotion_id", "product_id", "start_date", "end_date", "discount_pct", "channel")


def replace_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every line of the orders present in the line batch with the batch's lines."""
    cols = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_amount"]
    lines = read_table(spark, folder, "order_items").select(*cols)
    batch = read_table(spark, folder, "order_item_batch").select(*cols)
    return replace_by_key(lines, batch, "order_id")


def price_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price batch lines from the product master: list price, zero discount, quantity x price."""
    batch = read_table(spark, folder, "order_item_batch").distinct()
    prices = read_table(spark, folder, "products").select("product_id", F.col("price").alias("_list_price")) \
        .dropDuplicates(["product_id"])
    priced = batch.join(prices, "product_id", "left")
    return priced.select(
        "order_item_id", "order_id", "product_id", "quantity",
        F.col("_list_price").cast("decimal(12,2)").alias("unit_price"),
        F.lit(Decimal("0.00")).cast("decimal(12,2)").alias("discount"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("_list_price")).cast("decimal(14,2)").alias("line_amount"))


def recompute_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Batch orders dated in the batch period get the sum of their batch lines as total."""
    use_utc(spark)
    orders = read_table(spark, folder, "order_batch").distinct()
    sums = (read_table(spark, folder, "order_item_batch").distinct()
            .groupBy("order_id").agg(F.sum("line_amount").alias("_lines_total")))
    joined = orders.join(sums, "order_id", "left")
    fixed = update_where(joined, F.col("order_date") >= timestamp_lit(BATCH_PERIOD_START),
                         {"total_amount": F.col("_lines_total").cast("decimal(14,2)")})
    return fixed.select("order_id", "order_date", "total_amount", "order_status")


def backfill_update_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure every order has a source update time, defaulting to 2026-01-01 00:00 UTC."""
    orders = read_table(spark, folder, "shop_orders")
    filled = add_columns_backfill(orders, {"source_updated_at": ("timestamp", timestamp_lit(DEFAULT_STAMP))})
    return filled.select("order_id", "order_date", "source_updated_at")


def insert_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer unchanged plus the distinct batch customers whose id is new."""
    customers = read_table(spark, folder, "customers")
    batch = read_table(spark, folder, "customer_batch")
    merged = insert_if_absent(customers, batch, "customer_id")
    return merged.select("customer_id", "customer_code", "customer_name", "country", "source_updated_at")


def append_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Append order lines into the declared line schema; a NULL required value appends nothing."""
    wh = Warehouse.fresh(spark, "conformed")
    lines = read_table(spark, folder, "order_items")
    return conform_and_append(lines, wh.path("conformed", "order_lines"), ORDER_LINE_TARGET)


# DuckDB statements of what the correction jobs return, over the source tables as views.
DELETE_EXPIRED_PROMOTIONS_SQL = """
SELECT promotion_id, product_id, start_date, end_date, discount_pct, channel
FROM promotions
WHERE NOT coalesce(end_date < DATE '2024-01-01', false)
"""

REPLACE_ORDER_LINES_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_amount
FROM order_items
WHERE order_id NOT IN (SELECT DISTINCT order_id FROM order_item_batch WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, line_amount
FROM order_item_batch
"""

PRICE_NEW_LINES_SQL = """
WITH b AS (SELECT DISTINCT * FROM order_item_batch),
     p AS (SELECT product_id, any_value(price) AS price FROM products GROUP BY product_id)
SELECT b.order_item_id, b.order_id, b.product_id, b.quantity,
       CAST(p.price AS DECIMAL(12,2)) AS unit_price, CAST(0 AS DECIMAL(12,2)) AS discount,
       CAST(b.quantity * p.price AS DECIMAL(14,2)) AS line_amount
FROM b LEFT JOIN p ON b.product_id = p.product_id
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_batch),
     s AS (SELECT order_id, sum(line_amount) AS total FROM (SELECT DISTINCT * FROM order_item_batch) GROUP BY order_id)
SELECT o.order_id, timezone('UTC', o.order_date) AS order_date,
       CASE WHEN o.order_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN CAST(s.total AS DECIMAL(14,2))
            ELSE o.total_amount END AS total_amount,
       o.order_status
FROM o LEFT JOIN s ON o.order_id = s.order_id
"""

BACKFILL_UPDATE_STAMP_SQL = """
SELECT order_id, timezone('UTC', order_date) AS order_date,
       timezone('UTC', coalesce(source_updated_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS source_updated_at
FROM shop_orders
"""

INSERT_NEW_CUSTOMERS_SQL = """
SELECT customer_id, customer_code, customer_name, country, timezone('UTC', source_updated_at) AS source_updated_at
FROM customers
UNION ALL
SELECT customer_id, customer_code, customer_name, country, timezone('UTC', source_updated_at)
FROM (SELECT DISTINCT * FROM customer_batch) b
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
"""

REPRICE_PRODUCTS_SQL = """
SELECT product_id, category,
       CASE WHEN lower(trim(category)) = 'electronics' THEN CAST(ROUND(price * 1.10, 2) AS DECIMAL(12,2))
            ELSE price END AS price,
       is_active
FROM products
"""

APPEND_CONFORMED_SQL = """
SELECT CAST(order_item_id AS BIGINT) AS order_item_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(unit_price AS DECIMAL(12,2)) AS unit_price, CAST(line_amount AS DECIMAL(14,2)) AS line_amount
FROM order_items
"""
