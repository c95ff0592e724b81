"""Standardise raw extracts into the cleaned (silver) layer.

Every cleaner keeps one row per input row: nothing is dropped or deduplicated, so repeated
source rows stay visible to the quality rules. Hashes read the RAW values, so an edit that
only changes case or spacing still changes the hash and opens a new dimension version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.functions.hashing import record_hash
from martwright.functions.money import gross_amount
from martwright.functions.text import lower_trim, title_case


def _stamps(ctx: RunContext) -> list[Column]:
    return [ctx.now_lit().alias("silver_processed_at"), F.lit(ctx.run_id).alias("silver_run_id")]


def clean_customers(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("customer_code").alias("customer_code"),
        title_case("customer_name").alias("customer_name"),
        lower_trim("email").alias("email"),
        title_case("country").alias("country"),
        F.col("signup_date").cast("date").alias("signup_date"),
        lower_trim("customer_status").alias("customer_status"),
        record_hash("customer_code", "customer_name", "email", "country", "signup_date",
                    "customer_status").alias("record_hash"),
        *_stamps(ctx),
    )


def clean_products(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.trim("product_code").alias("product_code"),
        title_case("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("subcategory").alias("subcategory"),
        title_case("brand").alias("brand"),
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.col("is_active").cast("boolean").alias("is_active"),
        record_hash("product_code", "product_name", "category", "subcategory", "brand",
                    F.col("price").cast("decimal(12,2)"), "is_active").alias("record_hash"),
        *_stamps(ctx),
    )


def clean_stores(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return raw.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        F.trim("store_code").alias("store_code"),
        title_case("store_name").alias("store_name"),
        title_case("region").alias("region"),
        title_case("country").alias("country"),
        F.col("open_date").cast("date").alias("open_date"),
        record_hash("store_code", "store_name", "region", "country", "open_date").alias("record_hash"),
        *_stamps(ctx),
    )


def clean_promotions(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Trimmed code, lower-case channel; rows with end before start are kept unchanged."""
    return raw.select(
        F.col("promotion_id").cast("bigint").alias("promotion_id"),
        F.trim("promotion_code").alias("promotion_code"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("discount_pct").cast("decimal(5,2)").alias("discount_pct"),
        lower_trim("channel").alias("channel"),
        record_hash("promotion_code", "product_id", "start_date", "end_date",
                    F.col("discount_pct").cast("decimal(5,2)"), "channel").alias("record_hash"),
        *_stamps(ctx),
    )


def order_day(ts: Column) -> Column:
    """UTC calendar day of an order time (the session runs in UTC)."""
    return F.to_date(ts)


def date_key(day: Column) -> Column:
    """yyyyMMdd as an integer, computed arithmetically."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def clean_orders(raw: DataFrame, ctx: RunContext) -> DataFrame:
    status = lower_trim("order_status")
    day = order_day(F.col("order_date"))
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("order_date").cast("timestamp").alias("order_date"),
        day.alias("order_date_only"),
        date_key(day).alias("order_date_key"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        lower_trim("channel").alias("channel"),
        F.col("store_id").cast("bigint").alias("store_id"),
        status.alias("order_status"),
        lower_trim("payment_method").alias("payment_method"),
        F.col("total_amount").cast("decimal(14,2)").alias("total_amount"),
        F.coalesce(status == "cancelled", F.lit(False)).alias("is_cancelled"),
        F.coalesce(status == "returned", F.lit(False)).alias("is_returned"),
        record_hash("order_id", "order_date", "customer_id", "channel", "store_id", "order_status",
                    "payment_method", F.col("total_amount").cast("decimal(14,2)")).alias("record_hash"),
        *_stamps(ctx),
    )


def clean_order_items(raw: DataFrame, ctx: RunContext) -> DataFrame:
    quantity = F.col("quantity").cast("int")
    price = F.col("unit_price").cast("decimal(12,2)")
    return raw.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        F.col("discount").cast("decimal(12,2)").alias("source_discount_amount"),
        F.col("line_amount").cast("decimal(14,2)").alias("source_line_amount"),
        gross_amount(quantity, price).alias("gross_amount"),
        record_hash("order_item_id", "order_id", "product_id", "quantity", price,
                    F.col("discount").cast("decimal(12,2)"),
                    F.col("line_amount").cast("decimal(14,2)")).alias("record_hash"),
        *_stamps(ctx),
    )


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "stores": clean_stores,
    "promotions": clean_promotions,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
}

# Name of each cleaned table in the silver layer.
CLEAN_TABLE = {
    "customers": "customers_clean",
    "products": "products_clean",
    "stores": "stores_clean",
    "promotions": "promotions_clean",
    "shop_orders": "orders_clean",
    "order_items": "order_items_clean",
}
