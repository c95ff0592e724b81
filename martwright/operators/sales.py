"""One enriched sales row per order line: order, line, winning promotion, amounts, masters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.functions.hashing import record_hash
from martwright.functions.money import PERCENT, promotion_discount, promotion_net
from martwright.operators.skew import salted_join

NO_PROMOTION_ID = -1
NO_PROMOTION_CODE = "NO_PROMOTION"

# Stores never exceed a few hundred rows, so the store master is broadcast.
STORE_MASTER_MAX_ROWS = 400


def sales_enriched(orders: DataFrame, lines: DataFrame, resolution: DataFrame, customers: DataFrame,
                   products: DataFrame, stores: DataFrame, ctx: RunContext, hot_customers: list = (),
                   hot_products: list = ()) -> DataFrame:
    """Cleaned orders inner-joined to cleaned lines, then left-joined to the winner and masters.

    Lines without an order and orders without lines drop out; a missing master gives NULL
    attributes and a repeated master id multiplies rows. The source's own discount is carried
    but not applied: discount and net come from the winning promotion's percent, 0 if it has none.
    """
    o = orders.select("order_id", "order_date", "order_date_only", "order_date_key", "customer_id",
                      "store_id", "channel", "payment_method", "order_status", "is_cancelled", "is_returned")
    li = lines.select("order_id", "order_item_id", "product_id", "quantity", "unit_price", "gross_amount",
                      "source_discount_amount", "source_line_amount")
    r = resolution.select("order_item_id",
                          F.col("promotion_id").alias("resolved_promotion_id"),
                          F.col("promotion_code").alias("resolved_promotion_code"),
                          F.col("discount_pct").alias("resolved_discount_pct"),
                          F.lit(True).alias("_has_winner"))
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_code", "customer_name",
                         F.col("country").alias("customer_country"), "customer_status")
    p = products.select(F.col("product_id").alias("_p_id"), "product_code", "product_name", "category",
                        "subcategory", "brand", F.col("price").alias("product_list_price"),
                        F.col("is_active").alias("product_is_active"))
    s = stores.select("store_id", "store_code", "store_name", F.col("region").alias("store_region"),
                      F.col("country").alias("store_country"))

    # Customers join the orders and winners the bare lines, so that few and narrow rows are shuffled.
    with_customers = salted_join(o, c, "customer_id", "_c_id", "left", list(hot_customers), ["order_id"]).drop("_c_id")
    base = with_customers.join(li.join(r, "order_item_id", "left"), "order_id", "inner")
    promoted = F.coalesce(F.col("_has_winner"), F.lit(False))
    pct = F.coalesce(F.col("resolved_discount_pct"), F.lit(Decimal("0.00")).cast(PERCENT))
    with_products = salted_join(base, p, "product_id", "_p_id", "left", list(hot_products),
                                ["order_item_id", "order_id"]).drop("_p_id")
    enriched = (with_products
                .join(F.broadcast(s), "store_id", "left")
                .withColumns({
                    "resolved_promotion_id": F.when(promoted, F.col("resolved_promotion_id"))
                                              .otherwise(F.lit(NO_PROMOTION_ID).cast("bigint")),
                    "resolved_promotion_code": F.when(promoted, F.col("resolved_promotion_code"))
                                                .otherwise(F.lit(NO_PROMOTION_CODE)),
                    "discount_pct": pct.cast(PERCENT),
                }))
    gross = F.col("gross_amount")
    return enriched.select(
        "order_id", "order_item_id", "order_date", "order_date_only", "order_date_key", "customer_id",
        "store_id", "channel", "payment_method", "order_status", "is_cancelled", "is_returned",
        "product_id", "quantity", "unit_price", "gross_amount", "resolved_promotion_id",
        "resolved_promotion_code", "discount_pct",
        promotion_discount(gross, F.col("discount_pct")).alias("calculated_discount_amount"),
        promotion_net(gross, F.col("discount_pct")).alias("calculated_net_amount"),
        "source_discount_amount", "source_line_amount", "customer_code", "customer_name",
        "customer_country", "customer_status", "product_code", "product_name", "category",
        "subcategory", "brand", "product_list_price", "product_is_active", "store_code", "store_name",
        "store_region", "store_country",
        record_hash("order_id", "order_item_id", "order_date", "customer_id", "store_id", "channel",
                    "payment_method", "order_status", "product_id", "quantity", "unit_price",
                    "resolved_promotion_id").alias("fact_record_hash"),
        ctx.now_lit().alias("silver_processed_at"),
        F.lit(ctx.run_id).alias("silver_run_id"),
    )
