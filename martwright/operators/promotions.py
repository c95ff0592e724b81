"""Matching order lines to promotions and picking one winner per line.

A promotion applies to a line when it is for the same product, the order's UTC day lies in
[start_date, end_date] (both ends inclusive) and its channel equals the order's channel or
is 'all'. The join is an equi-join on product with the date range and channel wildcard as
a residual condition, so Spark hashes or sorts on product only; a hot product is split by
adaptive skew-join handling rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.operators.skew import salted_join

WILDCARD_CHANNEL = "all"

CANDIDATE_COLUMNS = ["order_item_id", "order_id", "product_id", "order_channel", "order_date_only",
                     "promotion_id", "promotion_code", "discount_pct", "start_date", "end_date",
                     "promotion_channel"]


def order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines inner-joined to their cleaned orders (lines without an order drop out)."""
    o = orders.select("order_id", F.col("channel").alias("order_channel"), "order_date_only")
    return lines.select("order_item_id", "order_id", "product_id").join(o, "order_id")


def promotion_candidates(lines_with_orders: DataFrame, promotions: DataFrame, hot_products: list = ()) -> DataFrame:
    """Every (line row, promotion row) pair where the promotion applies.

    ``lines_with_orders`` carries order_item_id, order_id, product_id, order_channel and
    order_date_only; ``promotions`` is cleaned. NULL bounds, days and products never match;
    a NULL order channel matches only 'all'. Repeated input rows give repeated output rows.
    Lines of ``hot_products`` are salted over several tasks.
    """
    p = (promotions
         .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
         .select(F.col("product_id").alias("promo_product_id"), "promotion_id", "promotion_code",
                 "discount_pct", "start_date", "end_date", F.col("channel").alias("promotion_channel")))
    residual = (F.col("order_date_only").between(F.col("start_date"), F.col("end_date"))
                & ((F.col("promotion_channel") == F.col("order_channel"))
                   | (F.col("promotion_channel") == F.lit(WILDCARD_CHANNEL))))
    joined = salted_join(lines_with_orders, p, "product_id", "promo_product_id", "inner", list(hot_products),
                         ["order_item_id", "order_id"], residual)
    return joined.select(*CANDIDATE_COLUMNS)


def winner_order():
    """Highest percent (NULL last), then latest start, then highest promotion id."""
    return [F.col("discount_pct").desc_nulls_last(), F.col("start_date").desc(),
            F.col("promotion_id").desc_nulls_last()]


def resolve_promotions(candidates: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """One winning candidate per order_item_id; promotions never stack.

    A rank filter directly over the window lets Spark keep only the top row per line
    on the map side before the shuffle.
    """
    w = Window.partitionBy("order_item_id").orderBy(*winner_order(), "order_id", "product_id",
                                                    "order_channel", "order_date_only")
    out = (candidates.withColumn("_rank", F.row_number().over(w))
           .where(F.col("_rank") == 1).drop("_rank"))
    if ctx is not None:
        out = out.withColumns({"resolved_at": ctx.now_lit(), "silver_run_id": F.lit(ctx.run_id)})
    return out
