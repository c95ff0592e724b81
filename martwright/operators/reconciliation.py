"""Orders' own totals against the sums of their lines and the sales that the mart reports for them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import PERCENT, promotion_net

TOTAL = "decimal(28,2)"


def reconcile(orders: DataFrame, lines: DataFrame, winners: DataFrame) -> DataFrame:
    """order_id, source_total, lines_total, net_sales, difference, status of every order that has a row or a line.

    All inputs are cleaned; ``winners`` holds the winning promotion of each promoted line. status is the
    first that fits: no_order, no_lines, unknown (a total is NULL), match, mismatch. Sums ignore NULLs.
    """
    percent = F.coalesce("discount_pct", F.lit(Decimal("0.00"))).cast(PERCENT)
    sums = (lines.join(winners.select("order_item_id", "discount_pct"), "order_item_id", "left")
            .groupBy("order_id").agg(F.sum("source_line_amount").cast(TOTAL).alias("lines_total"),
                                     F.sum(promotion_net(F.col("gross_amount"), percent)).cast(TOTAL).alias("net"), F.lit(True).alias("_lines")))
    found = orders.select("order_id", F.col("total_amount").alias("source_total"), F.lit(True).alias("_order")).join(sums, "order_id", "full")
    difference = (F.col("source_total") - F.col("lines_total")).cast(TOTAL)
    status = (F.when(F.col("_order").isNull(), "no_order").when(F.col("_lines").isNull(), "no_lines")
              .when(difference.isNull(), "unknown").when(difference == 0, "match").otherwise("mismatch"))
    return found.select("order_id", "source_total", "lines_total", F.when(F.col("_order"), F.col("net")).alias("net_sales"),
                        difference.alias("difference"), status.alias("status"))
