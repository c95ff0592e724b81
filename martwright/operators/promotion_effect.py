"""Units sold during each promotion against the equally long period before it, and what changed promotions do to prices.

For units sold, lines and promotions are never paired: lines are summed by product, channel and day first; the days
on which a promotion's two periods begin and end are then put among those sums, and one running
total over each product and channel gives every period's units as a difference.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import PERCENT
from martwright.functions.text import lower_trim
from martwright.operators.promotions import WILDCARD_CHANNEL
from martwright.operators.sales import NO_PROMOTION_ID

PROMOTION = ["promotion_id", "product_id", "channel", "start_date", "end_date"]


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, channel, day, units) per sales channel and for all channels together.

    Exactly repeated lines count once, and so do repeated orders. Lines without an order or a date,
    and NULL quantities, don't count.
    """
    # Both the distinct lines and the join use this partitioning, so lines are shuffled once.
    distinct = lines.repartition("order_id").distinct().select("order_id", "product_id", "quantity")
    dated = (orders.where(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
             .select("order_id", F.to_date("order_date").alias("day"), lower_trim("channel").alias("channel")))
    sold = distinct.join(dated, "order_id").groupBy("product_id", "channel", "day").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    fitting = F.array_compact(F.array_distinct(F.array(F.col("channel"), F.lit(WILDCARD_CHANNEL))))
    return (sold.where(F.col("units").isNotNull()).withColumn("channel", F.explode(fitting))
            .groupBy("product_id", "channel", "day").agg(F.sum("units").alias("units")))


def promotion_lift(promotions: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct promotion with units_during, units_before and lift = during / before - 1.

    A promotion needs all of PROMOTION, and an end that isn't before its start. The period before has
    as many days and ends the day before the start. ``lift`` is NULL if nothing was sold before.
    """
    known = (promotions.withColumn("channel", lower_trim("channel")).select(*PROMOTION).dropna()
             .where(F.col("end_date") >= F.col("start_date")).distinct())
    days = F.datediff("end_date", "start_date") + 1
    # Running totals at the end of three days bound the two periods.
    bounds = F.array(F.struct(F.lit(0).alias("bound"), F.date_sub("start_date", days + 1).alias("day")),
                     F.struct(F.lit(1).alias("bound"), F.date_sub("start_date", 1).alias("day")),
                     F.struct(F.lit(2).alias("bound"), F.col("end_date").alias("day")))
    points = known.select(*PROMOTION, F.inline(bounds)).withColumn("units", F.lit(0).cast("bigint"))
    running = Window.partitionBy("product_id", "channel").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (points.unionByName(daily_units(lines, orders), allowMissingColumns=True)
              .withColumn("total", F.sum("units").over(running)).where(F.col("promotion_id").isNotNull()))
    at = [F.max(F.when(F.col("bound") == i, F.col("total"))) for i in range(3)]
    found = totals.groupBy(*PROMOTION).agg((at[2] - at[1]).alias("units_during"), (at[1] - at[0]).alias("units_before"))
    return found.withColumn("lift", F.when(F.col("units_before") > 0, F.col("units_during") / F.col("units_before") - 1))


def winner_changes(lines: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Order lines whose winning promotion or its percent differs between two resolutions, and what that changes.

    ``lines`` are cleaned and distinct. A line without a winner has promotion -1 at 0.00 percent. net_change
    is negative where the new discount is larger. Lines are priced only where their winner changed.
    """
    def winners(resolution: DataFrame, side: str) -> DataFrame:
        return resolution.select("order_item_id", F.col("promotion_id").alias(f"{side}_promotion_id"), F.col("discount_pct").alias(f"{side}_discount_pct"))

    both = winners(before, "old").join(winners(after, "new"), "order_item_id", "full")
    both = both.withColumns({f"{side}_promotion_id": F.coalesce(f"{side}_promotion_id", F.lit(NO_PROMOTION_ID)).cast("bigint") for side in ("old", "new")}
                            | {f"{side}_discount_pct": F.coalesce(f"{side}_discount_pct", F.lit(0)).cast(PERCENT) for side in ("old", "new")})
    changed = both.where("old_promotion_id <> new_promotion_id OR old_discount_pct <> new_discount_pct")
    amounts = (lines.join(changed.select("order_item_id"), "order_item_id", "left_semi")
               .groupBy("order_item_id").agg(F.sum("gross_amount").cast("decimal(28,2)").alias("gross_amount")))
    change = F.col("gross_amount") * (F.col("old_discount_pct") - F.col("new_discount_pct")) * F.lit(Decimal("0.01"))
    return changed.join(amounts, "order_item_id").select(
        "order_item_id", "old_promotion_id", "old_discount_pct", "new_promotion_id", "new_discount_pct", "gross_amount",
        change.cast("decimal(28,2)").alias("net_change"))
