"""How customers buy: months in which they return, products they combine, and their rank among all customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.keys import dense_keys
from martwright.session import shared_dir


def month_count(year: Column, month: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return (year * 12 + month - 1).cast("int")


def retention(orders: DataFrame) -> DataFrame:
    """cohort_month, months_since, customers, retained_share of orders (customer_id, order_date).

    A cohort is every customer whose first order is in one month. Orders without a date are ignored.
    A customer's months are few however many orders there are, so they are combined before the shuffle.
    """
    months = (orders.where("order_date IS NOT NULL")
              .groupBy("customer_id").agg(F.collect_set(month_count(F.year("order_date"), F.month("order_date"))).alias("months")))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    # Everybody orders in the first month, so that is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("first"))
    return counts.select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
                         "months_since", "customers", (F.col("customers") / size).alias("retained_share"))


def bought_together(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """product_a, product_b, orders_together, lift of every two products that some order holds.

    Lift is how much more often than by chance they meet. Lines whose order is unknown are left out, and
    repeated lines count once. An order gives one row for each two of its products, all made from its
    own list, so orders are dealt out once and never joined with themselves.
    """
    shared_dir(lines.sparkSession)
    baskets = (lines.select("order_id", "product_id").distinct().join(orders.select("order_id").distinct(), "order_id")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).checkpoint())
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("n").cast("double").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(baskets.count())) / (F.col("n_a") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders_together", lift.alias("lift"))


def with_scores(rows: DataFrame, scores: dict[str, str], best: int = 5) -> DataFrame:
    """``rows`` with a score from 1 to ``best`` for each column: 1 + floor(best * rows with a lower value / all rows).

    ``scores`` maps columns to the names of their scores. Equal values have equal scores, and NULL is the lowest value.
    Only the ``best - 1`` values at which the score rises are fetched; they come from a distributed sort.
    """
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    total = rows.count()
    # Fewer than n rows are lower than a value if and only if it is at most the n-th lowest.
    places = [-(-step * total // best) for step in range(1, best)]
    found = rows
    for column, name in scores.items():
        cuts = {r.place: r[column] for r in dense_keys(rows.select(column), [column], "place").where(F.col("place").isin(places)).collect()}
        score = F.lit(1)
        for place in places if total else ():
            cut = cuts[place]
            above = F.col(column).isNotNull() if cut is None else F.coalesce(F.col(column) > F.lit(cut), F.lit(False))
            score += above.cast("int")
        found = found.withColumn(name, score)
    return found


def year_over_year(sales: DataFrame, first: int, last: int) -> DataFrame:
    """Net sales of each category and month beside the year to date and the year before.

    ``sales`` has year_number, month_number, category, net_sales; ``first`` and ``last`` are month counts. Months
    without sales have rows too. One row per category and month is all that a window holds.
    """
    amount = "decimal(24,2)"
    month = month_count(F.col("year_number"), F.col("month_number"))
    by_month = F.map_from_entries(F.collect_list(F.struct(month, F.coalesce("net_sales", F.lit(0)).cast(amount))))
    filled = (sales.groupBy("category").agg(by_month.alias("sold"))
              .select("category", "sold", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month"))
              .select("category", "month", F.floor(F.col("month") / 12).cast("int").alias("year_number"),
                      F.coalesce(F.try_element_at("sold", F.col("month")), F.lit(0)).cast(amount).alias("net_sales")))
    so_far = Window.partitionBy("category", "year_number").orderBy("month")
    filled = filled.withColumn("year_to_date", F.sum("net_sales").over(so_far).cast(amount))
    along = Window.partitionBy("category").orderBy("month")
    before = {name: F.lag(column, 12).over(along) for name, column in (("previous_year", "net_sales"), ("previous_year_to_date", "year_to_date"))}
    growth = F.when(F.col("previous_year") > 0, F.col("net_sales").cast("double") / F.col("previous_year").cast("double") - 1)
    return filled.withColumns(before).select("year_number", (F.col("month") % 12 + 1).alias("month_number"), "category", "net_sales",
                                             "year_to_date", "previous_year", "previous_year_to_date", growth.alias("growth"))
