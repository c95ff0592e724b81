"""Reports over the cleaned layer and the star, each job taking (spark, source folder).

Star reports join the fact to the dimensions by surrogate key with left joins, so undated
lines and unknown members stay in; all versions of a dimension stay in, so facts on a
historical version keep that version's attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from martwright.functions.text import title_case
from martwright.operators.skew import hot_keys, salted_join
from martwright.operators.star import star_query as evaluate
from martwright.plans.initial import initial_mart
from martwright.session import use_utc
from martwright.sources.tables import read_table


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return initial_mart(spark, folder).star()


def silver_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, gross, discount and net per cleaned channel of the enriched sales."""
    sales = initial_mart(spark, folder).silver("sales_enriched")
    return (sales.groupBy("channel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_lines"),
                 F.sum("gross_amount").alias("gross_sales"),
                 F.sum("calculated_discount_amount").alias("discount_amount"),
                 F.sum("calculated_net_amount").alias("net_sales"))
            .orderBy("channel"))


def gold_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, lines and amounts per channel name of the star."""
    out = evaluate(_star(spark, folder), ["order_count", "order_lines", "gross_sales", "discount_amount",
                                          "net_sales"], ["channel_name"])
    return out.select("channel_name", F.col("order_count").alias("orders"), "order_lines", "gross_sales",
                      "discount_amount", "net_sales")


def monthly_channel_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales KPIs per channel after promotions, with cancelled and returned line counts."""
    return monthly_channel_kpis_of(_star(spark, folder))


def monthly_channel_kpis_of(star: dict[str, DataFrame]) -> DataFrame:
    out = evaluate(star, ["order_count", "order_lines", "gross_sales", "discount_amount", "net_sales",
                          "cancelled_lines", "returned_lines"], ["year_number", "month_number", "channel_name"])
    return out.select("year_number", "month_number", "channel_name", F.col("order_count").alias("orders"),
                      "order_lines", "gross_sales", "discount_amount", "net_sales", "cancelled_lines",
                      "returned_lines")


def sales_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten base measures at month grain."""
    return evaluate(_star(spark, folder),
                    ["gross_sales", "discount_amount", "net_sales", "order_count", "order_lines", "units_sold",
                     "average_order_value", "discount_rate", "cancelled_orders", "returned_orders"],
                    ["year_number", "month_number"])


def net_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(_star(spark, folder), ["net_sales"], ["full_date"])


def net_sales_by_store_region(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(_star(spark, folder), ["net_sales", "order_count"], ["dim_store.region"])


def net_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(_star(spark, folder), ["net_sales", "units_sold", "order_lines"],
                    ["dim_product.category", "dim_product.subcategory"])


def promotion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted and unpromoted net sales, promotion discount and promoted share per month."""
    return evaluate(_star(spark, folder), ["promoted_sales", "unpromoted_sales", "promotion_discount",
                                           "promoted_sales_share"], ["year_number", "month_number"])


def cancellations_and_returns(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(_star(spark, folder), ["order_count", "cancelled_orders", "returned_orders"], ["channel_name"])


def top_sellers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the highest net sales (all versions together), ties by product id."""
    by_product = evaluate(_star(spark, folder), ["net_sales"], ["dim_product.product_id"])
    ranked = by_product.orderBy(F.col("net_sales").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("net_sales").desc_nulls_last(), F.col("product_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "net_sales")


def net_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, units and lines per product id (all versions of a product together)."""
    return evaluate(_star(spark, folder), ["net_sales", "units_sold", "order_lines"], ["dim_product.product_id"])


def top_categories(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best-selling product categories by net sales, ties broken by category name."""
    by_category = evaluate(_star(spark, folder), ["net_sales"], ["dim_product.category"])
    order = [F.col("net_sales").desc_nulls_last(), F.col("category").asc_nulls_last()]
    ranked = by_category.orderBy(*order).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category",
                         "net_sales")


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of total net sales; the window runs over the aggregated channel rows."""
    by_channel = evaluate(_star(spark, folder), ["net_sales"], ["channel_name"])
    total = F.sum("net_sales").over(Window.partitionBy())
    return by_channel.select("channel_name", "net_sales",
                             F.when(total.cast("double") != 0,
                                    F.col("net_sales").cast("double") / total.cast("double")).alias("share"))


def star_query(spark: SparkSession, folder: str) -> DataFrame:
    """A slice of the star: sales measures by year, product category and channel, for lines of
    orders whose status is neither cancelled nor returned (a filter on a dimension attribute)."""
    return evaluate(_star(spark, folder),
                    ["net_sales", "gross_sales", "order_count", "units_sold", "discount_rate",
                     "promoted_sales_share"],
                    ["year_number", "dim_product.category", "channel_name"],
                    where=~F.col("order_status_name").isin("cancelled", "returned"),
                    where_attributes=["order_status_name"])


def customer_lifetime_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id: first and last order day, distinct orders and net sales."""
    sales = initial_mart(spark, folder).silver("sales_enriched")
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min(F.to_date("order_date")).alias("first_order_day"),
                 F.max(F.to_date("order_date")).alias("last_order_day"),
                 F.count_distinct("order_id").cast("bigint").alias("order_count"),
                 F.sum("calculated_net_amount").alias("net_sales")))


def approx_monthly_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month and cleaned channel (HyperLogLog++)."""
    use_utc(spark)
    orders = read_table(spark, folder, "shop_orders").where(F.col("order_date").isNotNull())
    return (orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"),
                           F.lower(F.trim("channel")).alias("channel"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")))


def approx_line_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of line amounts per product category."""
    lines = read_table(spark, folder, "order_items").select("order_item_id", "product_id", "line_amount") \
        .where(F.col("line_amount").isNotNull())
    products = read_table(spark, folder, "products").dropDuplicates(["product_id"]) \
        .select(F.col("product_id").alias("_product_id"), title_case("category").alias("category"))
    joined = salted_join(lines, products, "product_id", "_product_id", "inner", hot_keys(lines, "product_id"),
                         ["order_item_id", "line_amount"])
    q = F.percentile_approx(F.col("line_amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (joined.groupBy("category").agg(q.alias("_q"))
            .select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))




# DuckDB statements of what the star reports return, over the source tables as views. The
# shared part restates the whole initial load for the columns the reports need: cleaned
# orders and lines, the winning promotion, separately rounded discount and net, the row
# multiplication that repeated customer, product and promotion ids cause in the enriched
# table and the fact, and the dimension attributes (title case, 'Unknown' for the unknown
# member) each fact row reaches through its surrogate keys.
STAR_LINES_SQL = """
WITH o AS (SELECT order_id, customer_id, store_id, lower(trim(channel)) AS channel,
                  lower(trim(order_status)) AS status, lower(trim(payment_method)) AS payment_method,
                  order_date, CAST(timezone('UTC', order_date) AS DATE) AS d FROM shop_orders),
     li AS (SELECT order_item_id, order_id, product_id, quantity, unit_price,
                   CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross FROM order_items),
     p AS (SELECT promotion_id, product_id, start_date, end_date, discount_pct,
                  lower(trim(channel)) AS ch FROM promotions),
     cand AS (SELECT li.order_item_id, p.promotion_id, p.discount_pct,
                     row_number() OVER (PARTITION BY li.order_item_id
                                        ORDER BY p.discount_pct DESC NULLS LAST, p.start_date DESC,
                                                 p.promotion_id DESC NULLS LAST) AS rn
              FROM li JOIN o ON li.order_id = o.order_id
              JOIN p ON li.product_id = p.product_id AND o.d BETWEEN p.start_date AND p.end_date
                    AND (p.ch = o.channel OR p.ch = 'all')),
     win AS (SELECT order_item_id, promotion_id, discount_pct FROM cand WHERE rn = 1),
     enr AS (SELECT o.order_id, li.order_item_id, o.customer_id, o.store_id, o.channel, o.status, o.d,
                    o.payment_method, o.order_date, li.product_id, li.quantity, li.unit_price, li.gross,
                    CASE WHEN w.order_item_id IS NULL THEN -1 ELSE w.promotion_id END AS pid,
                    coalesce(w.discount_pct, 0) AS pct,
                    array_to_string(list_transform(string_split(trim(c.customer_name), ' '),
                                    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS e_customer_name,
                    array_to_string(list_transform(string_split(trim(pr.category), ' '),
                                    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS e_category
             FROM o JOIN li ON o.order_id = li.order_id
             LEFT JOIN win w ON li.order_item_id = w.order_item_id
             LEFT JOIN customers c ON o.customer_id = c.customer_id
             LEFT JOIN products pr ON li.product_id = pr.product_id),
     enriched AS (SELECT enr.*, ROUND(gross * pct * 0.01, 2) AS discount,
                         ROUND(gross - gross * pct * 0.01, 2) AS net FROM enr),
     fact AS (SELECT e.*, coalesce(e.channel, 'unknown') AS channel_name,
                     coalesce(dp.product_id, -1) AS dim_product_id,
                     CASE WHEN dp.product_id IS NULL THEN 'Unknown' ELSE
                          array_to_string(list_transform(string_split(trim(dp.category), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS category,
                     CASE WHEN dp.product_id IS NULL THEN 'Unknown' ELSE
                          array_to_string(list_transform(string_split(trim(dp.subcategory), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS subcategory,
                     CASE WHEN s.store_id IS NULL THEN 'Unknown' ELSE
                          array_to_string(list_transform(string_split(trim(s.region), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS region,
                     coalesce(dpr.promotion_id, -1) AS dim_promotion_id,
                     dc.customer_id AS dim_customer_id, dp.product_id AS known_product_id
              FROM enriched e
              LEFT JOIN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) dc
                     ON e.customer_id = dc.customer_id
              LEFT JOIN (SELECT product_id, category, subcategory FROM products WHERE product_id IS NOT NULL) dp
                     ON e.product_id = dp.product_id
              LEFT JOIN (SELECT promotion_id FROM promotions WHERE promotion_id IS NOT NULL) dpr
                     ON e.pid = dpr.promotion_id
              LEFT JOIN stores s ON e.store_id = s.store_id)
"""

MONTHLY_CHANNEL_KPIS_SQL = STAR_LINES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_number, channel_name,
       count(DISTINCT order_id) AS orders, count(*) AS order_lines, CAST(sum(gross) AS DECIMAL(24,2)) AS gross_sales,
       CAST(sum(discount) AS DECIMAL(24,2)) AS discount_amount, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_lines,
       count(*) FILTER (WHERE status = 'returned') AS returned_lines
FROM fact GROUP BY ALL
"""

GOLD_CHANNEL_SUMMARY_SQL = STAR_LINES_SQL + """
SELECT channel_name, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
       CAST(sum(gross) AS DECIMAL(24,2)) AS gross_sales, CAST(sum(discount) AS DECIMAL(24,2)) AS discount_amount,
       CAST(sum(net) AS DECIMAL(24,2)) AS net_sales
FROM fact GROUP BY ALL
"""

SALES_MEASURES_BY_MONTH_SQL = STAR_LINES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_number,
       CAST(sum(gross) AS DECIMAL(24,2)) AS gross_sales, CAST(sum(discount) AS DECIMAL(24,2)) AS discount_amount,
       CAST(sum(net) AS DECIMAL(24,2)) AS net_sales, count(DISTINCT order_id) AS order_count,
       count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(net) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS average_order_value,
       CASE WHEN CAST(sum(gross) AS DOUBLE) <> 0 THEN CAST(sum(discount) AS DOUBLE) / CAST(sum(gross) AS DOUBLE)
            END AS discount_rate,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'returned') AS returned_orders
FROM fact GROUP BY ALL
"""

NET_SALES_BY_DAY_SQL = STAR_LINES_SQL + """
SELECT d AS full_date, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales FROM fact GROUP BY ALL
"""

NET_SALES_BY_STORE_REGION_SQL = STAR_LINES_SQL + """
SELECT region, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales, count(DISTINCT order_id) AS order_count
FROM fact GROUP BY ALL
"""

NET_SALES_BY_CATEGORY_SQL = STAR_LINES_SQL + """
SELECT category, subcategory, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_lines
FROM fact GROUP BY ALL
"""

PROMOTION_IMPACT_SQL = STAR_LINES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_number,
       CAST(sum(net) FILTER (WHERE dim_promotion_id <> -1) AS DECIMAL(24,2)) AS promoted_sales,
       CAST(sum(net) FILTER (WHERE dim_promotion_id = -1) AS DECIMAL(24,2)) AS unpromoted_sales,
       CAST(sum(discount) FILTER (WHERE dim_promotion_id <> -1) AS DECIMAL(24,2)) AS promotion_discount,
       CASE WHEN CAST(sum(net) AS DOUBLE) <> 0
            THEN CAST(sum(net) FILTER (WHERE dim_promotion_id <> -1) AS DOUBLE) / CAST(sum(net) AS DOUBLE)
            END AS promoted_sales_share
FROM fact GROUP BY ALL
"""

CANCELLATIONS_AND_RETURNS_SQL = STAR_LINES_SQL + """
SELECT channel_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'returned') AS returned_orders
FROM fact GROUP BY ALL
"""

CHANNEL_SHARE_SQL = STAR_LINES_SQL + """
, by_channel AS (SELECT channel_name, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales FROM fact GROUP BY ALL)
SELECT channel_name, net_sales,
       CASE WHEN CAST(sum(net_sales) OVER () AS DOUBLE) <> 0
            THEN CAST(net_sales AS DOUBLE) / CAST(sum(net_sales) OVER () AS DOUBLE) END AS share
FROM by_channel
"""

TOP_SELLERS_SQL = STAR_LINES_SQL + """
, by_product AS (SELECT dim_product_id AS product_id, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales
                 FROM fact GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, net_sales
FROM by_product ORDER BY net_sales DESC NULLS LAST, product_id LIMIT 10
"""

SILVER_CHANNEL_SUMMARY_SQL = STAR_LINES_SQL + """
SELECT channel, count(*) AS order_lines, CAST(sum(gross) AS DECIMAL(28,2)) AS gross_sales,
       CAST(sum(discount) AS DECIMAL(28,2)) AS discount_amount, CAST(sum(net) AS DECIMAL(28,2)) AS net_sales
FROM enriched GROUP BY ALL
"""

CUSTOMER_LIFETIME_SALES_SQL = STAR_LINES_SQL + """
SELECT customer_id, min(d) AS first_order_day, max(d) AS last_order_day,
       count(DISTINCT order_id) AS order_count, CAST(sum(net) AS DECIMAL(28,2)) AS net_sales
FROM enriched WHERE customer_id IS NOT NULL GROUP BY ALL
"""

NET_SALES_BY_PRODUCT_SQL = STAR_LINES_SQL + """
SELECT dim_product_id AS product_id, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_lines
FROM fact GROUP BY ALL
"""

TOP_CATEGORIES_SQL = STAR_LINES_SQL + """
, by_category AS (SELECT category, CAST(sum(net) AS DECIMAL(24,2)) AS net_sales FROM fact GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, category NULLS LAST) AS INTEGER) AS rank,
       category, net_sales
FROM by_category ORDER BY net_sales DESC NULLS LAST, category NULLS LAST LIMIT 5
"""
