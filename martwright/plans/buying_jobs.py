"""Reports on how customers buy and how sales develop, each job taking (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import buying
from martwright.operators.star import star_query
from martwright.plans.initial import initial_mart
from martwright.plans.report_jobs import CUSTOMER_LIFETIME_SALES_SQL, STAR_LINES_SQL, customer_lifetime_sales
from martwright.session import use_utc
from martwright.sources.tables import read_table


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    use_utc(spark)
    return buying.retention(read_table(spark, folder, "shop_orders"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two products bought in one order, for recommendations and shelf plans."""
    return buying.bought_together(read_table(spark, folder, "order_items"), read_table(spark, folder, "shop_orders"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought."""
    return buying.with_scores(customer_lifetime_sales(spark, folder).drop("first_order_day"), {
        "last_order_day": "recency_score", "order_count": "frequency_score", "net_sales": "value_score"})


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net sales per product category beside the year to date and the same month a year earlier."""
    star = initial_mart(spark, folder).star()
    sales = star_query(star, ["net_sales"], ["year_number", "month_number", "dim_product.category"]).where("year_number IS NOT NULL")
    month = buying.month_count(F.col("year_number"), F.col("month_number"))
    first, last = star["dim_date"].agg(F.min(month), F.max(month)).first()
    return buying.year_over_year(sales, first or 0, last or 0)


# DuckDB statements of what these jobs return, over the source tables as views.
CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS month
           FROM (SELECT customer_id, timezone('UTC', order_date) AS d FROM shop_orders) WHERE d IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY ALL),
     size AS (SELECT cohort, count(*) AS n FROM c GROUP BY ALL)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, CAST(month - cohort AS INTEGER) AS months_since,
       count(*) AS customers, CAST(count(*) AS DOUBLE) / any_value(n) AS retained_share
FROM m JOIN c USING (customer_id) JOIN size USING (cohort) GROUP BY cohort, month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IN (SELECT order_id FROM shop_orders)),
     n AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY ALL),
     pair AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
              FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       orders_together * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (na.n * nb.n) AS lift
FROM pair JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH lifetime AS ({CUSTOMER_LIFETIME_SALES_SQL})
SELECT customer_id, last_order_day, order_count, net_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_day NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_sales NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM lifetime
"""

SALES_YEAR_OVER_YEAR_SQL = STAR_LINES_SQL + """
, months AS (SELECT unnest(generate_series(min(year(d) * 12 + month(d) - 1), max(year(d) * 12 + month(d) - 1))) AS m FROM o),
  sold AS (SELECT category, year(d) * 12 + month(d) - 1 AS m, sum(net) AS net FROM fact WHERE d IS NOT NULL GROUP BY ALL),
  filled AS (SELECT months.m, c.category, CAST(coalesce(sold.net, 0) AS DECIMAL(24,2)) AS net
             FROM months CROSS JOIN (SELECT DISTINCT category FROM sold) c
             LEFT JOIN sold ON sold.m = months.m AND sold.category IS NOT DISTINCT FROM c.category),
  summed AS (SELECT *, CAST(sum(net) OVER (PARTITION BY category, m // 12 ORDER BY m) AS DECIMAL(24,2)) AS so_far FROM filled)
SELECT CAST(m // 12 AS INTEGER) AS year_number, CAST(m % 12 + 1 AS INTEGER) AS month_number, category, net AS net_sales,
       so_far AS year_to_date, lag(net, 12) OVER w AS previous_year, lag(so_far, 12) OVER w AS previous_year_to_date,
       CASE WHEN lag(net, 12) OVER w > 0 THEN CAST(net AS DOUBLE) / CAST(lag(net, 12) OVER w AS DOUBLE) - 1 END AS growth
FROM summed WINDOW w AS (PARTITION BY category ORDER BY m)
"""
