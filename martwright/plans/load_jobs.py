"""Jobs of the initial load, each taking (spark, source folder) and returning a DataFrame.

Jobs that report on the initial star read it from the warehouse; the star is loaded once
per set of source files and reused by later jobs (see ``initial_mart``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD
from martwright.operators.cleanse import CLEANERS
from martwright.operators.dimensions import keyed_promotions
from martwright.operators.keys import dense_keys
from martwright.operators.layout import cluster_layout
from martwright.operators.promotions import CANDIDATE_COLUMNS, order_lines, promotion_candidates as candidates, resolve_promotions
from martwright.operators.reconciliation import reconcile
from martwright.operators.skew import hot_keys
from martwright.plans.initial import FACT_CLUSTER_COLUMNS, GOLD, SILVER, ingest_bronze, initial_load, initial_mart
from martwright.plans.report_jobs import STAR_LINES_SQL
from martwright.plans.single_tables import SingleTables
from martwright.session import use_utc
from martwright.sources.tables import read_sources, read_table, source_row_counts
from martwright.sources.warehouse import Warehouse


def source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the six sources; one error names every unreadable table."""
    return source_row_counts(spark, read_sources(spark, folder))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each source into the raw layer with lineage and return one run-log row per table."""
    wh = Warehouse.fresh(spark, "bronze")
    ingest_bronze(wh, read_sources(spark, folder), INITIAL_LOAD)
    return wh.run_log().select("run_id", "process_name", "layer_name", "target_table", "status",
                               "rows_inserted", "rows_updated", "rows_deleted", "error_message")


def _silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return initial_mart(spark, folder).silver(name)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers with the raw-value change hash."""
    return SingleTables(spark, folder).clean("customers").select(
        "customer_id", "customer_code", "customer_name", "email", "country", "signup_date", "customer_status",
        "record_hash", "silver_run_id")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).clean("products").select(
        "product_id", "product_code", "product_name", "category", "subcategory", "brand", "price", "is_active",
        "record_hash", "silver_run_id")


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).clean("stores").select(
        "store_id", "store_code", "store_name", "region", "country", "open_date", "record_hash", "silver_run_id")


def clean_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).clean("promotions").select(
        "promotion_id", "promotion_code", "product_id", "start_date", "end_date", "discount_pct", "channel",
        "silver_run_id")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).clean("shop_orders").select(
        "order_id", "order_date", "order_date_only", "order_date_key", "customer_id", "channel", "store_id",
        "order_status", "payment_method", "total_amount", "is_cancelled", "is_returned", "record_hash")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).clean("order_items").select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "source_discount_amount",
        "source_line_amount", "gross_amount", "record_hash")


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Promotions that apply to each line."""
    use_utc(spark)
    return candidates_of({n: CLEANERS[n](read_table(spark, folder, n), INITIAL_LOAD) for n in ("shop_orders", "order_items", "promotions")})


def candidates_of(clean: dict[str, DataFrame]) -> DataFrame:
    """Promotions that apply to each cleaned line; lines of hot products are spread over tasks."""
    return candidates(order_lines(clean["order_items"], clean["shop_orders"]), clean["promotions"],
                      hot_keys(clean["order_items"], "product_id"))


def promotion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every promotion applying to each order line by product, order day and channel."""
    return _candidates(spark, folder).select(*[c for c in CANDIDATE_COLUMNS if c != "promotion_code"])


def promotion_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The winning promotion of each promoted order line."""
    written = Warehouse.fresh(spark, "resolution").write(lambda: resolve_promotions(_candidates(spark, folder), INITIAL_LOAD), SILVER,
                                                         "promotion_resolution", INITIAL_LOAD, "promotion_resolution")
    return written.select(
        "order_item_id", "order_id", "product_id", "order_channel", "order_date_only", "promotion_id",
        "promotion_code", "discount_pct", "start_date", "end_date", "promotion_channel")


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's own total beside the sum of its lines and its net sales; rows repeated exactly count once."""
    use_utc(spark)
    clean = {n: CLEANERS[n](read_table(spark, folder, n).distinct(), INITIAL_LOAD) for n in ("shop_orders", "order_items", "promotions")}
    return reconcile(clean["shop_orders"], clean["order_items"], resolve_promotions(candidates_of(clean)))


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "sales_enriched").select(
        "order_item_id", "order_id", "order_date_key", "customer_id", "store_id", "channel", "payment_method",
        "order_status", "is_cancelled", "is_returned", "product_id", "quantity", "unit_price", "gross_amount",
        F.col("resolved_promotion_id").alias("promotion_id"), "discount_pct",
        F.col("calculated_discount_amount").alias("discount_amount"),
        F.col("calculated_net_amount").alias("net_amount"), "customer_name", "category", "store_region",
        "fact_record_hash")


def _gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return initial_mart(spark, folder).star()[name]


def dim_customer_initial(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_customer").select(
        "customer_key", "customer_id", "customer_code", "customer_name", "email", "country", "signup_date",
        "customer_status", "effective_from", "effective_to", "is_current", "record_hash")


def dim_product_initial(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_product").select(
        "product_key", "product_id", "product_code", "product_name", "category", "subcategory", "brand", "price",
        "is_active", "effective_from", "effective_to", "is_current", "record_hash")


def dim_store_initial(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_store").select(
        "store_key", "store_id", "store_code", "store_name", "region", "country", "open_date", "effective_from",
        "effective_to", "is_current", "record_hash")


def dim_promotion_initial(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_promotion").select(
        "promotion_key", "promotion_id", "promotion_code", "product_id", "channel", "discount_pct", "start_date",
        "end_date")


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_channel").select("channel_key", "channel_name")


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_payment_method").select("payment_method_key", "payment_method_name")


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_order_status").select("order_status_key", "order_status_name", "is_cancelled",
                                                           "is_returned")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return SingleTables(spark, folder).dimension("dim_date")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..N over all order lines in (order_item_id, other columns) order."""
    lines = read_table(spark, folder, "order_items")
    keyed = dense_keys(lines, ["order_item_id"], "row_key")
    return keyed.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "row_key")


def fact_sales_initial(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "fact_sales").select(
        "sales_key", "order_id", "order_item_id", "order_date_key", "customer_key", "product_key", "store_key",
        "promotion_key", "channel_key", "payment_method_key", "order_status_key", "quantity", "unit_price",
        "gross_amount", "discount_pct", "discount_amount", "net_amount", "is_cancelled", "is_returned",
        "source_record_hash")


def initial_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole initial load into a fresh warehouse; row count of every written table."""
    return initial_load(spark, folder).row_counts()


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of the initial load, per layer."""
    return initial_mart(spark, folder).row_counts()


def etl_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log rows of an initial load: one per written table with real times and counts."""
    mart = initial_load(spark, folder)
    log = mart.warehouse.stored_run_log()
    return log.where(F.col("run_id") == INITIAL_LOAD.run_id).select(
        "run_id", "layer_name", "target_table", "status", "rows_inserted", "rows_updated", "rows_deleted")


def cluster_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact clustered by date, customer and product keys; the rows are unchanged."""
    mart = initial_mart(spark, folder)
    wh = Warehouse.fresh(spark, "layout")
    clustered = cluster_layout(mart.star()["fact_sales"], FACT_CLUSTER_COLUMNS)
    written = wh.write(clustered, GOLD, "fact_sales", INITIAL_LOAD, "cluster_fact_layout")
    return written.select("sales_key", "order_item_id", "order_date_key", "customer_key", "product_key",
                          "net_amount")


def dim_key_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the initial dimensions that can repeat a business id, and of the fact.

    Shows which row got which key, so that two loads of the same sources can be compared.
    """
    mart = initial_mart(spark, folder)
    star, fact_keys = mart.star(), ["customer_key", "product_key", "store_key", "promotion_key"]
    none = [F.lit(None).cast("bigint").alias(k) for k in fact_keys]
    promotions = keyed_promotions(mart.silver("promotions_clean")).select("promotion_key", "promotion_id", "record_hash")
    unknown = star["dim_promotion"].where("promotion_key = -1").select("promotion_key", "promotion_id", F.lit(None).cast("string").alias("record_hash"))
    dims = {"customer": star["dim_customer"], "product": star["dim_product"], "store": star["dim_store"],
            "promotion": promotions.unionByName(unknown)}
    out = star["fact_sales"].select(F.lit("fact_sales").alias("table_name"), F.col("sales_key").alias("row_key"),
                                    F.col("order_item_id").alias("business_id"), F.col("source_record_hash").alias("record_hash"), *fact_keys)
    for kind, dim in dims.items():
        out = out.unionByName(dim.select(F.lit(f"dim_{kind}").alias("table_name"), F.col(f"{kind}_key").alias("row_key"),
                                         F.col(f"{kind}_id").alias("business_id"), "record_hash", *none))
    return out


def unknown_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of key -1 rows in each of the seven dimensions that carry one."""
    star = initial_mart(spark, folder).star()
    keys = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_store": "store_key",
            "dim_promotion": "promotion_key", "dim_channel": "channel_key",
            "dim_payment_method": "payment_method_key", "dim_order_status": "order_status_key"}
    parts = [star[t].agg(F.count(F.when(F.col(k) == -1, 1)).cast("bigint").alias("unknown_rows"))
                    .select(F.lit(t).alias("table_name"), "unknown_rows") for t, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# DuckDB statements of what the load jobs return, over the source tables as views.
SOURCE_CHECK_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'promotions', count(*) FROM promotions
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""

PROMOTION_CANDIDATES_SQL = """
WITH o AS (SELECT order_id, lower(trim(channel)) AS order_channel,
                  CAST(timezone('UTC', order_date) AS DATE) AS order_date_only FROM shop_orders),
     p AS (SELECT promotion_id, product_id, start_date, end_date, discount_pct,
                  lower(trim(channel)) AS promotion_channel FROM promotions)
SELECT li.order_item_id, li.order_id, li.product_id, o.order_channel, o.order_date_only,
       p.promotion_id, p.discount_pct, p.start_date, p.end_date, p.promotion_channel
FROM order_items li
JOIN o ON li.order_id = o.order_id
JOIN p ON li.product_id = p.product_id
      AND o.order_date_only BETWEEN p.start_date AND p.end_date
      AND (p.promotion_channel = o.order_channel OR p.promotion_channel = 'all')
"""

PROMOTION_RESOLUTION_SQL = """
WITH o AS (SELECT order_id, lower(trim(channel)) AS order_channel,
                  CAST(timezone('UTC', order_date) AS DATE) AS order_date_only FROM shop_orders),
     p AS (SELECT promotion_id, trim(promotion_code) AS promotion_code, product_id, start_date, end_date,
                  discount_pct, lower(trim(channel)) AS promotion_channel FROM promotions),
     c AS (SELECT li.order_item_id, li.order_id, li.product_id, o.order_channel, o.order_date_only,
                  p.promotion_id, p.promotion_code, p.discount_pct, p.start_date, p.end_date, p.promotion_channel,
                  row_number() OVER (PARTITION BY li.order_item_id
                                     ORDER BY p.discount_pct DESC NULLS LAST, p.start_date DESC,
                                              p.promotion_id DESC NULLS LAST) AS rn
           FROM order_items li
           JOIN o ON li.order_id = o.order_id
           JOIN p ON li.product_id = p.product_id
                 AND o.order_date_only BETWEEN p.start_date AND p.end_date
                 AND (p.promotion_channel = o.order_channel OR p.promotion_channel = 'all'))
SELECT order_item_id, order_id, product_id, order_channel, order_date_only, promotion_id, promotion_code,
       discount_pct, start_date, end_date, promotion_channel
FROM c WHERE rn = 1
"""

DIM_CHANNEL_SQL = """
SELECT row_number() OVER (ORDER BY channel_name) AS channel_key, channel_name
FROM (SELECT DISTINCT lower(trim(channel)) AS channel_name FROM shop_orders
      WHERE channel IS NOT NULL AND lower(trim(channel)) <> 'unknown')
UNION ALL SELECT -1, 'unknown'
"""

DIM_PAYMENT_METHOD_SQL = """
SELECT row_number() OVER (ORDER BY payment_method_name) AS payment_method_key, payment_method_name
FROM (SELECT DISTINCT lower(trim(payment_method)) AS payment_method_name FROM shop_orders
      WHERE payment_method IS NOT NULL AND lower(trim(payment_method)) <> 'unknown')
UNION ALL SELECT -1, 'unknown'
"""

DIM_ORDER_STATUS_SQL = """
SELECT row_number() OVER (ORDER BY order_status_name) AS order_status_key, order_status_name,
       order_status_name = 'cancelled' AS is_cancelled, order_status_name = 'returned' AS is_returned
FROM (SELECT DISTINCT lower(trim(order_status)) AS order_status_name FROM shop_orders
      WHERE order_status IS NOT NULL AND lower(trim(order_status)) <> 'unknown')
UNION ALL SELECT -1, 'unknown', false, false
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(timezone('UTC', order_date) AS DATE)) AS lo,
                  max(CAST(timezone('UTC', order_date) AS DATE)) AS hi FROM shop_orders),
     d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b
           WHERE lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day_number, dayname(full_date) AS day_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week_number, CAST(month(full_date) AS INTEGER) AS month_number,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter_number,
       CAST(year(full_date) AS INTEGER) AS year_number, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
"""

SURROGATE_KEYS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       row_number() OVER (ORDER BY order_item_id NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST,
                                   quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST,
                                   line_amount NULLS FIRST, source_updated_at NULLS FIRST) AS row_key
FROM order_items
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount AS source_discount_amount,
       line_amount AS source_line_amount, CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross_amount,
       sha256(concat_ws('||', order_item_id, order_id, product_id, quantity, unit_price, discount,
                        line_amount)) AS record_hash
FROM order_items
"""


# Title case of one column in DuckDB: each space-separated word upper-cases its first letter.
def _title(column: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({column}), ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def _ts_text(column: str) -> str:
    """A UTC timestamp as 'yyyy-MM-dd HH:mm:ss', with the fraction only when it is non-zero."""
    return (f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({column}) % 1000000 <> 0 "
            f"THEN '.' || rtrim(lpad(CAST(epoch_us({column}) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END")


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, trim(customer_code) AS customer_code, {_title('customer_name')} AS customer_name,
       lower(trim(email)) AS email, {_title('country')} AS country, signup_date,
       lower(trim(customer_status)) AS customer_status,
       sha256(concat_ws('||', customer_code, customer_name, email, country, signup_date, customer_status))
           AS record_hash,
       'initial-load' AS silver_run_id
FROM customers
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_code) AS product_code, {_title('product_name')} AS product_name,
       {_title('category')} AS category, {_title('subcategory')} AS subcategory, {_title('brand')} AS brand,
       price, is_active,
       sha256(concat_ws('||', product_code, product_name, category, subcategory, brand, price, is_active))
           AS record_hash,
       'initial-load' AS silver_run_id
FROM products
"""

CLEAN_STORES_SQL = f"""
SELECT store_id, trim(store_code) AS store_code, {_title('store_name')} AS store_name, {_title('region')} AS region,
       {_title('country')} AS country, open_date,
       sha256(concat_ws('||', store_code, store_name, region, country, open_date)) AS record_hash,
       'initial-load' AS silver_run_id
FROM stores
"""

CLEAN_PROMOTIONS_SQL = """
SELECT promotion_id, trim(promotion_code) AS promotion_code, product_id, start_date, end_date, discount_pct,
       lower(trim(channel)) AS channel, 'initial-load' AS silver_run_id
FROM promotions
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, timezone('UTC', order_date) AS order_date, CAST(timezone('UTC', order_date) AS DATE) AS order_date_only,
       CAST(strftime(timezone('UTC', order_date), '%Y%m%d') AS INTEGER) AS order_date_key, customer_id,
       lower(trim(channel)) AS channel, store_id, lower(trim(order_status)) AS order_status,
       lower(trim(payment_method)) AS payment_method, total_amount,
       coalesce(lower(trim(order_status)) = 'cancelled', false) AS is_cancelled,
       coalesce(lower(trim(order_status)) = 'returned', false) AS is_returned,
       sha256(concat_ws('||', order_id, {_ts_text('order_date')}, customer_id, channel, store_id, order_status,
                        payment_method, total_amount)) AS record_hash
FROM shop_orders
"""

# DuckDB statements of the enriched sales rows and the row count of every loaded table.
SALES_ENRICHED_SQL = STAR_LINES_SQL + """
SELECT e.order_item_id, e.order_id, CAST(strftime(e.d, '%Y%m%d') AS INTEGER) AS order_date_key, e.customer_id,
       e.store_id, e.channel, e.payment_method, e.status AS order_status,
       coalesce(e.status = 'cancelled', false) AS is_cancelled, coalesce(e.status = 'returned', false) AS is_returned,
       e.product_id, e.quantity, e.unit_price, e.gross AS gross_amount, e.pid AS promotion_id,
       CAST(e.pct AS DECIMAL(5,2)) AS discount_pct, e.discount AS discount_amount, e.net AS net_amount,
       e.e_customer_name AS customer_name, e.e_category AS category,
       array_to_string(list_transform(string_split(trim(s.region), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS store_region,
       sha256(concat_ws('||', e.order_id, e.order_item_id,
                        strftime(timezone('UTC', e.order_date), '%Y-%m-%d %H:%M:%S') ||
                        CASE WHEN epoch_us(e.order_date) % 1000000 <> 0
                             THEN '.' || rtrim(lpad(CAST(epoch_us(e.order_date) % 1000000 AS VARCHAR), 6, '0'), '0')
                             ELSE '' END,
                        e.customer_id, e.store_id, e.channel, e.payment_method, e.status, e.product_id,
                        e.quantity, e.unit_price, e.pid)) AS fact_record_hash
FROM enriched e LEFT JOIN stores s ON e.store_id = s.store_id
"""

TABLE_ROW_COUNTS_SQL = STAR_LINES_SQL + """
SELECT 'bronze' AS layer, 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count
UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'bronze', 'stores', (SELECT count(*) FROM stores)
UNION ALL SELECT 'bronze', 'promotions', (SELECT count(*) FROM promotions)
UNION ALL SELECT 'bronze', 'shop_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'bronze', 'order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'silver', 'customers_clean', (SELECT count(*) FROM customers)
UNION ALL SELECT 'silver', 'products_clean', (SELECT count(*) FROM products)
UNION ALL SELECT 'silver', 'stores_clean', (SELECT count(*) FROM stores)
UNION ALL SELECT 'silver', 'promotions_clean', (SELECT count(*) FROM promotions)
UNION ALL SELECT 'silver', 'orders_clean', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'silver', 'order_items_clean', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'silver', 'promotion_resolution', (SELECT count(*) FROM win)
UNION ALL SELECT 'silver', 'sales_enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'gold', 'dim_customer', (SELECT count(*) + 1 FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_product', (SELECT count(*) + 1 FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_store', (SELECT count(*) + 1 FROM stores WHERE store_id IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_promotion', (SELECT count(*) + 1 FROM promotions WHERE promotion_id IS NOT NULL)
UNION ALL SELECT 'gold', 'dim_date', (SELECT CAST(max(d) - min(d) + 1 AS BIGINT) FROM o)
UNION ALL SELECT 'gold', 'dim_channel',
          (SELECT count(DISTINCT channel) + 1 FROM o WHERE channel <> 'unknown')
UNION ALL SELECT 'gold', 'dim_payment_method',
          (SELECT count(DISTINCT payment_method) + 1 FROM o WHERE payment_method <> 'unknown')
UNION ALL SELECT 'gold', 'dim_order_status', (SELECT count(DISTINCT status) + 1 FROM o WHERE status <> 'unknown')
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact)
"""

ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount, lower(trim(channel)) AS channel, CAST(timezone('UTC', order_date) AS DATE) AS d FROM shop_orders),
     li AS (SELECT DISTINCT * FROM order_items),
     win AS (SELECT order_item_id, p.discount_pct,
                    row_number() OVER (PARTITION BY order_item_id
                                       ORDER BY discount_pct DESC NULLS LAST, start_date DESC, promotion_id DESC NULLS LAST) AS place
             FROM li JOIN o USING (order_id) JOIN promotions p ON li.product_id = p.product_id AND o.d BETWEEN p.start_date AND p.end_date
                  AND lower(trim(p.channel)) IN (o.channel, 'all')),
     priced AS (SELECT li.*, quantity * unit_price AS gross, coalesce(discount_pct, 0) AS pct
                FROM li LEFT JOIN win ON li.order_item_id = win.order_item_id AND place = 1),
     sums AS (SELECT order_id, CAST(sum(line_amount) AS DECIMAL(28,2)) AS lines_total,
                     CAST(sum(round(gross - gross * pct * 0.01, 2)) AS DECIMAL(28,2)) AS net FROM priced GROUP BY ALL)
SELECT coalesce(o.order_id, s.order_id) AS order_id, total_amount AS source_total, lines_total,
       CASE WHEN o.order_id IS NOT NULL THEN net END AS net_sales, CAST(total_amount - lines_total AS DECIMAL(28,2)) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN s.order_id IS NULL THEN 'no_lines'
            WHEN total_amount - lines_total IS NULL THEN 'unknown' WHEN total_amount = lines_total THEN 'match' ELSE 'mismatch' END AS status
FROM o FULL JOIN sums s ON o.order_id = s.order_id
"""
