"""Quality audit of the initial star, each job taking (spark, source folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD, RunContext
from martwright.operators import quality as q
from martwright.plans.initial import GOLD, initial_mart
from martwright.plans.report_jobs import STAR_LINES_SQL
from martwright.plans.single_tables import SingleTables
from martwright.session import shared_dir
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

RULE_TABLE, RESULT_TABLE = "data_quality_rules", "data_quality_results"
RESULT_FIELDS = ["run_id", "rule_name", "table_name", "check_status", "failed_records", "check_timestamp"]
# A run that an operator starts by hand, after the initial load.
MANUAL_RUN = RunContext(run_id="manual_run", now=INITIAL_LOAD.now)


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return initial_mart(spark, folder).star()


def _row_rule(spark: SparkSession, folder: str, name: str, tolerance: float = 0.01) -> DataFrame:
    rules = q.fact_row_rules(tolerance)
    return q.evaluate_row_rules(_star(spark, folder)["fact_sales"], {name: rules[name]})


def dq_fact_duplicated_order_item(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicated_order_items(_star(spark, folder)["fact_sales"])


def dq_fact_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "fact_unknown_customer")


def dq_fact_unknown_product(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "fact_unknown_product")


def dq_negative_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "negative_quantity")


def dq_negative_net_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "negative_net_amount")


def dq_discount_greater_than_gross(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "discount_greater_than_gross")


def dq_current_customer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return q.current_duplicates(SingleTables(spark, folder).dimension("dim_customer"), "customer_id", "current_customer_duplicates")


def dq_current_product_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return q.current_duplicates(SingleTables(spark, folder).dimension("dim_product"), "product_id", "current_product_duplicates")


def dq_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines behind each failed rule, to be corrected at the source; their fact rows are stored in a table of their own."""
    rows = Warehouse.fresh(spark, "quarantine").write(q.failing_rows(_star(spark, folder)["fact_sales"]), GOLD, "fact_sales_quarantine",
                                                      INITIAL_LOAD, "quarantine")
    return (rows.select(F.explode("broken_rules").alias("rule_name"), "order_item_id")
            .groupBy("rule_name", "order_item_id").agg(F.count("*").alias("fact_rows")))


def dq_fact_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "fact_sales_not_empty")


def dq_fact_no_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _row_rule(spark, folder, "fact_sales_no_null_keys")


def dq_net_amount_calculation(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    return _row_rule(spark, folder, "net_amount_calculation", tolerance)


def dq_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return q.referential_integrity(star["fact_sales"], star)


def dq_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.primary_keys(_star(spark, folder))


def run_quality(star: dict[str, DataFrame], ctx: RunContext, audit: Warehouse) -> DataFrame:
    """Run the active rules on a star and store their results; returns the stored results of all runs.

    The rule registry and the results stay in ``audit`` between runs. Rules are registered only when
    absent, so edits survive and a rule that was switched off stays off. A rerun replaces its own results.
    """
    spark = audit.spark
    registry = audit.audit_table(RULE_TABLE).change(lambda stored: q.rule_registry(spark, ctx, stored))
    suite = q.quality_suite(star, registry=registry)
    return audit.audit_table(RESULT_TABLE).change(lambda stored: q.quality_results(stored, suite, ctx))


def audit_of(spark: SparkSession, folder: str) -> Warehouse:
    """The lasting audit tables of the mart that is loaded from ``folder``."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{shared_dir(spark)}/martwright/audit/{name}")


def dq_results(spark: SparkSession, folder: str, ctx: RunContext = INITIAL_LOAD) -> DataFrame:
    """The stored quality results after a run on the initial star, one row per run and rule."""
    return run_quality(_star(spark, folder), ctx, audit_of(spark, folder)).select(*RESULT_FIELDS)


def dq_results_history(spark: SparkSession, folder: str, ctx: RunContext = MANUAL_RUN) -> DataFrame:
    """Results of earlier runs with those of ``ctx`` replaced by a run on the initial star.

    The earlier results come from the folder's ``quality_history``; all rows of other runs stay as they are.
    """
    audit = Warehouse.fresh(spark, "quality-history")
    audit.audit_table(RESULT_TABLE).change(lambda _: read_table(spark, folder, "quality_history"))
    return run_quality(_star(spark, folder), ctx, audit).select(*RESULT_FIELDS)


def _run_results(spark: SparkSession, folder: str) -> DataFrame:
    return dq_results(spark, folder).where(F.col("run_id") == INITIAL_LOAD.run_id)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The run's results ordered for review; raises after saving when any rule failed."""
    return q.quality_gate(_run_results(spark, folder), INITIAL_LOAD.run_id)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """The run's results ordered for review, without stopping on failures."""
    return (_run_results(spark, folder).select("rule_name", "check_status", "failed_records")
            .orderBy(F.col("check_status").desc(), F.col("rule_name")))


def dq_rule_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The rule registry, each rule beside its latest result on the initial star."""
    results = _run_results(spark, folder)
    registry = audit_of(spark, folder).audit_table(RULE_TABLE).read()
    return registry.join(results.select("rule_name", "check_status", "failed_records"), "rule_name", "left") \
                   .select("rule_id", "rule_name", "target_table", "severity", "is_active", "check_status",
                           "failed_records")


# DuckDB statements of what the single-rule jobs return, over the source tables as views.
def _rule_sql(name: str, failed: str, source: str = "fact") -> str:
    return STAR_LINES_SQL + f"""
SELECT '{name}' AS rule_name, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS check_status,
       CAST(failed AS BIGINT) AS failed_records
FROM (SELECT {failed} AS failed FROM {source})
"""


DQ_FACT_UNKNOWN_CUSTOMER_SQL = _rule_sql("fact_unknown_customer", "count(*) FILTER (WHERE dim_customer_id IS NULL)")
DQ_FACT_UNKNOWN_PRODUCT_SQL = _rule_sql("fact_unknown_product", "count(*) FILTER (WHERE known_product_id IS NULL)")
DQ_NEGATIVE_QUANTITY_SQL = _rule_sql("negative_quantity", "count(*) FILTER (WHERE quantity <= 0)")
DQ_NEGATIVE_NET_AMOUNT_SQL = _rule_sql("negative_net_amount", "count(*) FILTER (WHERE net < 0)")
DQ_DISCOUNT_GREATER_THAN_GROSS_SQL = _rule_sql("discount_greater_than_gross",
                                               "count(*) FILTER (WHERE discount > gross)")
DQ_FACT_NOT_EMPTY_SQL = _rule_sql("fact_sales_not_empty", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END")
DQ_NET_AMOUNT_CALCULATION_SQL = _rule_sql("net_amount_calculation",
                                          "count(*) FILTER (WHERE abs(net - (gross - discount)) > 0.01)")
DQ_FACT_DUPLICATED_ORDER_ITEM_SQL = _rule_sql(
    "fact_duplicated_order_item", "count(*)",
    "(SELECT order_item_id FROM fact GROUP BY order_item_id HAVING count(*) > 1)")
DQ_CURRENT_CUSTOMER_DUPLICATES_SQL = _rule_sql(
    "current_customer_duplicates", "count(*)",
    "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)")
DQ_CURRENT_PRODUCT_DUPLICATES_SQL = _rule_sql(
    "current_product_duplicates", "count(*)",
    "(SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)")

DQ_FACT_NO_NULL_KEYS_SQL = _rule_sql("fact_sales_no_null_keys", "count(*) FILTER (WHERE false)")

# Every key of a fact row comes from its dimension or is -1, which every dimension except the
# calendar holds; undated lines (key -1) are therefore the only failures.
DQ_REFERENTIAL_INTEGRITY_SQL = STAR_LINES_SQL + """
, rel(relationship) AS (VALUES ('date'), ('customer'), ('product'), ('store'), ('promotion'), ('channel'),
                               ('payment_method'), ('order_status'))
SELECT relationship,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS check_status, CAST(failed AS BIGINT) AS failed_records
FROM (SELECT relationship,
             CASE WHEN relationship = 'date' THEN (SELECT count(*) FROM fact WHERE d IS NULL) ELSE 0 END AS failed
      FROM rel)
"""

DQ_QUARANTINE_SQL = STAR_LINES_SQL + """
, broken AS (
    SELECT 'fact_unknown_customer' AS rule_name, order_item_id FROM fact WHERE dim_customer_id IS NULL
    UNION ALL SELECT 'fact_unknown_product', order_item_id FROM fact WHERE known_product_id IS NULL
    UNION ALL SELECT 'negative_quantity', order_item_id FROM fact WHERE quantity <= 0
    UNION ALL SELECT 'negative_net_amount', order_item_id FROM fact WHERE net < 0
    UNION ALL SELECT 'discount_greater_than_gross', order_item_id FROM fact WHERE discount > gross
    UNION ALL SELECT 'net_amount_calculation', order_item_id FROM fact WHERE abs(net - (gross - discount)) > 0.01
    UNION ALL SELECT 'fact_duplicated_order_item', order_item_id FROM fact
              WHERE order_item_id IN (SELECT order_item_id FROM fact GROUP BY ALL HAVING count(*) > 1))
SELECT rule_name, order_item_id, count(*) AS fact_rows FROM broken GROUP BY ALL
"""
