"""Data-quality rules over the star schema.

Row-level rules on the fact share one scan: all of them are conditional counts inside a
single aggregate, and the results are unpivoted into one row per rule. Every rule passes at
zero failed records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.operators.facts import FACT_KEYS, RELATIONSHIPS

RESULT_COLUMNS = ["rule_name", "check_status", "failed_records"]


def _status(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def broken_fact_rules(tolerance: float = 0.01) -> dict[str, Column]:
    """When a fact row breaks a rule, by the rule's name; a comparison with NULL breaks none."""
    tol = F.lit(tolerance).cast("decimal(10,4)")
    return {
        "fact_unknown_customer": F.col("customer_key") == -1,
        "fact_unknown_product": F.col("product_key") == -1,
        "negative_quantity": F.col("quantity") <= 0,
        "negative_net_amount": F.col("net_amount") < 0,
        "discount_greater_than_gross": F.col("discount_amount") > F.col("gross_amount"),
        "fact_sales_no_null_keys": reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FACT_KEYS]),
        "net_amount_calculation": F.abs(F.col("net_amount") - (F.col("gross_amount") - F.col("discount_amount"))) > tol,
    }


def fact_row_rules(tolerance: float = 0.01) -> dict[str, Column]:
    """Conditional counts over fact rows."""
    return {name: _count_if(broken) for name, broken in broken_fact_rules(tolerance).items()} | {
        "fact_sales_not_empty": F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")}


def failing_rows(fact: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fact rows that break a rule, with the names of all rules that they break in ``broken_rules``.

    Every row of a repeated order_item_id breaks fact_duplicated_order_item; NULL ids don't repeat.
    """
    repeated = (fact.where("order_item_id IS NOT NULL").groupBy("order_item_id").count().where("count > 1")
                .select("order_item_id", F.lit(True).alias("_repeated")))
    broken = broken_fact_rules(tolerance) | {"fact_duplicated_order_item": F.col("_repeated")}
    names = F.array_compact(F.array(*[F.when(when, F.lit(name)) for name, when in broken.items()]))
    return (fact.join(repeated, "order_item_id", "left").withColumn("broken_rules", names).drop("_repeated")
            .where(F.size("broken_rules") > 0))


def evaluate_row_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` evaluating every rule, unpivoted to one row per rule."""
    wide = df.agg(*[expr.alias(name) for name, expr in rules.items()])
    long = wide.unpivot([], list(rules), "rule_name", "failed_records")
    return long.select("rule_name", _status(F.col("failed_records")).alias("check_status"),
                       F.col("failed_records").cast("bigint").alias("failed_records"))


def repeated_ids(df: DataFrame, column: str, where: Column | None = None) -> Column:
    """Number of distinct non-NULL values of ``column`` occurring in more than one row."""
    rows = df if where is None else df.where(where)
    return (rows.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1).agg(F.count(F.lit(1)).cast("bigint").alias("failed_records")))


def rule_from_count(name: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(name).alias("rule_name"), _status(F.col("failed_records")).alias("check_status"),
                          "failed_records")


def duplicated_order_items(fact: DataFrame) -> DataFrame:
    return rule_from_count("fact_duplicated_order_item", repeated_ids(fact, "order_item_id"))


def current_duplicates(dim: DataFrame, bid: str, name: str) -> DataFrame:
    return rule_from_count(name, repeated_ids(dim, bid, F.col("is_current")))


def referential_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key has no row in its dimension, per relationship (any version counts).

    One scan counts the fact's rows per key, so only distinct keys are shuffled and looked up,
    however many rows share one. NULL keys count as failures.
    """
    keys = [fkey for _, fkey, _, _ in RELATIONSHIPS]
    counts = (fact.select(*[F.col(k).cast("bigint").alias(k) for k in keys])
              .unpivot([], keys, "_relationship", "_key").groupBy("_relationship", "_key").agg(F.count(F.lit(1)).alias("_rows")))
    known = reduce(DataFrame.unionByName, [dims[dim].select(F.lit(fkey).alias("_relationship"), F.col(dkey).cast("bigint").alias("_key"))
                                           for _, fkey, dim, dkey in RELATIONSHIPS])
    missing = counts.join(known, ["_relationship", "_key"], "left_anti").groupBy("_relationship").agg(F.sum("_rows").alias("failed"))
    names = F.array(*[F.struct(F.lit(rel).alias("relationship"), F.lit(fkey).alias("_relationship")) for rel, fkey, _, _ in RELATIONSHIPS])
    failed = F.coalesce("failed", F.lit(0)).cast("bigint")
    return (fact.sparkSession.range(1).select(F.inline(names)).join(missing, "_relationship", "left")
            .select("relationship", _status(failed).alias("check_status"), failed.alias("failed_records")))


# Declared primary key of each star table.
PRIMARY_KEYS = {
    "dim_customer": "customer_key", "dim_product": "product_key", "dim_store": "store_key",
    "dim_promotion": "promotion_key", "dim_date": "date_key", "dim_channel": "channel_key",
    "dim_payment_method": "payment_method_key", "dim_order_status": "order_status_key",
    "fact_sales": "sales_key",
}


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated surrogate keys per star table."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        nulls = df.agg(_count_if(F.col(key).isNull()).alias("null_keys"),
                       F.lit(None).cast("bigint").alias("repeated_keys"))
        rep = repeated_ids(df, key).select(F.lit(None).cast("bigint").alias("null_keys"),
                                           F.col("failed_records").alias("repeated_keys"))
        parts.append(nulls.unionByName(rep)
                     .agg(F.max("null_keys").alias("null_keys"), F.max("repeated_keys").alias("repeated_keys"))
                     .select(F.lit(table).alias("table_name"), "null_keys", "repeated_keys"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("check_status", F.when((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0),
                                                 F.lit("PASS")).otherwise(F.lit("FAIL")))


# Table each rule of the suite checks.
RULE_TABLES = {
    "fact_duplicated_order_item": "fact_sales", "fact_unknown_customer": "fact_sales",
    "fact_unknown_product": "fact_sales", "negative_quantity": "fact_sales",
    "negative_net_amount": "fact_sales", "discount_greater_than_gross": "fact_sales",
    "current_customer_duplicates": "dim_customer", "current_product_duplicates": "dim_product",
    "fact_sales_not_empty": "fact_sales", "fact_sales_no_null_keys": "fact_sales",
    "net_amount_calculation": "fact_sales", "referential_integrity_gold_model": "fact_sales",
}


# The rule registry: id, name, layer, checked table, description, severity, active flag.
RULES = [
    ("DQ001", "fact_sales_not_empty", "gold", "fact_sales", "The sales fact must not be empty", "critical"),
    ("DQ002", "fact_sales_no_null_keys", "gold", "fact_sales", "No fact row may have a NULL dimension key",
     "critical"),
    ("DQ003", "net_amount_calculation", "gold", "fact_sales", "Net amount equals gross minus discount", "high"),
    ("DQ004", "referential_integrity_gold_model", "gold", "fact_sales", "Every fact key exists in its dimension",
     "critical"),
    ("DQ005", "fact_duplicated_order_item", "gold", "fact_sales", "Each order line appears once in the fact",
     "high"),
    ("DQ006", "fact_unknown_customer", "gold", "fact_sales", "Fact customers resolve to a known member", "medium"),
    ("DQ007", "fact_unknown_product", "gold", "fact_sales", "Fact products resolve to a known member", "medium"),
    ("DQ008", "negative_quantity", "gold", "fact_sales", "Quantities are positive", "high"),
    ("DQ009", "negative_net_amount", "gold", "fact_sales", "Net amounts are not negative", "high"),
    ("DQ010", "discount_greater_than_gross", "gold", "fact_sales", "Discount does not exceed gross", "high"),
    ("DQ011", "current_customer_duplicates", "gold", "dim_customer", "One current version per customer", "high"),
    ("DQ012", "current_product_duplicates", "gold", "dim_product", "One current version per product", "high"),
]


def rule_registry(spark, ctx: RunContext, existing: DataFrame | None = None) -> DataFrame:
    """The rule table: rules are inserted by rule_id only when absent, so edits to severity or
    the active flag made in an existing registry are kept."""
    from martwright.operators.merge import insert_if_absent
    fresh = spark.createDataFrame(
        [(i, n, layer, t, d, sev, True) for i, n, layer, t, d, sev in RULES],
        "rule_id string, rule_name string, layer_name string, target_table string, rule_description string, "
        "severity string, is_active boolean").withColumn("created_at", ctx.now_lit())
    return fresh if existing is None else insert_if_absent(existing, fresh, "rule_id")


def quality_suite(star: dict[str, DataFrame], tolerance: float = 0.01,
                  registry: DataFrame | None = None) -> DataFrame:
    """The rules of the suite: rule_name, check_status, failed_records.

    With a ``registry``, only its active rules are reported.
    """
    out = _all_rules(star, tolerance)
    if registry is not None:
        active = registry.where(F.col("is_active")).select("rule_name").distinct()
        out = out.join(F.broadcast(active), "rule_name", "left_semi")
    return out


def _all_rules(star: dict[str, DataFrame], tolerance: float) -> DataFrame:
    fact = star["fact_sales"]
    ri = referential_integrity(fact, star).agg(F.sum("failed_records").cast("bigint").alias("failed_records"))
    parts = [
        duplicated_order_items(fact),
        evaluate_row_rules(fact, fact_row_rules(tolerance)),
        current_duplicates(star["dim_customer"], "customer_id", "current_customer_duplicates"),
        current_duplicates(star["dim_product"], "product_id", "current_product_duplicates"),
        rule_from_count("referential_integrity_gold_model", ri),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_results(previous: DataFrame | None, suite: DataFrame, ctx: RunContext) -> DataFrame:
    """Previous results minus this run's rows, plus one row per rule for this run.

    Run ids are compared exactly. Further columns of the previous results are kept and are NULL for
    this run.
    """
    table = F.create_map(*[x for k, v in RULE_TABLES.items() for x in (F.lit(k), F.lit(v))])
    fresh = suite.select(F.lit(ctx.run_id).alias("run_id"), "rule_name",
                         F.coalesce(table[F.col("rule_name")], F.lit("fact_sales")).alias("table_name"),
                         "check_status", "failed_records", ctx.now_lit().alias("check_timestamp"))
    if previous is None:
        return fresh
    kept = previous.where(F.col("run_id").isNull() | (F.col("run_id") != ctx.run_id))
    return kept.unionByName(fresh, allowMissingColumns=True)


class QualityGateFailed(RuntimeError):
    """At least one quality rule failed for the run."""


def quality_gate(results: DataFrame, run_id: str) -> DataFrame:
    """The run's results ordered for review (PASS before FAIL, then rule); raise on failures."""
    run = results.where(F.col("run_id") == run_id).select("rule_name", "check_status", "failed_records") \
                 .orderBy(F.col("check_status").desc(), F.col("rule_name").asc())
    failed = run.where(F.col("check_status") == "FAIL").count()
    if failed:
        raise QualityGateFailed(f"{failed} quality rule(s) failed for run {run_id}")
    return run
