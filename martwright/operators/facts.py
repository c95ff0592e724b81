"""The sales fact: surrogate-key resolution, stored amounts and the initial fact load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.context import RunContext
from martwright.functions.money import STORED_AMOUNT
from martwright.functions.text import lower_trim
from martwright.operators.dimensions import LOOKUPS, UNKNOWN_KEY, UNKNOWN_NAME
from martwright.operators.keys import dense_keys, next_key
from martwright.operators.skew import salted_join
from martwright.session import shared_dir

FACT_KEYS = ["order_date_key", "customer_key", "product_key", "store_key", "promotion_key", "channel_key",
             "payment_method_key", "order_status_key"]
FACT_MEASURES = ["quantity", "unit_price", "gross_amount", "discount_pct", "discount_amount", "net_amount",
                 "source_discount_amount", "source_line_amount", "is_cancelled", "is_returned"]
FACT_COLUMNS = ["sales_key", "order_id", "order_item_id", *FACT_KEYS, *FACT_MEASURES,
                "source_record_hash", "created_at", "updated_at"]

# Order of fact rows that share an order_item_id, and what two rows must have in common to be the same sale.
TIE_ORDER = ["customer_key", "product_key", "store_key", "promotion_key", "source_record_hash"]
AGREEMENT = ["source_record_hash", "gross_amount", "discount_pct", "discount_amount", "net_amount"]

# Relationship name, fact key, dimension and the dimension's key column.
RELATIONSHIPS = [
    ("date", "order_date_key", "dim_date", "date_key"),
    ("customer", "customer_key", "dim_customer", "customer_key"),
    ("product", "product_key", "dim_product", "product_key"),
    ("store", "store_key", "dim_store", "store_key"),
    ("promotion", "promotion_key", "dim_promotion", "promotion_key"),
    ("channel", "channel_key", "dim_channel", "channel_key"),
    ("payment_method", "payment_method_key", "dim_payment_method", "payment_method_key"),
    ("order_status", "order_status_key", "dim_order_status", "order_status_key"),
]


def _current(dim: DataFrame, bid: str, key: str) -> DataFrame:
    return dim.where(F.col("is_current")).select(F.col(bid).alias(f"_{bid}"), key)


def resolve_keys(sales: DataFrame, dims: dict[str, DataFrame], incremental: bool = False,
                 hot_customers: list = (), hot_products: list = ()) -> DataFrame:
    """Look up the eight surrogate keys of each sales row; a miss gives -1.

    Customer, product and store resolve to the CURRENT version of the id; a NULL store or
    promotion is looked up as -1. Lookup names match the cleaned value; the incremental form
    also lower-cases the dimension side and reads a NULL name as 'unknown'. The lookup
    dimensions and calendar are bounded by the number of distinct names and days, so they
    are broadcast; the master dimensions join by key and Spark picks the strategy.
    """
    out = sales
    hot = {"customer_id": list(hot_customers), "product_id": list(hot_products), "store_id": []}
    for bid, key, dim in (("customer_id", "customer_key", "dim_customer"),
                          ("product_id", "product_key", "dim_product"),
                          ("store_id", "store_key", "dim_store")):
        cur = _current(dims[dim], bid, key)
        if bid == "store_id":
            cur = F.broadcast(cur)
        out = out.withColumn("_lookup", F.coalesce(F.col(bid), F.lit(UNKNOWN_KEY).cast("bigint")))
        out = (salted_join(out, cur, "_lookup", f"_{bid}", "left", hot[bid], ["order_item_id", "order_id"])
               .drop(f"_{bid}", "_lookup")
               .withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY).cast("bigint"))))
    # Most lines carry no promotion, so the no-promotion member (-1) is always a hot key.
    promo = dims["dim_promotion"].select(F.col("promotion_id").alias("_promotion_id"), "promotion_key")
    out = out.withColumn("_lookup", F.coalesce(F.col("promotion_id"), F.lit(UNKNOWN_KEY).cast("bigint")))
    out = (salted_join(out, promo, "_lookup", "_promotion_id", "left", [UNKNOWN_KEY], ["order_item_id", "order_id"])
           .drop("_promotion_id", "_lookup")
           .withColumn("promotion_key", F.coalesce(F.col("promotion_key"), F.lit(UNKNOWN_KEY).cast("bigint"))))
    for kind, (key, name, column) in LOOKUPS.items():
        dim = dims[f"dim_{kind}"]
        if incremental:
            lookup = dim.select(F.lower(F.col(name)).alias(f"_{name}"), key)
            value = F.coalesce(lower_trim(column), F.lit(UNKNOWN_NAME))
        else:
            lookup = dim.select(F.col(name).alias(f"_{name}"), key)
            value = F.col(column)
        out = (out.join(F.broadcast(lookup), value == F.col(f"_{name}"), "left").drop(f"_{name}")
               .withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY).cast("bigint"))))
    return out.withColumn("order_date_key",
                          F.coalesce(F.col("order_date_key"), F.lit(UNKNOWN_KEY)).cast("int"))


def fact_rows(sales_enriched: DataFrame) -> DataFrame:
    """Rename enriched columns to fact names; amounts narrowed to DECIMAL(14,2)."""
    return sales_enriched.select(
        "order_id", "order_item_id", "order_date_key", "customer_id", "product_id", "store_id",
        F.col("resolved_promotion_id").alias("promotion_id"), "channel", "payment_method", "order_status",
        "quantity", "unit_price",
        F.col("gross_amount").cast(STORED_AMOUNT).alias("gross_amount"),
        "discount_pct",
        F.col("calculated_discount_amount").cast(STORED_AMOUNT).alias("discount_amount"),
        F.col("calculated_net_amount").cast(STORED_AMOUNT).alias("net_amount"),
        F.col("source_discount_amount").cast(STORED_AMOUNT).alias("source_discount_amount"),
        F.col("source_line_amount").cast(STORED_AMOUNT).alias("source_line_amount"),
        "is_cancelled", "is_returned",
        F.col("fact_record_hash").alias("source_record_hash"),
    )


def fact_sales_initial(sales_enriched: DataFrame, dims: dict[str, DataFrame], ctx: RunContext,
                       hot_customers: list = (), hot_products: list = ()) -> DataFrame:
    """One fact row per enriched row, sales_key 1..N dense by order_item_id, then TIE_ORDER."""
    resolved = resolve_keys(fact_rows(sales_enriched), dims, hot_customers=hot_customers, hot_products=hot_products)
    now = ctx.now_lit()
    staged = resolved.select("order_id", "order_item_id", *FACT_KEYS, *FACT_MEASURES, "source_record_hash") \
                     .withColumns({"created_at": now, "updated_at": now})
    return dense_keys(staged, ["order_item_id", *TIE_ORDER], "sales_key").select(*FACT_COLUMNS)


def incremental_defaults(df: DataFrame) -> DataFrame:
    """Refresh-time defaults: NULL gross, percent and amounts become 0, flags false.

    Net falls back to gross - discount, the source line amount to gross. Quantity and
    unit price stay NULL.
    """
    zero = F.lit(0).cast(STORED_AMOUNT)
    gross = F.coalesce(F.col("gross_amount"), zero).cast(STORED_AMOUNT)
    discount = F.coalesce(F.col("discount_amount"), zero).cast(STORED_AMOUNT)
    return df.withColumns({
        "gross_amount": gross,
        "discount_pct": F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")).cast("decimal(5,2)"),
        "discount_amount": discount,
        "net_amount": F.coalesce(F.col("net_amount"), gross - discount).cast(STORED_AMOUNT),
        "source_discount_amount": F.coalesce(F.col("source_discount_amount"), zero).cast(STORED_AMOUNT),
        "source_line_amount": F.coalesce(F.col("source_line_amount"), gross, zero).cast(STORED_AMOUNT),
        "is_cancelled": F.coalesce(F.col("is_cancelled"), F.lit(False)),
        "is_returned": F.coalesce(F.col("is_returned"), F.lit(False)),
    })


def _signature(cols: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def fact_changes(fact: DataFrame, staged: DataFrame, hash_only: bool = False,
                 affected: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What refreshed sales lines change in the fact: (rows to rewrite, rows to add).

    Rows to rewrite name a stored row by its sales_key and carry all its new values; rows to add get
    sales_keys above the previous maximum, dense by order_item_id, then TIE_ORDER.

    ``staged`` holds resolved keys, measures and source_record_hash, with the refresh defaults applied.
    Within each order_item_id, a stored row (in sales_key order) first pairs with a refreshed row (in
    TIE_ORDER) that agrees in AGREEMENT, NULL amounts counting as 0, and stays as it is, whatever its
    dimension keys; ``hash_only`` compares nothing but the record hash. What remains pairs in order and
    is rewritten. No step depends on the place of a row in its table, so a retried task gives the same.

    ``affected`` (a frame of order_item_id) limits the comparison to lines that may have changed.
    """
    shared_dir(fact.sparkSession)
    compare = ["source_record_hash"] if hash_only else AGREEMENT
    if affected is not None:
        ids = affected.select("order_item_id").distinct()
        staged = staged.join(ids, "order_item_id", "left_semi")
        fact_part = fact.join(ids, "order_item_id", "left_semi")
    else:
        fact_part = fact
    values = [*TIE_ORDER, *[c for c in ["order_id", *FACT_KEYS, *FACT_MEASURES] if c not in TIE_ORDER]]
    t = incremental_defaults(fact_part).select("order_item_id", "sales_key", _signature(compare).alias("_sig"))
    s = staged.select("order_item_id", _signature(compare).alias("_sig"), F.struct(*values).alias("_row"))

    same = Window.partitionBy("order_item_id", "_sig")
    first = (t.withColumn("_rank", F.row_number().over(same.orderBy("sales_key")))
             .join(s.withColumn("_rank", F.row_number().over(same.orderBy("_row"))), ["order_item_id", "_sig", "_rank"], "full_outer"))
    line = Window.partitionBy("order_item_id")
    t_left = first.where(F.col("_row").isNull()).select("order_item_id", "sales_key", F.row_number().over(line.orderBy("sales_key")).alias("_rank"))
    s_left = first.where(F.col("sales_key").isNull()).select("order_item_id", "_row", F.row_number().over(line.orderBy("_row")).alias("_rank"))
    # Only changed and new lines remain; they are read several times.
    pairs = s_left.join(t_left, ["order_item_id", "_rank"], "left").checkpoint(eager=True)
    rewrites = pairs.where(F.col("sales_key").isNotNull()).select("sales_key", "order_item_id", "_row.*")
    added = dense_keys(pairs.where(F.col("sales_key").isNull()).select("order_item_id", "_row.*"), ["order_item_id", *TIE_ORDER],
                       "sales_key", start=next_key(fact, "sales_key"))
    return rewrites, added


def apply_changes(fact: DataFrame, rewrites: DataFrame, added: DataFrame, ctx: RunContext, marker: str | None = None) -> DataFrame:
    """The fact after ``fact_changes``: rewritten rows keep created_at and get a new updated_at.

    ``marker`` names an optional column holding 'kept', 'updated' or 'inserted'.
    """
    now = ctx.now_lit()
    values = ["order_id", *FACT_KEYS, *FACT_MEASURES, "source_record_hash"]
    hits = rewrites.select("sales_key", *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in values}
    cols["updated_at"] = F.when(hit, now).otherwise(F.col("updated_at"))
    if marker:
        cols[marker] = F.when(hit, F.lit("updated")).otherwise(F.lit("kept"))
        added = added.withColumn(marker, F.lit("inserted"))
    shown = [*FACT_COLUMNS, *([marker] if marker else [])]
    return (fact.join(hits, "sales_key", "left").withColumns(cols).select(*shown)
            .unionByName(added.withColumns({"created_at": now, "updated_at": now}).select(*shown)))


def merge_fact(fact: DataFrame, staged: DataFrame, ctx: RunContext, hash_only: bool = False,
               marker: str | None = None, affected: DataFrame | None = None) -> DataFrame:
    """The whole fact with refreshed sales lines merged in, see ``fact_changes``.

    Other rows, including lines gone from the source, stay unchanged. A second run with the same input
    changes nothing.
    """
    return apply_changes(fact, *fact_changes(fact, staged, hash_only, affected), ctx, marker)
