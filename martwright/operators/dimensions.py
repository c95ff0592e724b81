"""Star-schema dimensions: versioned, overwrite and lookup dimensions and the calendar.

Every dimension except the calendar carries one unknown member with key -1, so a fact row
whose business id cannot be resolved still joins to a row.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.context import RunContext, timestamp_lit, utc
from martwright.functions.text import lower_trim
from martwright.operators.keys import dense_keys

UNKNOWN_KEY = -1
UNKNOWN_NAME = "unknown"
EARLIEST = utc(1900, 1, 1)


def _lit(value, dtype: str) -> Column:
    if isinstance(value, datetime):
        return timestamp_lit(value).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_row(df: DataFrame, values: dict) -> DataFrame:
    """A one-row frame with ``df``'s columns and types, taking ``values`` (others NULL)."""
    spark = df.sparkSession
    cols = [_lit(values.get(f.name), f.dataType.simpleString()).alias(f.name) for f in df.schema.fields]
    return spark.range(1).select(*cols)


# Attribute values of the unknown member of each dimension, in column order.
UNKNOWN_CUSTOMER = {"customer_code": "UNKNOWN", "customer_name": "Unknown Customer",
                    "email": "unknown@email.com", "country": "Unknown", "signup_date": date(1900, 1, 1),
                    "customer_status": "unknown"}
UNKNOWN_PRODUCT = {"product_code": "UNKNOWN", "product_name": "Unknown Product", "category": "Unknown",
                   "subcategory": "Unknown", "brand": "Unknown", "price": Decimal("0.00"), "is_active": False}
UNKNOWN_STORE = {"store_code": "UNKNOWN", "store_name": "Unknown Store", "region": "Unknown",
                 "country": "Unknown", "open_date": date(1900, 1, 1)}
NO_PROMOTION = {"promotion_code": "NO_PROMOTION", "product_id": -1, "channel": "all",
                "discount_pct": Decimal("0.00"), "start_date": date(1900, 1, 1), "end_date": date(9999, 12, 31)}

VERSIONED = {
    "customer": ("customer_key", "customer_id",
                 ["customer_code", "customer_name", "email", "country", "signup_date", "customer_status"],
                 UNKNOWN_CUSTOMER),
    "product": ("product_key", "product_id",
                ["product_code", "product_name", "category", "subcategory", "brand", "price", "is_active"],
                UNKNOWN_PRODUCT),
    "store": ("store_key", "store_id", ["store_code", "store_name", "region", "country", "open_date"],
              UNKNOWN_STORE),
}
PROMOTION_ATTRIBUTES = ["promotion_code", "product_id", "channel", "discount_pct", "start_date", "end_date"]


def versioned_columns(kind: str) -> list[str]:
    key, bid, attrs, _ = VERSIONED[kind]
    return [key, bid, *attrs, "effective_from", "effective_to", "is_current", "record_hash",
            "created_at", "updated_at"]


def versioned_initial(clean: DataFrame, kind: str, ctx: RunContext) -> DataFrame:
    """Version 1 of every cleaned row with a business id, plus the unknown member.

    Keys are 1..N dense by business id, then record hash; repeated ids keep every row (the
    quality rules report them). Validity starts at the load time.
    """
    key, bid, attrs, unknown = VERSIONED[kind]
    now = ctx.now_lit()
    rows = (clean.where(F.col(bid).isNotNull())
            .select(bid, *attrs, "record_hash")
            .withColumns({"effective_from": now, "effective_to": F.lit(None).cast("timestamp"),
                          "is_current": F.lit(True), "created_at": now, "updated_at": now}))
    keyed = dense_keys(rows, [bid, "record_hash"], key).select(*versioned_columns(kind))
    member = literal_row(keyed, {key: UNKNOWN_KEY, bid: UNKNOWN_KEY, **unknown, "effective_from": EARLIEST,
                                 "is_current": True, "created_at": ctx.now, "updated_at": ctx.now})
    return keyed.unionByName(member)


PROMOTION_COLUMNS = ["promotion_key", "promotion_id", *PROMOTION_ATTRIBUTES, "created_at", "updated_at"]


def keyed_promotions(clean: DataFrame) -> DataFrame:
    """Promotions with an id, their record hash and keys 1..N dense by promotion id, then record hash."""
    rows = clean.where(F.col("promotion_id").isNotNull()).select("promotion_id", *PROMOTION_ATTRIBUTES, "record_hash")
    return dense_keys(rows, ["promotion_id", "record_hash"], "promotion_key")


def promotion_initial(clean: DataFrame, ctx: RunContext) -> DataFrame:
    """Promotions without history, plus NO_PROMOTION (-1)."""
    now = ctx.now_lit()
    keyed = keyed_promotions(clean).withColumns({"created_at": now, "updated_at": now}).select(*PROMOTION_COLUMNS)
    member = literal_row(keyed, {"promotion_key": UNKNOWN_KEY, "promotion_id": UNKNOWN_KEY, **NO_PROMOTION,
                                 "created_at": ctx.now, "updated_at": ctx.now})
    return keyed.unionByName(member)


# ---- lookup dimensions ----------------------------------------------------------------

LOOKUPS = {
    "channel": ("channel_key", "channel_name", "channel"),
    "payment_method": ("payment_method_key", "payment_method_name", "payment_method"),
    "order_status": ("order_status_key", "order_status_name", "order_status"),
}


def lookup_values(orders: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct cleaned values of an order column, without NULL and the literal 'unknown'."""
    v = lower_trim(column)
    return orders.select(v.alias(name)).where(F.col(name).isNotNull() & (F.col(name) != UNKNOWN_NAME)).distinct()


def _lookup_extras(kind: str, name: str) -> dict:
    if kind != "order_status":
        return {}
    return {"is_cancelled": F.col(name) == "cancelled", "is_returned": F.col(name) == "returned"}


def lookup_columns(kind: str) -> list[str]:
    key, name, _ = LOOKUPS[kind]
    extra = ["is_cancelled", "is_returned"] if kind == "order_status" else []
    return [key, name, *extra, "created_at"]


def lookup_initial(orders: DataFrame, kind: str, ctx: RunContext) -> DataFrame:
    """Keys 1..N in ascending (UTF-8 byte) name order, plus the unknown member (-1)."""
    key, name, column = LOOKUPS[kind]
    values = lookup_values(orders, column, name)
    keyed = dense_keys(values, [name], key).withColumns({**_lookup_extras(kind, name), "created_at": ctx.now_lit()})
    keyed = keyed.select(*lookup_columns(kind))
    member = literal_row(keyed, {key: UNKNOWN_KEY, name: UNKNOWN_NAME, "is_cancelled": False,
                                 "is_returned": False, "created_at": ctx.now})
    return keyed.unionByName(member)


def lookup_refresh(dim: DataFrame, orders: DataFrame, kind: str, ctx: RunContext) -> DataFrame:
    """Existing members keep their keys; unseen values are appended above the largest key.

    Exactly one unknown member remains, whatever the orders contain.
    """
    from martwright.operators.keys import next_key
    key, name, column = LOOKUPS[kind]
    fresh = lookup_values(orders, column, name).join(dim.select(name), name, "left_anti")
    added = dense_keys(fresh, [name], key, start=next_key(dim, key))
    added = added.withColumns({**_lookup_extras(kind, name), "created_at": ctx.now_lit()})
    return dim.unionByName(added.select(*dim.columns))


# ---- calendar ------------------------------------------------------------------------

CALENDAR_COLUMNS = ["date_key", "full_date", "day_number", "day_name", "week_number", "month_number",
                    "month_name", "quarter_number", "year_number", "is_weekend"]


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes of a column ``full_date``: ISO week, English names, weekend flag."""
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def calendar_span(orders: DataFrame, day_column: str = "order_date_only") -> DataFrame:
    """One row per day from the first to the last non-NULL order day; empty without orders.

    The bounds are one aggregate row; the exploded range is as long as the date span.
    """
    bounds = orders.agg(F.min(day_column).alias("lo"), F.max(day_column).alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")))
    return calendar_rows(days)


def calendar_extend(dim: DataFrame, orders: DataFrame, day_column: str = "order_date_only") -> DataFrame:
    """Existing days unchanged, plus the missing days of the orders' span; no day twice."""
    added = calendar_span(orders, day_column).join(dim.select("date_key"), "date_key", "left_anti")
    return dim.unionByName(added.select(*dim.columns))
