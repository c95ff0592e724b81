"""The six operational source tables, their change batches and their merge keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source tables of the mart, in load order, with the business key each is merged on.
SOURCE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "stores": "store_id",
    "promotions": "promotion_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}
SOURCES = tuple(SOURCE_KEYS)

# What an upsert does with two different batch rows for one key: sources whose keys are
# promised unique reject such a batch; promotion ids are not, so their rows replace the key.
KEY_CONFLICTS = {name: "fail" for name in SOURCE_KEYS}
KEY_CONFLICTS["promotions"] = "replace"

# Change batch delivered for each source; same columns as the source.
BATCH_OF = {
    "customers": "customer_batch",
    "products": "product_batch",
    "stores": "store_batch",
    "promotions": "promotion_batch",
    "shop_orders": "order_batch",
    "order_items": "order_item_batch",
}


class SourceUnavailable(RuntimeError):
    """Raised when one or more source tables cannot be read."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str, names=SOURCES) -> dict[str, DataFrame]:
    """Open every named table; raise one error naming all that cannot be read."""
    frames, failures = {}, []
    for name in names:
        try:
            df = read_table(spark, folder, name)
            df.schema  # resolves the file listing and footer now
            frames[name] = df
        except Exception as exc:  # any reader failure makes the table unavailable
            failures.append(f"{name} ({type(exc).__name__})")
    if failures:
        raise SourceUnavailable("unreadable source tables: " + ", ".join(failures))
    return frames


def read_batches(spark: SparkSession, folder: str, names=SOURCES) -> dict[str, DataFrame]:
    """The change batch of each named source, keyed by the source name."""
    batches = read_sources(spark, folder, [BATCH_OF[n] for n in names])
    return {n: batches[BATCH_OF[n]] for n in names}


def source_row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, repeats included, empty tables as 0.

    Each count is a single aggregate per table, so the result has one row per source.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
