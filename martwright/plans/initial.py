"""The initial load: raw copy, cleaned layer, promotion resolution, enrichment, star schema.

Each layer is written to the warehouse before the next one reads it, so no plan carries the
lineage of the layers below it and every table exists as files a report can reuse.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD, RunContext
from martwright.operators.cleanse import CLEAN_TABLE, CLEANERS
from martwright.operators.dimensions import (VERSIONED, calendar_span, lookup_initial, promotion_initial,
                                             versioned_initial)
from martwright.operators.facts import fact_sales_initial
from martwright.operators.layout import cluster_layout
from martwright.operators.promotions import order_lines, promotion_candidates, resolve_promotions
from martwright.operators.skew import hot_keys
from martwright.operators.sales import sales_enriched
from martwright.session import shared_dir, use_utc
from martwright.sources.bronze import with_lineage
from martwright.sources.tables import SOURCE_KEYS, SOURCES, read_sources, table_path
from martwright.sources.warehouse import Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
SILVER_TABLES = [CLEAN_TABLE[s] for s in SOURCES] + ["promotion_resolution", "sales_enriched"]
GOLD_TABLES = ["dim_customer", "dim_product", "dim_store", "dim_promotion", "dim_date", "dim_channel",
               "dim_payment_method", "dim_order_status", "fact_sales"]
LAYOUT = {BRONZE: list(SOURCES), SILVER: SILVER_TABLES, GOLD: GOLD_TABLES}
FACT_CLUSTER_COLUMNS = ["order_date_key", "customer_key", "product_key"]
# Clustering of the dimensions that reports and key lookups filter on.
DIMENSION_CLUSTER_COLUMNS = {"dim_customer": ["customer_id"], "dim_product": ["product_id"],
                             "dim_promotion": ["product_id", "start_date", "end_date"]}


@dataclass
class Mart:
    """The written tables of one load, by layer and name."""

    warehouse: Warehouse
    tables: dict

    def get(self, layer: str, name: str) -> DataFrame:
        return self.tables[(layer, name)]

    def star(self) -> dict[str, DataFrame]:
        return {name: self.tables[(GOLD, name)] for name in GOLD_TABLES}

    def silver(self, name: str) -> DataFrame:
        return self.tables[(SILVER, name)]

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Mart":
        return cls(warehouse, {(layer, n): warehouse.read(layer, n) for layer, names in LAYOUT.items()
                               for n in names})

    def row_counts(self) -> DataFrame:
        """layer, table_name, row_count of every table, one aggregate per table."""
        parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
                 for (layer, name), df in self.tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a source by its key when it arrives in fewer splits than the cluster has cores.

    Large extracts arrive as many files and are written as read; a source delivered as one
    big file would otherwise keep every later stage in a single task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def ingest_bronze(wh: Warehouse, sources: dict[str, DataFrame], ctx: RunContext) -> dict:
    """Copy every source in full with lineage columns.

    A table that fails to copy is logged as FAILED with its error before the error is raised.
    """
    tasks = {(BRONZE, name): (lambda n=name, df=df: wh.write(spread(with_lineage(df, ctx), SOURCE_KEYS[n]), BRONZE,
                                                              n, ctx, "bronze_ingest"))
             for name, df in sources.items()}
    return wh.write_all(tasks)


def hot_lists(silver: dict) -> dict:
    """Customers and products that hold a large share of orders and lines (a bounded list each)."""
    return {"hot_customers": hot_keys(silver[(SILVER, "orders_clean")], "customer_id"),
            "hot_products": hot_keys(silver[(SILVER, "order_items_clean")], "product_id")}


def build_silver(wh: Warehouse, raw: dict[str, DataFrame], ctx: RunContext, hot: dict | None = None) -> dict:
    """Clean the six raw tables, resolve promotions, then enrich every order line."""
    out = wh.write_all({(SILVER, CLEAN_TABLE[name]): (lambda n=name: wh.write(
        CLEANERS[n](raw[n], ctx), SILVER, CLEAN_TABLE[n], ctx, f"clean_{n}")) for name in SOURCES})
    orders, lines = out[(SILVER, "orders_clean")], out[(SILVER, "order_items_clean")]
    hot = hot_lists(out) if hot is None else hot
    candidates = promotion_candidates(order_lines(lines, orders), out[(SILVER, "promotions_clean")],
                                      hot["hot_products"])
    resolution = wh.write(resolve_promotions(candidates, ctx), SILVER, "promotion_resolution", ctx,
                          "promotion_resolution")
    out[(SILVER, "promotion_resolution")] = resolution
    enriched = sales_enriched(orders, lines, resolution, out[(SILVER, "customers_clean")],
                              out[(SILVER, "products_clean")], out[(SILVER, "stores_clean")], ctx, **hot)
    out[(SILVER, "sales_enriched")] = wh.write(enriched, SILVER, "sales_enriched", ctx, "sales_enriched")
    return out


def hot_lists_of_sources(raw: dict[str, DataFrame]) -> dict:
    """Hot customers and products, found on the raw orders and lines (same ids as the cleaned ones)."""
    return {"hot_customers": hot_keys(raw["shop_orders"], "customer_id"),
            "hot_products": hot_keys(raw["order_items"], "product_id")}


# The source whose cleaned rows each dimension is built from.
DIMENSION_SOURCE = {"dim_customer": "customers", "dim_product": "products", "dim_store": "stores", "dim_promotion": "promotions",
                    **{name: "shop_orders" for name in ("dim_date", "dim_channel", "dim_payment_method", "dim_order_status")}}


def initial_dimension(name: str, clean: DataFrame, ctx: RunContext) -> DataFrame:
    """A dimension's first contents, from the cleaned rows of its source."""
    kind = name.removeprefix("dim_")
    if kind in VERSIONED:
        return versioned_initial(clean, kind, ctx)
    if kind == "promotion":
        return promotion_initial(clean, ctx)
    return calendar_span(clean) if kind == "date" else lookup_initial(clean, kind, ctx)


def build_gold(wh: Warehouse, silver: dict, ctx: RunContext, cluster: bool = True, hot: dict | None = None) -> dict:
    """Eight dimensions with unknown members, then the fact clustered for data skipping."""
    def layout(name: str, df: DataFrame) -> DataFrame:
        cols = DIMENSION_CLUSTER_COLUMNS.get(name)
        return cluster_layout(df, cols) if cluster and cols else df

    dims = wh.write_all({name: (lambda n=name, c=silver[(SILVER, CLEAN_TABLE[source])]: wh.write(
        lambda: layout(n, initial_dimension(n, c, ctx)), GOLD, n, ctx, f"load_{n}")) for name, source in DIMENSION_SOURCE.items()})

    def fact() -> DataFrame:
        rows = fact_sales_initial(silver[(SILVER, "sales_enriched")], dims, ctx, **(hot_lists(silver) if hot is None else hot))
        return cluster_layout(rows, FACT_CLUSTER_COLUMNS) if cluster else rows

    dims["fact_sales"] = wh.write(fact, GOLD, "fact_sales", ctx, "load_fact_sales")
    return {(GOLD, name): df for name, df in dims.items()}


def initial_load(spark: SparkSession, folder: str, ctx: RunContext = INITIAL_LOAD,
                 warehouse: Warehouse | None = None, cluster: bool = True) -> Mart:
    """Run the whole initial load from the source folder into ``warehouse``.

    Every target is replaced; the same inputs and context give the same tables. Each table is logged
    as soon as it is written or has failed.
    """
    use_utc(spark)
    wh = warehouse or Warehouse.fresh(spark, "initial")
    sources = read_sources(spark, folder)
    tables = ingest_bronze(wh, sources, ctx)
    raw = {name: tables[(BRONZE, name)] for name in SOURCES}
    hot = hot_lists_of_sources(raw)
    tables.update(build_silver(wh, raw, ctx, hot))
    tables.update(build_gold(wh, tables, ctx, cluster, hot))
    return Mart(wh, tables)


# ---- reuse of a completed load -------------------------------------------------------

def code_fingerprint() -> str:
    """Digest of this library's source, so a build made by other code is never reused."""
    import pathlib
    root = pathlib.Path(__file__).resolve().parents[1]
    digest = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


def source_signature(spark: SparkSession, folder: str, names, ctx: RunContext, label: str) -> str:
    """Identity of a load's inputs: file sizes and modification times, the run context and code."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = [label, folder.rstrip("/"), ctx.run_id, ctx.now.isoformat(), ctx.batch, code_fingerprint()]
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = p.getFileSystem(conf)
        listed, files = fs.listFiles(p, True), []
        while listed.hasNext():
            st = listed.next()
            files.append(f"{name}:{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
        parts += sorted(files)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def completed_build(spark: SparkSession, base: str) -> Warehouse | None:
    """A finished build under ``base`` (marked by _COMPLETE), if any."""
    probe = Warehouse(spark, base)
    if not probe.exists(base):
        return None
    fs, p = probe._fs_path(base)
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        root = st.getPath().toString()
        if probe.exists(root + "/_COMPLETE"):
            return Warehouse(spark, root)
    return None


def reusable(spark: SparkSession, label: str, signature: str, build) -> Warehouse:
    """Return a completed build for ``signature`` or run ``build(warehouse)`` and mark it done.

    Concurrent builders each write their own folder, so a reader never sees a partial one.
    """
    base = f"{shared_dir(spark)}/martwright/{label}/{signature}"
    done = completed_build(spark, base)
    if done is not None:
        return done
    wh = Warehouse(spark, f"{base}/build-{uuid.uuid4().hex[:12]}")
    build(wh)
    wh.touch(wh.root + "/_COMPLETE")
    return wh


def initial_mart(spark: SparkSession, folder: str, ctx: RunContext = INITIAL_LOAD) -> Mart:
    """The initial star for the sources in ``folder``, loaded once and then reused."""
    use_utc(spark)
    sig = source_signature(spark, folder, SOURCES, ctx, "initial")
    wh = reusable(spark, "marts", sig, lambda w: initial_load(spark, folder, ctx, w))
    return Mart.open(wh)
