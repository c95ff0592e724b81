"""The incremental refresh: raw upserts, rebuilt cleaned layer, dimension history, fact merge.

One pass in dependency order: the raw tables take their change batches, the cleaned layer
is rebuilt from them, every dimension is refreshed (type-2 history for customers, products
and stores; in-place updates for promotions; appended lookup members; extended calendar),
and the fact is merged. Each step writes its table to the refresh warehouse; a rerun of an
interrupted refresh with ``resume=True`` reads the tables already written and computes
only the rest, so the star ends as if the run had completed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import INCREMENTAL_REFRESH, INITIAL_LOAD, RunContext
from martwright.operators.cleanse import CLEAN_TABLE, CLEANERS
from martwright.operators.dimensions import (PROMOTION_ATTRIBUTES, VERSIONED, calendar_extend,
                                             lookup_refresh)
from martwright.operators.facts import (FACT_KEYS, FACT_MEASURES, fact_rows, incremental_defaults,
                                        merge_fact, resolve_keys)
from martwright.operators.merge import scd1, scd2, upsert
from martwright.operators.promotions import order_lines, promotion_candidates, resolve_promotions
from martwright.operators.sales import sales_enriched
from martwright.plans.initial import (BRONZE, DIMENSION_SOURCE, GOLD, SILVER, Mart, code_fingerprint, hot_lists, initial_mart,
                                      reusable, source_signature)
from martwright.session import use_utc
from martwright.sources.tables import BATCH_OF, KEY_CONFLICTS, SOURCE_KEYS, SOURCES, read_batches, read_table
from martwright.sources.warehouse import Warehouse

STEPS = ("bronze", "silver", "dimensions", "fact")


class RefreshInterrupted(RuntimeError):
    """The refresh stopped after the requested step."""


def bronze_stamps(ctx: RunContext) -> dict:
    """Lineage set on every updated or inserted raw row; the load time replaces the source's stamp."""
    now = ctx.now_lit()
    return {"source_updated_at": now, "bronze_ingestion_timestamp": now,
            "bronze_source_batch": F.lit(ctx.batch), "bronze_run_id": F.lit(ctx.run_id)}


class _Steps:
    def __init__(self, wh: Warehouse, ctx: RunContext, resume: bool):
        self.wh, self.ctx, self.resume = wh, ctx, resume

    def table(self, layer: str, name: str, process: str, make, marker: str | None = None) -> DataFrame:
        if self.resume and self.wh.has(layer, name):
            return self.wh.read(layer, name)
        return self.wh.write(make, layer, name, self.ctx, process, change_marker=marker)


def refreshed_dimension(name: str, dim: DataFrame, clean: DataFrame, ctx: RunContext) -> DataFrame:
    """A dimension's next contents, from the cleaned rows of its refreshed source."""
    kind = name.removeprefix("dim_")
    if kind in VERSIONED:
        key, bid, attributes, _ = VERSIONED[kind]
        return scd2(dim, clean, key, bid, attributes, ctx)
    if kind == "promotion":
        return scd1(dim, clean, "promotion_key", "promotion_id", PROMOTION_ATTRIBUTES, ctx)
    return calendar_extend(dim, clean) if kind == "date" else lookup_refresh(dim, clean, kind, ctx)


def staged_fact_rows(enriched: DataFrame, dims: dict[str, DataFrame], hot: dict | None = None) -> DataFrame:
    """Refreshed sales lines with keys resolved the incremental way and refresh defaults applied."""
    resolved = resolve_keys(fact_rows(enriched), dims, incremental=True, **(hot or {}))
    return incremental_defaults(resolved).select("order_id", "order_item_id", *FACT_KEYS, *FACT_MEASURES,
                                                 "source_record_hash")


def affected_lines(initial: Mart, batches: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """order_item_id of refreshed lines whose fact row can change: lines of batch orders, batch
    lines, and lines of products that a batch promotion moves to or from.

    Customer, product and store edits change no measure or hash of a line, so they are not
    included.
    """
    orders = batches["shop_orders"].select("order_id").distinct()
    items = batches["order_items"].select("order_item_id").distinct()
    promo = batches["promotions"]
    touched = promo.select("product_id").unionByName(
        initial.get(BRONZE, "promotions").join(promo.select("promotion_id").where(F.col("promotion_id").isNotNull()),
                                               "promotion_id", "left_semi").select("product_id")).distinct()
    by_order = lines.join(orders, "order_id", "left_semi").select("order_item_id")
    by_item = lines.join(items, "order_item_id", "left_semi").select("order_item_id")
    by_product = lines.join(touched, "product_id", "left_semi").select("order_item_id")
    return by_order.unionByName(by_item).unionByName(by_product).distinct()


def refresh(spark: SparkSession, initial: Mart, batches: dict[str, DataFrame],
            ctx: RunContext = INCREMENTAL_REFRESH, warehouse: Warehouse | None = None,
            stop_after: str | None = None, resume: bool = True, hash_only: bool = False,
            changed_only: bool = True) -> Mart:
    """Apply the change batches to the initial mart and return the refreshed mart.

    ``changed_only`` compares only the lines a batch can affect in the fact merge; False
    compares the whole refreshed snapshot with the whole fact.
    """
    use_utc(spark)
    wh = warehouse or Warehouse.fresh(spark, "refresh")
    run = _Steps(wh, ctx, resume)
    tables = {}

    tables.update(wh.write_all({(BRONZE, name): (lambda n=name: run.table(
        BRONZE, n, "bronze_upsert",
        lambda: upsert(initial.get(BRONZE, n), batches[n], SOURCE_KEYS[n], bronze_stamps(ctx), marker="_change",
                       conflicts=KEY_CONFLICTS[n]),
        marker="_change")) for name in SOURCES}))
    _checkpoint(stop_after, "bronze")

    tables.update(wh.write_all({(SILVER, CLEAN_TABLE[name]): (lambda n=name: run.table(
        SILVER, CLEAN_TABLE[n], f"clean_{n}", lambda: CLEANERS[n](tables[(BRONZE, n)], ctx))) for name in SOURCES}))
    orders, lines = tables[(SILVER, "orders_clean")], tables[(SILVER, "order_items_clean")]
    hot = hot_lists(tables)
    resolution = run.table(SILVER, "promotion_resolution", "promotion_resolution", lambda: resolve_promotions(
        promotion_candidates(order_lines(lines, orders), tables[(SILVER, "promotions_clean")], hot["hot_products"]),
        ctx))
    tables[(SILVER, "promotion_resolution")] = resolution
    tables[(SILVER, "sales_enriched")] = run.table(SILVER, "sales_enriched", "sales_enriched", lambda: sales_enriched(
        orders, lines, resolution, tables[(SILVER, "customers_clean")], tables[(SILVER, "products_clean")],
        tables[(SILVER, "stores_clean")], ctx, **hot))
    _checkpoint(stop_after, "silver")

    star = initial.star()
    process = {"dim_customer": "scd2_customer", "dim_product": "scd2_product", "dim_store": "scd2_store",
               "dim_promotion": "scd1_promotion", "dim_date": "extend_calendar"}
    loads = {name: (lambda n=name, s=source: run.table(
        GOLD, n, process.get(n, f"refresh_{n}"), lambda: refreshed_dimension(n, star[n], tables[(SILVER, CLEAN_TABLE[s])], ctx)))
        for name, source in DIMENSION_SOURCE.items()}
    dims = wh.write_all(loads)
    tables.update({(GOLD, n): df for n, df in dims.items()})
    _checkpoint(stop_after, "dimensions")

    affected = affected_lines(initial, batches, lines) if changed_only else None
    tables[(GOLD, "fact_sales")] = run.table(GOLD, "fact_sales", "merge_fact", lambda: merge_fact(
        star["fact_sales"], staged_fact_rows(tables[(SILVER, "sales_enriched")], dims, hot), ctx, hash_only=hash_only,
        marker="_change", affected=affected), marker="_change")
    return Mart(wh, tables)


def _checkpoint(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise RefreshInterrupted(f"refresh stopped after the {step} step")


def refreshed_mart(spark: SparkSession, folder: str, initial_ctx: RunContext = INITIAL_LOAD,
                   ctx: RunContext = INCREMENTAL_REFRESH, changed=tuple(SOURCES)) -> tuple[Mart, Mart]:
    """The initial and the refreshed mart for the tables in ``folder``, built once and reused.

    Only the batches of the sources in ``changed`` are read and applied.
    """
    initial = initial_mart(spark, folder, initial_ctx)
    names = list(SOURCES) + [BATCH_OF[n] for n in changed]
    sig = source_signature(spark, folder, names, ctx, "refresh:" + initial.warehouse.root + code_fingerprint())

    def build(wh: Warehouse) -> Mart:
        nothing = {n: read_table(spark, folder, n).limit(0) for n in SOURCES if n not in changed}
        return refresh(spark, initial, nothing | read_batches(spark, folder, changed), ctx, warehouse=wh)
    return initial, Mart.open(reusable(spark, "refreshes", sig, build))
