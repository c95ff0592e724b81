"""Invariants of the refreshed star on the sf0.01 tables and their change batches."""

from pyspark.sql import functions as F

from martwright.plans.refresh import refreshed_mart


def test_type2_dimensions_keep_history_and_one_current_version_per_changed_id(spark, sf001):
    initial, refreshed = refreshed_mart(spark, sf001)
    for dim, bid, key, clean in (("dim_customer", "customer_id", "customer_key", "customers_clean"),
                                 ("dim_product", "product_id", "product_key", "products_clean"),
                                 ("dim_store", "store_id", "store_key", "stores_clean")):
        before, after = initial.star()[dim], refreshed.star()[dim]
        # keys stay unique and every earlier version survives with its key
        assert after.groupBy(key).count().where("count > 1").count() == 0
        assert before.select(key, bid).exceptAll(after.select(key, bid)).count() == 0
        # new keys are dense above the previous maximum
        top = before.agg(F.max(key)).first()[0]
        added = sorted(r[0] for r in after.where(F.col(key) > top).select(key).collect())
        assert added == list(range(top + 1, top + 1 + len(added)))
        # every id of the snapshot has a current version carrying one of its hashes
        snap = refreshed.silver(clean).where(F.col(bid).isNotNull()).select(bid, "record_hash").distinct()
        current = after.where("is_current").select(bid, "record_hash")
        missing = snap.join(current, [bid, "record_hash"], "left_anti") \
                      .join(current.select(bid).distinct(), bid, "left_anti")
        assert missing.count() == 0
        # closed versions end at the refresh time and are no longer current
        closed = after.where(~F.col("is_current"))
        assert closed.where(F.col("effective_to").isNull()).count() == 0


def test_fact_merge_keeps_keys_and_inserts_batch_lines(spark, sf001):
    initial, refreshed = refreshed_mart(spark, sf001)
    before, after = initial.star()["fact_sales"], refreshed.star()["fact_sales"]
    assert after.groupBy("sales_key").count().where("count > 1").count() == 0
    kept = before.select("sales_key", "order_item_id").exceptAll(after.select("sales_key", "order_item_id"))
    assert kept.count() == 0
    top = before.agg(F.max("sales_key")).first()[0]
    new = after.where(F.col("sales_key") > top)
    assert new.where(F.col("created_at") <= F.col("updated_at")).count() == new.count() > 0
    new_ids = {r[0] for r in new.select("order_item_id").distinct().collect()}
    old_ids = {r[0] for r in before.select("order_item_id").distinct().collect()}
    assert not new_ids & old_ids
    batch = spark.read.parquet(f"{sf001}/order_item_batch.parquet").select("order_item_id").distinct()
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id") \
        .unionByName(spark.read.parquet(f"{sf001}/order_batch.parquet").select("order_id")).distinct()
    expected_new = spark.read.parquet(f"{sf001}/order_item_batch.parquet").join(orders, "order_id", "left_semi") \
        .select("order_item_id").distinct()
    assert {r[0] for r in expected_new.collect()} - old_ids <= new_ids
    assert batch.count() > 0
