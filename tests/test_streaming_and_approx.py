import os
import tempfile
import time
from datetime import timezone

from pyspark.sql import functions as F

from martwright.functions.text import title_case
from martwright.plans.report_jobs import approx_line_amount_quantiles, approx_monthly_customers
from martwright.sources.tables import read_table
from martwright.streaming.order_lines import (start_bronze_ingest, start_daily_channel_sales,
                                              stream_bronze_order_lines, stream_daily_channel_sales)


def test_stream_restart_loses_and_duplicates_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-restart-")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    first = start_bronze_ingest(spark, sf001, sink, ckpt, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 60
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    start_bronze_ingest(spark, sf001, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    items = read_table(spark, sf001, "order_items").withColumn("bronze_source_batch", F.lit("initial"))
    batch = read_table(spark, sf001, "order_item_batch").withColumn("bronze_source_batch", F.lit("incremental"))
    cols = ["order_item_id", "order_id", "product_id", "quantity", "line_amount", "bronze_source_batch"]
    want = items.select(*cols).unionByName(batch.select(*cols))
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0


def test_stream_job_returns_every_row_once(spark, sf001):
    got = stream_bronze_order_lines(spark, sf001)
    n = read_table(spark, sf001, "order_items").count() + read_table(spark, sf001, "order_item_batch").count()
    assert got.count() == n


def test_daily_channel_sales_matches_batch_computation(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-daily-")
    target, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    start_daily_channel_sales(spark, sf001, target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    orders = {o.order_id: o for o in read_table(spark, sf001, "shop_orders").collect()}
    want = {}
    for line in set(read_table(spark, sf001, "order_items").collect()):
        if line.order_id in orders:
            order = orders[line.order_id]
            day = order.order_date and order.order_date.astimezone(timezone.utc).date()
            entry = want.setdefault((day, order.channel and order.channel.strip(" ").lower()), [0, None])
            entry[0] += 1
            if line.quantity is not None and line.unit_price is not None:
                entry[1] = (entry[1] or 0) + line.quantity * line.unit_price
    assert {(r.order_day, r.channel): [r.order_lines, r.gross_sales] for r in got.collect()} == want


def test_approx_distinct_customers_within_allowed_error(spark, sf001):
    got = approx_monthly_customers(spark, sf001)
    orders = read_table(spark, sf001, "shop_orders").where(F.col("order_date").isNotNull())
    exact = orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"),
                           F.lower(F.trim("channel")).alias("channel")) \
                  .agg(F.count_distinct("customer_id").alias("exact"))
    exact = exact.withColumnRenamed("year_month", "ym").withColumnRenamed("channel", "ch")
    cond = (got.year_month == exact.ym) & got.channel.eqNullSafe(exact.ch)
    joined = got.join(exact, cond, "full_outer").collect()
    assert all(r.exact is not None and r.approx_customers is not None for r in joined)
    assert all(abs(r.approx_customers - r.exact) <= 0.06 * r.exact for r in joined)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.category: r for r in approx_line_amount_quantiles(spark, sf001).collect()}
    lines = read_table(spark, sf001, "order_items").where(F.col("line_amount").isNotNull())
    products = read_table(spark, sf001, "products").dropDuplicates(["product_id"]) \
        .select("product_id", title_case("category").alias("category"))
    amounts = {}
    for r in lines.join(products, "product_id").select("category", "line_amount").collect():
        amounts.setdefault(r.category, []).append(float(r.line_amount))
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= got[cat][name] <= hi


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("order_items", "order_item_batch", "shop_orders"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (stream_bronze_order_lines, stream_daily_channel_sales):
        whole, parts = job(spark, sf001), job(spark, str(tmp_path))
        assert whole.count() == parts.count() > 0 and whole.exceptAll(parts).count() == 0
