"""Order lines as a stream.

Both jobs read the order-line files of a landing folder with the file stream source and
keep their progress in a checkpoint folder, so a stopped job resumes where it left off.
The raw-layer sink is Spark's file sink, whose commit log makes every row land exactly
once; the daily report keeps its aggregate in the state store and rewrites its small
result table on every micro-batch, which is idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.context import INITIAL_LOAD, RunContext
from martwright.functions.hashing import content_hash
from martwright.functions.money import gross_amount
from martwright.functions.text import lower_trim
from martwright.session import use_utc
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

LINE_FILES = "order_item*.parquet"
# A pattern that fits one table only: a stream can't start from the path of a single file.
SNAPSHOT_FILES = "order_item[s].parquet"
BATCH_FILE_MARK = "order_item_batch"
#: Files that a micro-batch admits.
FILES_PER_BATCH = 1000


def line_stream(spark: SparkSession, folder: str, files: str = LINE_FILES,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Append-only stream of order-line rows from the tables of ``folder`` matching ``files``.

    A table is a single file or a folder of part files.
    """
    schema = read_table(spark, folder, "order_items").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{folder}/{files}").withColumn("_source_file", F.col("_metadata.file_path")))


def bronze_line_stream(lines: DataFrame, ctx: RunContext) -> DataFrame:
    """Source columns unchanged plus lineage; batch-file rows are labelled 'incremental'."""
    batch = F.when(F.col("_source_file").rlike(f"/{BATCH_FILE_MARK}[^/]*(/[^/]*)?$"), F.lit("incremental")) \
             .otherwise(F.lit(ctx.batch))
    return lines.withColumns({"bronze_ingestion_timestamp": F.current_timestamp(),
                              "bronze_source_batch": batch,
                              "bronze_run_id": F.lit(ctx.run_id)}).drop("_source_file")


def start_bronze_ingest(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                        ctx: RunContext = INITIAL_LOAD, available_now: bool = True,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start streaming order lines into the raw table at ``sink``."""
    writer = (bronze_line_stream(line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger), ctx)
              .writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_bronze_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order lines, then the line batch, into the raw layer; returns the raw rows."""
    wh = Warehouse.fresh(spark, "stream-bronze")
    sink, checkpoint = wh.path("bronze", "order_items"), wh.path("_checkpoints", "bronze_order_items")
    start_bronze_ingest(spark, folder, sink, checkpoint).awaitTermination()
    # A second start finds every file committed in the checkpoint and writes nothing.
    start_bronze_ingest(spark, folder, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select("order_item_id", "order_id", "product_id", "quantity", "line_amount",
                                           "bronze_source_batch")


def daily_channel_sales_stream(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Running order lines and gross sales per UTC order day and cleaned channel.

    Each distinct line row counts once; the state store keeps a digest of every row seen. Lines join the orders table, which holds one row per order id, and lines
    without an order are excluded.
    """
    source_cols = [c for c in lines.columns if not c.startswith("_")]
    distinct_lines = (lines.select("order_id", "quantity", "unit_price", content_hash(*source_cols).alias("_content"))
                      .dropDuplicates(["_content"]))
    o = (orders.dropDuplicates(["order_id"])
         .select("order_id", F.to_date("order_date").alias("order_day"), lower_trim("channel").alias("channel")))
    joined = distinct_lines.join(o, "order_id")
    return (joined.groupBy("order_day", "channel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_lines"),
                 F.sum(gross_amount(F.col("quantity"), F.col("unit_price"))).cast("decimal(28,2)").alias("gross_sales")))


def start_daily_channel_sales(spark: SparkSession, folder: str, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start the running report; every micro-batch rewrites the small result table."""
    use_utc(spark)
    report = daily_channel_sales_stream(line_stream(spark, folder, files=SNAPSHOT_FILES),
                                        read_table(spark, folder, "shop_orders"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (report.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_daily_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily gross sales and line counts per channel; returns the final report."""
    wh = Warehouse.fresh(spark, "stream-daily")
    target, checkpoint = wh.path("reports", "daily_channel_sales"), wh.path("_checkpoints", "daily_channel_sales")
    start_daily_channel_sales(spark, folder, target, checkpoint).awaitTermination()
    return spark.read.parquet(target)
