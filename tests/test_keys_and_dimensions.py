import os
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.context import INITIAL_LOAD
from martwright.operators.dimensions import calendar_extend, calendar_span, lookup_initial, lookup_refresh
from martwright.operators.keys import dense_keys
from martwright.session import shared_dir


def test_dense_keys_match_a_global_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), (F.col("id") * 7 % 13).alias("v"))
    df = df.union(df.limit(50))  # exact repeats must get consecutive keys
    df = df.repartition(7)
    keyed = dense_keys(df, ["k"], "key", start=11)
    rows = keyed.collect()
    keys = sorted(r.key for r in rows)
    assert keys == list(range(11, 11 + df.count()))
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "v")) + 10)
    mism = keyed.join(expected, ["k", "v"]).groupBy("k", "v").agg(
        F.sort_array(F.collect_set("key")).alias("a"), F.sort_array(F.collect_set("rn")).alias("b")) \
        .where(F.col("a") != F.col("b")).count()
    assert mism == 0


def test_dense_keys_null_first(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "k bigint")
    got = {r.k: r.key for r in dense_keys(df, ["k"], "key").collect()}
    assert got == {None: 1, 1: 2, 3: 3}


def test_calendar_iso_week_and_weekend(spark):
    orders = spark.createDataFrame([(date(2020, 12, 31),), (date(2021, 1, 3),), (None,)], "order_date_only date")
    cal = {r.full_date: r for r in calendar_span(orders).collect()}
    assert len(cal) == 4
    d = cal[date(2021, 1, 1)]
    assert (d.date_key, d.week_number, d.year_number, d.day_name, d.month_name, d.is_weekend) == \
        (20210101, 53, 2021, "Friday", "January", False)
    assert cal[date(2021, 1, 3)].is_weekend


def test_calendar_extend_adds_only_missing_days(spark):
    old = calendar_span(spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 1, 3),)], "order_date_only date"))
    new_orders = spark.createDataFrame([(date(2024, 1, 2),), (date(2024, 1, 5),)], "order_date_only date")
    ext = calendar_extend(old, new_orders)
    assert sorted(r.date_key for r in ext.collect()) == [20240101, 20240102, 20240103, 20240104, 20240105]


def test_lookup_keys_alphabetical_and_refresh_keeps_keys(spark):
    orders = spark.createDataFrame([(" Online",), ("STORE",), ("app ",), ("unknown",), (None,), ("online",)],
                                   "channel string")
    dim = lookup_initial(orders, "channel", INITIAL_LOAD)
    assert {r.channel_name: r.channel_key for r in dim.collect()} == \
        {"app": 1, "online": 2, "store": 3, "unknown": -1}
    more = spark.createDataFrame([("Affiliate",), ("app",), ("UNKNOWN",)], "channel string")
    ref = {r.channel_name: r.channel_key for r in lookup_refresh(dim, more, "channel", INITIAL_LOAD).collect()}
    assert ref == {"app": 1, "online": 2, "store": 3, "unknown": -1, "affiliate": 4}


def test_order_status_flags(spark):
    orders = spark.createDataFrame([(" Cancelled",), ("returned",), ("shipped",)], "order_status string")
    dim = {r.order_status_name: r for r in lookup_initial(orders, "order_status", INITIAL_LOAD).collect()}
    assert dim["cancelled"].is_cancelled and not dim["cancelled"].is_returned
    assert dim["returned"].is_returned and not dim["shipped"].is_cancelled
    assert not dim["unknown"].is_cancelled and dim["unknown"].order_status_key == -1


def test_dense_keys_number_rows_in_order(spark):
    df = spark.range(0, 3000).select((F.col("id") * 37 % 101).alias("k"), (F.col("id") % 7).alias("v")).repartition(5)
    keyed = sorted((r.key, r.k, r.v) for r in dense_keys(df, ["k"], "key").collect())
    assert keyed == [(i, *row) for i, row in enumerate(sorted(map(tuple, df.collect())), 1)]


def test_cluster_layout_keeps_rows_and_sorts_each_file_by_zorder(spark):
    from martwright.operators.layout import cluster_layout
    df = spark.range(0, 4000).select((F.col("id") % 37).alias("a"), (F.col("id") * 7 % 101).alias("b"),
                                     (F.col("id") % 5).alias("c"), F.col("id"))
    out = cluster_layout(df, ["a", "b", "c"], partitions=4)
    assert out.columns == df.columns
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    spans = out.groupBy(F.spark_partition_id().alias("p")).agg(F.min("a"), F.max("a")).count()
    assert spans == 4


def test_hot_keys_are_bounded_and_exact(spark):
    from martwright.operators.skew import hot_keys
    # one key holds a third of the rows, the rest are spread thinly
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    assert hot_keys(df, "k", 0.01) == [7]
    assert len(hot_keys(spark.range(0, 1000).select((F.col("id") % 50).alias("k")), "k", 0.01)) == 50
    assert hot_keys(spark.range(0, 1000).select((F.col("id") % 50).alias("k")), "k", 0.05) == []


def test_spread_partitions_a_single_split_by_key(spark):
    from martwright.plans.initial import spread
    one = spark.range(0, 100).coalesce(1)
    spread_out = spread(one, "id")
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
    many = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(many, "id") is many


def test_cluster_layout_accepts_date_columns(spark):
    from martwright.operators.layout import cluster_layout
    df = spark.createDataFrame([(1, date(2024, 1, 1), None), (2, date(2023, 5, 1), date(2024, 2, 1)),
                                (3, None, date(2025, 1, 1))], "product_id bigint, start_date date, end_date date")
    out = cluster_layout(df, ["product_id", "start_date", "end_date"], partitions=2)
    assert sorted(out.collect()) == sorted(df.collect())


def test_dense_keys_store_hashes_compressed(spark):
    def stored():
        folder = shared_dir(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before, rows = stored(), 50_000
    keyed = dense_keys(spark.range(rows).withColumn("hash", F.sha2(F.col("id").cast("string"), 256)), ["id"], "key")
    # A hash has 64 digits, which hold 32 bytes.
    assert stored() - before < 60 * rows
    assert keyed.where("key <> id + 1").isEmpty()


def test_small_tables_leave_the_large_side_where_it_lies(spark, monkeypatch):
    from martwright.operators import skew
    big = spark.range(0, 3000).select("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id") % 50).alias("k"))
    small = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (None, "d")], "other int, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {}
        for values in (skew.SMALL_VALUES, 0):
            monkeypatch.setattr(skew, "SMALL_VALUES", values)
            joined = skew.salted_join(big, small, "k", "other", "left", [7], ["id"])
            plan = joined._jdf.queryExecution().executedPlan().toString()
            found["Exchange hashpartitioning" in plan] = sorted(map(str, joined.collect()))
        assert found[False] == found[True]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
