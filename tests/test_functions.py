from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions.hashing import record_hash
from martwright.functions.money import gross_amount, promotion_discount, promotion_net
from martwright.functions.text import lower_trim, title_case
import hashlib


def test_title_case_is_unicode_aware_and_splits_on_spaces_only(spark):
    # names made up for the test
    df = spark.createDataFrame([("  senbé løtovta ",), ("mary-ann o'neil",), ("ŠAKALU",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Senbé Løtovta", "Mary-ann O'neil", "Šakalu", None]


def test_lower_trim(spark):
    df = spark.createDataFrame([(" Online",), ("STORE",), ("App ",), ("gift card",)], "s string")
    assert [r[0] for r in df.select(lower_trim("s")).collect()] == ["online", "store", "app", "gift card"]


def test_record_hash_skips_nulls_and_prints_scale(spark):
    df = spark.createDataFrame([("a", None, Decimal("900.50"), True, date(2021, 1, 1))],
                               "a string, b string, p decimal(12,2), f boolean, d date")
    got = df.select(record_hash("a", "b", "p", "f", "d")).first()[0]
    assert got == hashlib.sha256("a||900.50||true||2021-01-01".encode()).hexdigest()


def test_record_hash_prints_timestamps_in_utc_without_zero_fraction(spark):
    ts = datetime(2024, 4, 12, 22, 30, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    got = df.select(record_hash("t")).first()[0]
    assert got == hashlib.sha256("2024-04-12 22:30:01".encode()).hexdigest()


def test_discount_and_net_round_half_up_separately(spark):
    df = spark.createDataFrame([(1, Decimal("10.10"), Decimal("25.00")), (1, Decimal("-3.03"), Decimal("50.00")),
                                (None, Decimal("1.00"), Decimal("10.00"))],
                               "q int, price decimal(12,2), pct decimal(5,2)")
    g = gross_amount(F.col("q"), F.col("price"))
    rows = df.select(g.alias("g"), promotion_discount(g, F.col("pct")).alias("d"),
                     promotion_net(g, F.col("pct")).alias("n")).collect()
    assert (rows[0].g, rows[0].d, rows[0].n) == (Decimal("10.10"), Decimal("2.53"), Decimal("7.58"))
    assert (rows[1].d, rows[1].n) == (Decimal("-1.52"), Decimal("-1.52"))
    assert rows[2].g is None and rows[2].d is None and rows[2].n is None
