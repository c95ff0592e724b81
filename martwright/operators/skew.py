"""Joins that stay balanced when one key holds a large share of the rows.

A key is "hot" if it holds more than 1% of a table's rows, or more than an average shuffle partition
does. At most as many keys can be hot as there are partitions (or 100), whatever the data size. Rows of hot keys on the large side are
spread over ``buckets`` salt values; the matching rows of the other side are repeated once
per salt value, so every (key, salt) pair meets exactly once and the join result is
unchanged. Other keys use salt 0 and join as usual.

If the other side is small, every executor gets it whole instead, and the large side stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.01
#: Rows times columns of the largest table that every executor gets whole: about 100 MB of memory.
SMALL_VALUES = 5_000_000


def hot_keys(df: DataFrame, column: str, fraction: float | None = None) -> list:
    """Non-NULL values of ``column`` holding more than ``fraction`` of the rows (at most 1/fraction)."""
    if fraction is None:
        fraction = min(HOT_FRACTION, 1 / salt_buckets(df))
    total = df.count()
    if total == 0:
        return []
    rows = (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > F.lit(total * fraction)).select(column).collect())
    return [r[0] for r in rows]


def salt_buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def is_small(df: DataFrame) -> bool:
    return df.count() * len(df.columns) <= SMALL_VALUES


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str, hot: list,
                spread_by: list[str], extra: Column | None = None, buckets: int | None = None) -> DataFrame:
    """``big`` joined to ``small`` on big_key = small_key (and ``extra``), balanced for hot keys.

    ``spread_by`` are columns of ``big`` whose hash spreads a hot key's rows over the salt
    values. ``how`` is 'inner' or 'left' (``big`` is the left side). ``small`` should be a stored table, as its rows
    are counted first.
    """
    cond = F.col(big_key) == F.col(small_key)
    if extra is not None:
        cond = cond & extra
    if is_small(small):
        return big.join(F.broadcast(small), cond, how)
    if not hot:
        return big.join(small, cond, how)
    n = buckets or salt_buckets(big)
    hot_lit = [F.lit(k) for k in hot]
    salt = F.when(F.col(big_key).isin(*hot_lit), F.pmod(F.xxhash64(*spread_by), F.lit(n))).otherwise(F.lit(0))
    copies = F.when(F.col(small_key).isin(*hot_lit),
                    F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    b = big.withColumn("_salt", salt.cast("long"))
    s = small.withColumn("_salt_other", F.explode(copies))
    return b.join(s, cond & (F.col("_salt") == F.col("_salt_other")), how).drop("_salt", "_salt_other")
