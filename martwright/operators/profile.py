"""What the columns of source tables hold, found in one pass over each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values, range and most frequent value of every column of every table.

    Of equally frequent values the smallest is given. Values are texts, times in the session's zone;
    numbers are ordered by value, texts by their bytes. Columns without a value, and those of
    empty tables, have a row too. Equal values are counted together before they are shuffled.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        # Dates, times and booleans have the order of their texts.
        number = {f.name: F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(0) for f in df.schema}
        return df.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
            F.when(F.col(c).isNotNull(), F.struct(number[c].cast("decimal(38,6)").alias("number"), F.col(c).cast("string").alias("text"))).alias("value"))
            for c in df.columns])))

    counts = reduce(DataFrame.unionByName, [values(*x) for x in tables.items()]).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min("value").alias("least"), F.max("value").alias("most"), F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    columns = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, df in tables.items() for c in df.columns])
    count = (lambda column: F.coalesce(column, F.lit(0)).cast("bigint"))
    return spark.range(1).select(F.inline(columns)).join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[count(F.col(c)).alias(c) for c in ("row_count", "null_count", "distinct_count")],
        F.col("least.text").alias("min_value"), F.col("most.text").alias("max_value"), F.col("top.value.text").alias("top_value"),
        count(-F.col("top.n")).alias("top_count"))
