"""Appending rows into a declared table schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RequiredValueMissing(ValueError):
    """A row has NULL in a required column; nothing was appended."""


# Declared schema of the conformed order-line table; the first three columns are required.
ORDER_LINE_TARGET = T.StructType([
    T.StructField("order_item_id", T.LongType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(12, 2), True),
    T.StructField("line_amount", T.DecimalType(14, 2), True),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to the declared columns and types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_conformed(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Append ``df`` cast to ``schema`` at ``path``, all rows or none.

    Required (non-nullable) columns are checked first with one aggregate; if any row holds
    NULL there, the job fails before writing. Returns the appended rows.
    """
    rows = conform(df, schema)
    required = [f.name for f in schema.fields if not f.nullable]
    if required:
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        bad = rows.where(missing).limit(1).count()
        if bad:
            raise RequiredValueMissing(f"NULL in a required column among {required}; nothing appended")
    rows.write.mode("append").parquet(path)
    return rows
