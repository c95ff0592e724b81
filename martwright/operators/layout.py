"""Physical layout: multi-column clustering for data skipping.

Rows are ordered by a Z-order value that interleaves the bits of each clustering column,
scaled to 16 bits between the column's minimum and maximum. Range partitioning on that
value puts rows close in every column into the same files, and sorting inside each
partition keeps Parquet row-group statistics tight. Rows and columns are unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 16


def _numeric(df: DataFrame, c: str) -> Column:
    """A clustering column as a number: days for dates, microseconds for timestamps."""
    kind = df.schema[c].dataType.simpleString()
    if kind == "date":
        return F.unix_date(F.col(c)).cast("double")
    if kind.startswith("timestamp"):
        return F.unix_micros(F.col(c)).cast("double")
    return F.col(c).cast("double")


def _scaled(value: Column, lo: float, hi: float) -> Column:
    span = max(hi - lo, 1.0)
    v = (value - F.lit(lo)) * F.lit((2 ** BITS - 1) / span)
    return F.coalesce(F.least(F.greatest(v, F.lit(0.0)), F.lit(float(2 ** BITS - 1))), F.lit(0.0)).cast("long")


def zorder_value(df: DataFrame, cols: list[str]) -> Column:
    """Interleaved-bit value of ``cols``; the bounds are one aggregate row."""
    values = [_numeric(df, c) for c in cols]
    bounds = df.agg(*[x for v in values for x in (F.min(v), F.max(v))]).first()
    scaled = [_scaled(v, bounds[2 * i] or 0.0, bounds[2 * i + 1] or 0.0) for i, v in enumerate(values)]
    n = len(cols)
    terms = [F.shiftleft(F.col(f"_z{i}").bitwiseAND(F.shiftleft(F.lit(1).cast("long"), b)), b * (n - 1) + i)
             for b in range(BITS) for i in range(n)]
    return scaled, reduce(lambda a, b: a.bitwiseOR(b), terms)


def cluster_layout(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by the Z-order of ``cols``; the rows themselves are unchanged."""
    scaled, z = zorder_value(df, cols)
    staged = df.withColumns({f"_z{i}": s for i, s in enumerate(scaled)}).withColumn("_zorder", z)
    parts = [partitions] if partitions else []
    return (staged.drop(*[f"_z{i}" for i in range(len(cols))])
            .repartitionByRange(*parts, "_zorder").sortWithinPartitions("_zorder").drop("_zorder"))
