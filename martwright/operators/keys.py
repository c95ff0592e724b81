"""Dense, ordered surrogate keys for tables of any size.

A global ``row_number()`` window would move every row into one task. Instead rows are sorted
with a range-partitioned global sort, stored with each row's partition and place so that both
are fixed, and numbered as
``start + rows in earlier partitions + position inside the partition``. The per-partition
counts form a table with one row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import shared_dir, store

_PART = "_key_partition"
_POS = "_key_position"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_keys(df: DataFrame, order_by, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... with no gaps, following ``order_by`` ascending.

    NULLs sort first. Rows equal in ``order_by`` are ordered by their remaining columns,
    so equal rows get consecutive keys and the result does not depend on how the input
    is split or ordered. The input is read twice (range sampling, sort).
    """
    named = [c for c in order_by if isinstance(c, str)]
    rest = [c for c in df.columns if c not in named]
    sort_cols = [c.asc_nulls_first() for c in _cols(order_by)] + \
                [F.col(c).asc_nulls_first() for c in rest if _orderable(df, c)]
    ordered = df.orderBy(*sort_cols).withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()})
    positioned = store(ordered, f"{shared_dir(df.sparkSession)}/keys-{uuid.uuid4().hex}")
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"),
                                           F.min(_POS).alias("_first_pos"))
    offsets = counts.select(
        _PART, "_first_pos",
        (F.coalesce(F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) + F.lit(start)).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("_offset") + F.col(_POS) - F.col("_first_pos")).cast("bigint"))
            .drop(_PART, _POS, "_offset", "_first_pos"))


def _orderable(df: DataFrame, column: str) -> bool:
    from pyspark.sql.types import MapType
    return not isinstance(df.schema[column].dataType, MapType)


def next_key(df: DataFrame, key: str) -> int:
    """One above the largest existing key (1 for an empty table or only negative keys)."""
    top = df.agg(F.max(key)).first()[0]
    return max(int(top), 0) + 1 if top is not None else 1
