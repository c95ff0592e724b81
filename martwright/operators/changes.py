"""What a change batch alters in rows that its source already holds, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(source: DataFrame, batch: DataFrame, key: str, ignored: tuple[str, ...] = ("source_updated_at",)) -> DataFrame:
    """(row_id, column_name, old_value, new_value) of each column in which rows of one key differ.

    Raw values are compared, and NULL equals only NULL. If a key has several different rows, each row of
    ``source`` is compared with each of ``batch``; equal findings appear once. Keys that are new or
    NULL give nothing. Values are texts, times in the session's zone.
    """
    columns = [c for c in source.columns if c in batch.columns and c != key and c not in ignored]
    old, new = (df.select(key, *[F.col(c).cast("string").alias(f"_{side}_{c}") for c in columns]).distinct()
                for side, df in (("old", source), ("new", batch)))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"), F.col(f"_new_{c}").alias("new_value"))
                      for c in columns])
    return (old.join(new, key).select(F.col(key).alias("row_id"), F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct())
