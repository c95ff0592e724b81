"""Change-detection hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"


def record_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the values joined by '||'.

    Values print as Spark casts them to text: decimals keep their scale ('900.50'), dates
    as yyyy-MM-dd, timestamps as 'yyyy-MM-dd HH:mm:ss' in the session zone with a fraction
    only when it is non-zero, booleans as 'true'/'false'. NULL values are skipped, so
    (a, NULL, b) and (a, b, NULL) hash alike.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def content_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 that two rows share only if all values are equal, NULL only to NULL.

    The values are hashed as a JSON array of their texts, which keeps NULLs in their places and
    marks where each text ends.
    """
    return F.sha2(F.to_json(F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])), 256)
