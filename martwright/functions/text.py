"""Text standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower the rest.

    ``initcap`` is Unicode-aware and only treats spaces as word breaks, so hyphens and
    apostrophes do not start a word ('mary-ann o'neil' becomes 'Mary-ann O'neil').
    """
    return F.initcap(F.trim(_col(c)))


def lower_trim(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case, so ' Online' and 'ONLINE' compare equal."""
    return F.lower(F.trim(_col(c)))
