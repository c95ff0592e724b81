"""The raw (bronze) layer: full copies of the sources with lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.context import RunContext

LINEAGE_COLUMNS = ("bronze_ingestion_timestamp", "bronze_source_batch", "bronze_run_id")


def with_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """The source rows unchanged (repeats and NULLs kept) plus three lineage columns."""
    return df.withColumns({
        "bronze_ingestion_timestamp": ctx.now_lit(),
        "bronze_source_batch": F.lit(ctx.batch),
        "bronze_run_id": F.lit(ctx.run_id),
    })
