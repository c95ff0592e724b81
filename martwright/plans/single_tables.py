"""Single tables of the mart, built from no more sources than they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.context import INCREMENTAL_REFRESH, INITIAL_LOAD
from martwright.operators.cleanse import CLEAN_TABLE, CLEANERS
from martwright.operators.merge import upsert
from martwright.plans.initial import BRONZE, DIMENSION_SOURCE, GOLD, SILVER, initial_dimension
from martwright.plans.refresh import bronze_stamps, refreshed_dimension
from martwright.session import use_utc
from martwright.sources.bronze import with_lineage
from martwright.sources.tables import BATCH_OF, KEY_CONFLICTS, SOURCE_KEYS, read_table
from martwright.sources.warehouse import Warehouse


class SingleTables:
    """Builds and writes tables of one source folder, each into a warehouse of its own run."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark, self.folder = spark, folder
        self.warehouse = Warehouse.fresh(spark, "single")

    def clean(self, source: str) -> DataFrame:
        """The cleaned rows of one source."""
        name = CLEAN_TABLE[source]
        return self.warehouse.write(CLEANERS[source](read_table(self.spark, self.folder, source), INITIAL_LOAD), SILVER, name,
                                    INITIAL_LOAD, f"clean_{source}")

    def dimension(self, name: str) -> DataFrame:
        """A dimension as the initial load builds it."""
        clean = self.clean(DIMENSION_SOURCE[name])
        return self.warehouse.write(lambda: initial_dimension(name, clean, INITIAL_LOAD), GOLD, name, INITIAL_LOAD, f"load_{name}")

    def upserted(self, source: str) -> DataFrame:
        """The raw table of one source after its change batch."""
        raw = with_lineage(read_table(self.spark, self.folder, source), INITIAL_LOAD)
        return self.warehouse.write(
            lambda: upsert(raw, read_table(self.spark, self.folder, BATCH_OF[source]), SOURCE_KEYS[source],
                           bronze_stamps(INCREMENTAL_REFRESH), marker="_change", conflicts=KEY_CONFLICTS[source]),
            BRONZE, source, INCREMENTAL_REFRESH, "bronze_upsert", change_marker="_change")

    def snapshot(self, source: str) -> DataFrame:
        """The cleaned rows of one source after its change batch."""
        return CLEANERS[source](self.upserted(source), INCREMENTAL_REFRESH)

    def refreshed(self, name: str) -> DataFrame:
        """A dimension after the change batch of its source."""
        first, snapshot = self.dimension(name), self.snapshot(DIMENSION_SOURCE[name])
        return self.warehouse.write(lambda: refreshed_dimension(name, first, snapshot, INCREMENTAL_REFRESH), f"{GOLD}_refreshed", name,
                                    INCREMENTAL_REFRESH, f"refresh_{name}")
