"""A folder of Parquet tables, one sub-folder per layer, plus the load run log.

Parquet has no MERGE, UPDATE or DELETE, so every job computes a table's next state as a
DataFrame and writes it whole. Writing between layers also cuts lineage: later layers read
the written files instead of recomputing the whole plan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.context import RunContext
from martwright.session import freeing_shuffles, shared_dir
from martwright.sources.stored import StoredTable

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("process_name", T.StringType(), False),
    T.StructField("layer_name", T.StringType(), True),
    T.StructField("target_table", T.StringType(), True),
    T.StructField("start_time", T.TimestampType(), True),
    T.StructField("end_time", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("rows_inserted", T.LongType(), True),
    T.StructField("rows_updated", T.LongType(), True),
    T.StructField("rows_deleted", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])


def _clock() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    log: list = field(default_factory=list)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse folder under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/martwright/{label}-{uuid.uuid4().hex[:12]}")

    # ---- file system -------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.create(p, True).close()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        return self.exists(self.path(layer, name) + "/_SUCCESS")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count() if self.has(layer, name) else 0

    # ---- writes ------------------------------------------------------------------
    def write(self, df: DataFrame | Callable[[], DataFrame], layer: str, name: str, ctx: RunContext, process: str,
              mode: str = "overwrite", change_marker: str | None = None) -> DataFrame:
        """Write a table's new contents, log the load and return the written rows.

        A full load logs every written row as inserted and what the table held before as
        deleted. With ``change_marker`` (a column holding 'kept', 'updated' or 'inserted',
        dropped before writing) the log counts the updated and inserted rows instead.
        Counting happens while writing, without a second pass over the data. A table that takes jobs of
        its own to prepare is given as a function, so that the log covers them.
        """
        start = _clock()
        try:
            with freeing_shuffles(self.spark):
                return self._write(df() if callable(df) else df, layer, name, ctx, process, mode, change_marker, start)
        except Exception as exc:
            self.record(ctx, process, layer, name, start, "FAILED", None, None, None, str(exc)[:2000] or type(exc).__name__)
            raise

    def _write(self, df: DataFrame, layer: str, name: str, ctx: RunContext, process: str, mode: str,
               change_marker: str | None, start: datetime) -> DataFrame:
        before = self.row_count(layer, name) if mode == "overwrite" else 0
        seen = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if change_marker:
            metrics += [F.count(F.when(F.col(change_marker) == "updated", 1)).alias("updated"),
                        F.count(F.when(F.col(change_marker) == "inserted", 1)).alias("inserted")]
        observed = df.observe(seen, *metrics)
        if change_marker:
            observed = observed.drop(change_marker)
        # Most bytes of a table are hashes in hexadecimal digits, which only an entropy coder makes smaller.
        observed.write.option("compression", "zstd").mode(mode).parquet(self.path(layer, name))
        got = seen.get
        if change_marker:
            self.record(ctx, process, layer, name, start, "SUCCESS", int(got.get("inserted", 0)),
                        int(got.get("updated", 0)), 0, None)
        else:
            self.record(ctx, process, layer, name, start, "SUCCESS", int(got.get("rows", 0)), 0, before, None)
        return self.read(layer, name)

    def write_all(self, tasks: dict, max_parallel: int = 8) -> dict:
        """Run independent table loads concurrently; returns their results under the same keys.

        Each task is a callable that builds and writes one table. Spark runs the jobs of
        different threads side by side, so small tables do not wait for each other. Every
        task runs to its end (a failure is logged by ``write``); the first error is raised.
        """
        if not tasks:
            return {}
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
            futures = {key: pool.submit(task) for key, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {key: f.result() for key, f in futures.items()}

    # ---- audit -------------------------------------------------------------------
    def record(self, ctx, process, layer, name, start, status, inserted, updated, deleted, error) -> None:
        """Log one table load. The row is saved at once, so it outlives a run that fails or is killed."""
        end = _clock()
        row = (ctx.run_id, process, layer, name, start, end, status, inserted, updated, deleted, error, end)
        self.log.append(row)
        fs, p = self._fs_path(f"{self.path('audit', 'etl_run_log')}/{uuid.uuid4().hex}.json")
        out = fs.create(p, False)
        out.write(json.dumps(dict(zip(RUN_LOG_SCHEMA.names, row)), default=datetime.isoformat).encode())
        out.close()

    def run_log(self) -> DataFrame:
        """The load log of this warehouse session: one row per table load, in load order."""
        return self.spark.createDataFrame(self.log, RUN_LOG_SCHEMA)

    def stored_run_log(self) -> DataFrame:
        """The saved log rows of every run in this warehouse."""
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(self.path("audit", "etl_run_log"))

    def audit_table(self, name: str) -> StoredTable:
        """A table that runs read and extend, such as the quality results."""
        return StoredTable(self.spark, self.path("audit", name))
