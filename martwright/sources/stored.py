"""Parquet tables that are kept between runs and changed in one step.

A change writes new folders first and then one small commit file, which lists the folders that make
up the table from then on. Readers follow the newest commit file, so a change that breaks off leaves
the table as it was, and folders that a change doesn't replace are not written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class ChangedMeanwhile(RuntimeError):
    """Another writer changed the table after it was read."""


class StoredTable:
    """A table at ``path``, made of named parts; a table without parts by column has one."""

    WHOLE = "all"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _at(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def commit(self) -> tuple[int, dict[str, str]]:
        """Number of the newest commit (0 before the first) and the folder of each part."""
        fs, folder = self._at(f"{self.path}/commits")
        if not fs.exists(folder):
            return 0, {}
        files = {int(s.getPath().getName()): s for s in fs.listStatus(folder)}
        # A writer that broke off inside its commit file leaves it empty.
        for number in sorted(files, reverse=True):
            if files[number].getLen():
                text = self.spark.read.text(files[number].getPath().toString(), wholetext=True).first()[0]
                return max(files), json.loads(text)
        return max(files, default=0), {}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The current rows, or those of some parts; None if there are none yet."""
        folders = self.commit()[1]
        chosen = [folders[p] for p in (folders if parts is None else parts) if p in folders]
        return self.spark.read.parquet(*sorted(chosen)) if chosen else None

    def replace(self, rows: DataFrame, after: int, parts: Iterable[str] | None = None, by: str | None = None) -> dict[str, str]:
        """Commit ``rows`` as the table's new contents and return the folders of all parts.

        ``after`` is the commit that the rows were derived from. With ``by``, each value of that column
        is one part (NULL is ``""``), and the column itself is not stored; only the listed ``parts`` are
        replaced, or removed where no rows are left. Other parts keep their files.
        """
        folders = self.commit()[1] if parts is not None else {}
        target = f"{self.path}/data/{uuid.uuid4().hex}"
        if by is None:
            rows.write.parquet(target)
            folders = {self.WHOLE: target}
        else:
            rows.write.partitionBy(by).parquet(target)
            folders = {p: f for p, f in folders.items() if p not in set(parts or ())}
            fs, folder = self._at(target)
            for found in fs.listStatus(folder):
                name = found.getPath().getName()
                if found.isDirectory() and name.startswith(f"{by}="):
                    value = name.removeprefix(f"{by}=")
                    folders["" if value == "__HIVE_DEFAULT_PARTITION__" else value] = found.getPath().toString()
        fs, file = self._at(f"{self.path}/commits/{after + 1:010d}")
        try:
            out = fs.create(file, False)
        except Py4JJavaError as error:
            if fs.exists(file):
                raise ChangedMeanwhile(f"{self.path} was changed after commit {after}") from error
            raise
        out.write(json.dumps(folders).encode())
        out.close()
        return folders

    def change(self, make: Callable[[DataFrame | None], DataFrame], attempts: int = 5) -> DataFrame:
        """Replace the whole table by ``make(current rows)``; start again if another writer was faster."""
        for attempt in range(attempts):
            number = self.commit()[0]
            try:
                self.replace(make(self.read()), number)
                return self.read()
            except ChangedMeanwhile:
                if attempt == attempts - 1:
                    raise
