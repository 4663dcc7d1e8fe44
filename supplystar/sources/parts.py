"""Tables that grow by appends, each of which readers see whole or not at all.

An append writes its rows to a new folder and then adds one row to the
table's log; only folders in the log are read. A stop in between leaves a
folder that nobody reads, and the append can be made again. An append under a
name that the log already holds does nothing, so a stream's batch that is
replayed counts once.

Many small parts slow reading down. :meth:`PartTable.merge` writes parts of
one level together as one part of the next, again in a new folder with one log
row that also names the parts it stands for. No stored row is ever changed in place.
Merged folders stay for readers that have started; :meth:`PartTable.unread`
lists them for a clean-up outside the library.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from supplystar.sources.publish import new_version

LOG_SCHEMA = "part string, folder string, level int, merged array<string>, added_at timestamp_ntz"
MERGED_PARTS = 16


@dataclass(frozen=True)
class PartTable:
    """The table under ``root`` with the columns of ``schema``, each part partitioned by ``partition_by``."""

    spark: SparkSession
    root: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def _log(self) -> list[Row]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        first = {}
        for row in sorted(rows, key=lambda r: (r.added_at, r.folder)):
            first.setdefault(row.part, row)
        return list(first.values())

    def parts(self) -> list[Row]:
        """The log rows of the parts that hold the table's present rows, oldest first."""
        log = self._log()
        merged = {name for row in log for name in row.merged}
        return [row for row in log if row.part not in merged]

    def _add(self, rows: DataFrame, part: str, level: int, merged: list[str]) -> None:
        folder = f"part={new_version()}"
        writer = rows.select(*self.schema.names).write
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.root}/{folder}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(part, folder, level, merged, now)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def append(self, rows: DataFrame, part: str | None = None) -> None:
        """Add rows under a name; without one they are always added."""
        if part is None or all(row.part != part for row in self._log()):
            self._add(rows, part or new_version(), 0, [])

    def _read(self, parts: list[Row]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/{row.folder}" for row in parts]).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def merge(self, rule: Callable[[DataFrame], DataFrame] = lambda rows: rows, parts: int = MERGED_PARTS) -> bool:
        """Merge the oldest ``parts`` parts of one level, if some level has that many.

        ``rule`` may drop rows that the merged parts make needless. Each row is
        written anew once a level, so the work grows with the logarithm of the table.
        """
        levels: dict[int, list[Row]] = {}
        for row in self.parts():
            levels.setdefault(row.level, []).append(row)
        for level, rows in sorted(levels.items()):
            if len(rows) >= parts:
                merged = [row.part for row in rows[:parts]]
                # Two processes that merge the same parts use one name, and the first counts.
                self._add(rule(self._read(rows[:parts])), sha256("\n".join(merged).encode()).hexdigest(), level + 1, merged)
                return True
        return False

    def unread(self) -> list[str]:
        """Folders of parts that have been merged into others."""
        present = {row.folder for row in self.parts()}
        return [f"{self.root}/{row.folder}" for row in self._log() if row.folder not in present]
