"""Intermediate tables of one operator run, in the session's shared folder.

A table written here cuts the lineage: later stages read files that survive
lost executors instead of repeating the work. Tables that no later plan reads
can be dropped; the others stay under ``spark.checkpoint.dir`` with the
session's checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from supplystar.operators.ordering import checkpoint_folder, scratch_folder


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each query that is both formed and run inside removes its shuffle files at its end.

    Otherwise they stay until the driver's garbage collection, and an operator
    of many steps holds those of all steps at once.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class Scratch:
    """A new folder for one run; ``keep`` writes a table and reads it back."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_folder(spark, name)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        with shuffles_removed(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and that no plan still to run reads."""
        self._made.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small table, computed now and stored with the session's checkpoints."""
    checkpoint_folder(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()
