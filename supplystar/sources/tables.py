"""Reading the warehouse's input tables.

Inputs are Parquet, one dataset per table under a folder. Reads are lazy and
columnar, so the optimizer prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``: ``name.parquet`` when it
    exists, else the folder ``name``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has task
    slots, or with most rows in one split, so row-level work runs in parallel.

    Files are split by size, but a Parquet row group is read whole by one task,
    so splits of a file with one large row group can be empty. Tables dealt
    evenly over at least as many splits are left as they are and pay no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    # reads no columns, only how many rows each split has
    splits = df.groupBy(F.spark_partition_id().alias("split")).count()
    most, rows = splits.agg(F.max("count"), F.sum("count")).first()
    if rows and most * slots > 2 * rows:
        # dealt by row number, as the few tasks that read would have to sort their rows for a round robin
        return df.withColumn("__row", F.monotonically_increasing_id()).repartition(slots, "__row").drop("__row")
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read input table ``name`` from ``folder`` (spread over the cluster's task slots)."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_rows else df


def stream_source(folder: str, name: str) -> tuple[str, str | None]:
    """(folder to watch, file-name pattern) for reading table ``name`` as a stream.

    A table stored as one ``name.parquet`` file is watched as that file name
    inside ``folder``; a table stored as a folder is watched whole.
    """
    path = table_path(folder, name)
    if path.endswith(".parquet") and ("://" in folder or os.path.isfile(path)):
        return folder, os.path.basename(path)
    return path, None
