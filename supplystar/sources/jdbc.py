"""Relational database tables as sources and sinks, through Spark's JDBC connector.

Connection details are arguments; the driver jar of the database must be on
Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Replace database table ``table`` with ``df``, inserting in batches.

    ``writers`` bounds the number of concurrent connections (one per
    partition written).
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on numeric ``column``.

    The bounds only shape the slices; rows outside them land in the first or
    last slice, so nothing is dropped.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=slices, properties=props)
