"""Publishing built tables so readers see the old or the new version, never a
half-written one.

A table version is written to a fresh folder of its own
(``<root>/<layer>/<table>/v=<version>``); an overwrite never touches the
folder readers use. Once every table of a publication is written, one row
per table is appended to the layer's publication log
(``<root>/_published/<layer>``) in a single one-file write. Readers take the
latest logged version of a table. A failed build therefore leaves the log,
and what readers see, unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def new_version() -> str:
    """A sortable, unique version name: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def version_path(root: str, layer: str, table: str, version: str) -> str:
    return _join(root, layer, table, f"v={version}")


def log_path(root: str, layer: str) -> str:
    return _join(root, "_published", layer)


def write_version(df: DataFrame, root: str, layer: str, table: str, version: str) -> str:
    """Write one table version to its own folder; fails if that folder exists."""
    path = version_path(root, layer, table, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, root: str, layer: str, written: dict[str, str], version: str) -> None:
    """Make written table versions visible together: one log append, one file."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(layer, table, version, path, now, None) for table, path in written.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path(root, layer))


def publish_tables(tables: dict[str, DataFrame], root: str, layer: str, version: str | None = None) -> dict[str, str]:
    """Write every table of a layer, then publish them together.

    If any write fails, nothing is published and readers keep the previous
    versions.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    version = version or new_version()
    written = {name: write_version(df, root, layer, name, version) for name, df in tables.items()}
    publish(spark, root, layer, written, version)
    return written


def publication_log(spark: SparkSession, root: str, layer: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path(root, layer))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_path(spark: SparkSession, root: str, layer: str, table: str) -> str | None:
    """Folder of the latest published version of ``table``, or None."""
    latest = (
        publication_log(spark, root, layer)
        .where(F.col("table_name") == table)
        .orderBy(F.col("published_at").desc(), F.col("version").desc())
        .select("path")
        .limit(1)
        .collect()
    )
    return latest[0]["path"] if latest else None


def read_published(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """The latest published version of ``table``."""
    path = current_path(spark, root, layer, table)
    if path is None:
        raise LookupError(f"no published version of {layer}.{table} under {root}")
    return spark.read.parquet(path)
