"""Layer builds, publication and the gated refresh as jobs.

``layers`` builds and publishes tables of the staging, core and mart layers
once per session and input folder (again when the export file changes), so the
checks and reports of a session read materialised tables. A table is built
when a job first asks for it or for one derived from it, so a single report
does not wait for the whole warehouse.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar.jobs.common import AS_OF, rules
from supplystar.jobs.warehouse import RAW_EXPORT, raw_export, typed_staging
from supplystar.operators.ordering import scratch_folder
from supplystar.plans import core, mart, pipeline
from supplystar.sources import publish
from supplystar.sources.tables import table_path

_BUILT: dict[tuple, tuple[str, dict[str, str]]] = {}


def _source_stamp(spark: SparkSession, folder: str) -> tuple:
    """The export's files with their sizes and times, as Spark's file system tells them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, RAW_EXPORT))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


CORE_NAMES = [f"core_{n}" for n in core.CORE_TABLES]
ALL_TABLES = [pipeline.STAGING_TABLE, *CORE_NAMES, *mart.MART_TABLES]


def layers(spark: SparkSession, folder: str, names: Collection[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """The named tables of typed staging, core (``core_`` and the table's name)
    and mart, each built and published once per session and export version,
    read back from their published versions."""
    key = (spark.sparkContext.applicationId, *_source_stamp(spark, folder))
    if key not in _BUILT:
        _BUILT[key] = (scratch_folder(spark, "warehouse"), {})
    root, paths = _BUILT[key]
    version = publish.new_version()
    stg = typed_staging(spark, folder)
    if pipeline.STAGING_TABLE in names and pipeline.STAGING_TABLE not in paths:
        paths.update(publish.publish_tables({pipeline.STAGING_TABLE: stg}, root, pipeline.STAGING_LAYER, version))
    if pipeline.STAGING_TABLE in paths:
        stg = spark.read.parquet(paths[pipeline.STAGING_TABLE])

    marts = [n for n in mart.MART_TABLES if n in names and n not in paths]
    needed = {n for n in core.CORE_TABLES if f"core_{n}" in names}.union(*[mart.MART_SOURCES[n][1] for n in marts])
    if "orders" in needed:
        needed.add("location")
    cores = [n for n in core.CORE_TABLES if n in needed and f"core_{n}" not in paths]
    if cores:
        written = pipeline.write_core(stg, root, version, cores, paths.get("core_location"))
        publish.publish(spark, root, pipeline.CORE_LAYER, written, version)
        paths.update({f"core_{n}": path for n, path in written.items()})
    if marts:
        built = {n: spark.read.parquet(paths[f"core_{n}"]) for n in core.CORE_TABLES if f"core_{n}" in paths}
        written = pipeline.write_mart(built, root, version, marts)
        publish.publish(spark, root, pipeline.MART_LAYER, written, version)
        paths.update(written)
    return {name: spark.read.parquet(paths[name]) for name in names}


def core_of(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: tables[f"core_{n}"] for n in core.CORE_TABLES}


def mart_of(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: tables[n] for n in mart.MART_TABLES}


def _summary(spark: SparkSession, written: dict[str, str], layer: str) -> DataFrame:
    rows = [(layer, name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, path string, rows_written bigint")


def build_core_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ten core tables from typed staging and publish them together."""
    root = scratch_folder(spark, "core-build")
    staged = publish.publish_tables({pipeline.STAGING_TABLE: typed_staging(spark, folder)}, root, pipeline.STAGING_LAYER)
    written = pipeline.build_core_layer(spark.read.parquet(staged[pipeline.STAGING_TABLE]), root)
    return _summary(spark, written, pipeline.CORE_LAYER)


def build_mart_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine mart tables from the published core layer and publish them."""
    root = scratch_folder(spark, "mart-build")
    written = pipeline.build_mart_layer(core_of(layers(spark, folder, CORE_NAMES)), root)
    return _summary(spark, written, pipeline.MART_LAYER)


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish typed staging twice into a fresh layer root and return the
    publication log: the second version, written from the first so that the
    export is typed once, replaces it for readers."""
    root = scratch_folder(spark, "publish")
    publish.publish_tables({pipeline.STAGING_TABLE: typed_staging(spark, folder)}, root, pipeline.STAGING_LAYER)
    first = publish.read_published(spark, root, pipeline.STAGING_LAYER, pipeline.STAGING_TABLE)
    publish.publish_tables({pipeline.STAGING_TABLE: first}, root, pipeline.STAGING_LAYER)
    log = publish.publication_log(spark, root, pipeline.STAGING_LAYER)
    current = publish.current_path(spark, root, pipeline.STAGING_LAYER, pipeline.STAGING_TABLE)
    return log.select(
        "layer", "table_name", "version", "path", "published_at", (F.col("path") == F.lit(current)).alias("current")
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The gated six-stage refresh into a fresh warehouse root."""
    root = scratch_folder(spark, "refresh")
    return pipeline.refresh_warehouse(
        raw_export(spark, folder), rules(spark, folder), root, AS_OF, results_store=root + "/_check_results"
    )
