"""Extract jobs: parse the next export's CSV lines, quarantine bad records,
and merge the parsed batch into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar.jobs.warehouse import typed_staging
from supplystar.operators.ordering import scratch_folder
from supplystar.plans.pipeline import STAGING_LAYER, STAGING_TABLE
from supplystar.plans.staging import STAGING_SCHEMA
from supplystar.sources import extract, publish
from supplystar.sources.tables import read_table

EXTRACT = "extract_lines"


def parse_and_store(lines: DataFrame, out: str) -> tuple[str, str]:
    """Parse extract lines; write good rows as a staging batch and bad records
    to quarantine under ``out``. Returns the two folders."""
    good, bad = extract.parse_extract(lines)
    batch, quarantine = f"{out}/batch", f"{out}/quarantine"
    good.write.mode("overwrite").parquet(batch)
    bad.write.mode("overwrite").parquet(quarantine)
    return batch, quarantine


def ingest_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every readable extract record, with file and first line."""
    batch, _ = parse_and_store(read_table(spark, folder, EXTRACT), scratch_folder(spark, "extract"))
    return spark.read.parquet(batch)


def extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extract records that could not be read, with file, first line and reason."""
    _, quarantine = parse_and_store(read_table(spark, folder, EXTRACT), scratch_folder(spark, "extract"))
    return spark.read.parquet(quarantine)


def upsert_staging_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with the parsed extract merged in, published as a new version."""
    batch, _ = parse_and_store(read_table(spark, folder, EXTRACT), scratch_folder(spark, "extract"))
    merged = extract.upsert_staging(typed_staging(spark, folder), spark.read.parquet(batch))
    root = scratch_folder(spark, "staging-upsert")
    written = publish.publish_tables({STAGING_TABLE: merged}, root, STAGING_LAYER)
    return spark.read.schema(STAGING_SCHEMA).parquet(written[STAGING_TABLE])


def extract_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging column, how many existing order items the new extract would change or empty."""
    batch, _ = parse_and_store(read_table(spark, folder, EXTRACT), scratch_folder(spark, "extract"))
    return extract.change_report(typed_staging(spark, folder), spark.read.parquet(batch))
