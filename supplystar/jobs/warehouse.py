"""Typed staging, the ten core tables and the nine mart tables as jobs.

Each job reads the raw order-item export from the input folder, types it and
derives its table. Nothing is cached between jobs; Spark prunes each plan to
the columns the table needs, so a job reads only those columns of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar.operators.ordering import scratch_folder
from supplystar.plans import core, mart
from supplystar.plans.pipeline import STAGING_LAYER, STAGING_TABLE
from supplystar.plans.staging import STAGING_SCHEMA, retype_staging
from supplystar.sources import publish
from supplystar.sources.tables import read_table

RAW_EXPORT = "order_lines"


def raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """The order-item export as delivered."""
    return read_table(spark, folder, RAW_EXPORT)


def typed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The export with its nineteen columns retyped."""
    return retype_staging(raw_export(spark, folder))


def core_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return core.build(typed_staging(spark, folder))


def mart_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return mart.build(core_tables(spark, folder))


def core_departments(spark: SparkSession, folder: str) -> DataFrame:
    return core.departments(typed_staging(spark, folder))


def core_categories(spark: SparkSession, folder: str) -> DataFrame:
    return core.categories(typed_staging(spark, folder))


def core_products(spark: SparkSession, folder: str) -> DataFrame:
    return core.products(typed_staging(spark, folder))


def core_customers(spark: SparkSession, folder: str) -> DataFrame:
    return core.customers(typed_staging(spark, folder))


def core_location(spark: SparkSession, folder: str) -> DataFrame:
    return core.location(typed_staging(spark, folder))


def core_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    return core.shipping_mode(typed_staging(spark, folder))


def core_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return core.delivery_status(typed_staging(spark, folder))


def core_orders(spark: SparkSession, folder: str) -> DataFrame:
    stg = typed_staging(spark, folder)
    return core.orders(stg, core.location(stg))


def core_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return core.shipping(typed_staging(spark, folder))


def core_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return core.order_items(typed_staging(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_customer(core_customers(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    stg = typed_staging(spark, folder)
    return mart.dim_product(core.products(stg), core.categories(stg), core.departments(stg))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_location(core_location(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    stg = typed_staging(spark, folder)
    return mart.dim_date(core.order_headers(stg), stg.where("order_id is not null"))


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_order_status(core.order_headers(typed_staging(spark, folder)))


def dim_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_shipping_mode(core_shipping_mode(spark, folder))


def dim_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_delivery_status(core_delivery_status(spark, folder))


def fct_sales_items(spark: SparkSession, folder: str) -> DataFrame:
    stg = typed_staging(spark, folder)
    return mart.fct_sales_items(core.order_items(stg), core.orders(stg, core.location(stg)))


def fct_shipping_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How early or late each order shipped, with its seven dimension keys."""
    stg = typed_staging(spark, folder)
    return mart.fct_shipping_orders(core.shipping(stg), core.orders(stg, core.location(stg)))


def retype_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging table, written whole and published before it is returned.

    A value that can't be converted fails the write, so nothing is published
    and readers keep the previous version.
    """
    root = scratch_folder(spark, "staging")
    written = publish.publish_tables({STAGING_TABLE: typed_staging(spark, folder)}, root, STAGING_LAYER)
    return spark.read.schema(STAGING_SCHEMA).parquet(written[STAGING_TABLE])
