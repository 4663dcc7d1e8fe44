"""Report jobs over the warehouse layers.

The core and mart tables a report reads are built from the raw export in the
input folder and published once per session (see
:func:`supplystar.jobs.pipeline.layers`). Reports over typed staging type only
the columns they read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplystar.jobs import pipeline
from supplystar.jobs.common import AS_OF
from supplystar.jobs.warehouse import RAW_EXPORT, typed_staging
from supplystar.plans import reports, star
from supplystar.plans.late_delivery import late_delivery_probabilities
from supplystar.sources.tables import read_table

# Orders before this day teach the late-delivery model, the others are scored.
LEARN_UNTIL = dt.date(2024, 7, 1)


def core_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    tables = pipeline.layers(spark, folder, [f"core_{n}" for n in names])
    return {n: tables[f"core_{n}"] for n in names}


def mart_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return pipeline.layers(spark, folder, names)


def sales_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_sales_items", "dim_location", "dim_date")
    return reports.sales_by_market_month(m["fct_sales_items"], m["dim_location"], m["dim_date"])


def late_delivery_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_shipping_orders", "dim_shipping_mode")
    return reports.late_delivery_by_mode(m["fct_shipping_orders"], m["dim_shipping_mode"])


def delay_by_region_status(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_shipping_orders", "dim_location", "dim_delivery_status")
    return reports.delay_by_region_status(m["fct_shipping_orders"], m["dim_location"], m["dim_delivery_status"])


def top_products_by_department(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_sales_items", "dim_product")
    return reports.top_products_by_department(m["fct_sales_items"], m["dim_product"])


def sales_rollup_department_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_rollup_department_category(typed_staging(spark, folder))


def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = core_tables(spark, folder, "orders")
    m = mart_tables(spark, folder, "fct_sales_items")
    return reports.customer_value_summary(m["fct_sales_items"], c["orders"], AS_OF)


def daily_sales_running_total(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_sales_items", "dim_date")
    return reports.daily_sales_running_total(m["fct_sales_items"], m["dim_date"])


def repeat_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    c = core_tables(spark, folder, "orders", "customers")
    return reports.repeat_customers_by_segment(c["orders"], c["customers"])


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cohort_retention(core_tables(spark, folder, "orders")["orders"])


def fraud_rate_by_market_type(spark: SparkSession, folder: str) -> DataFrame:
    c = core_tables(spark, folder, "orders", "location")
    return reports.fraud_rate_by_market_type(c["orders"], c["location"])


def order_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_conflicts(typed_staging(spark, folder))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_attribute_conflicts(typed_staging(spark, folder))


def location_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_key_collisions(core_tables(spark, folder, "location")["location"])


def shipped_before_ordered(spark: SparkSession, folder: str) -> DataFrame:
    c = core_tables(spark, folder, "shipping", "orders")
    return reports.shipped_before_ordered(c["shipping"], c["orders"])


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "dim_date", "dim_product", "dim_customer", "dim_location", "dim_order_status", "fct_sales_items")
    dims = {
        "order_date_key": (m["dim_date"], "date_key"),
        "product_key": (m["dim_product"], "product_key"),
        "customer_key": (m["dim_customer"], "customer_key"),
        "location_key": (m["dim_location"], "location_id"),
        "order_status_key": (m["dim_order_status"], "order_status_key"),
    }
    return reports.fact_key_coverage(m["fct_sales_items"], dims)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_line_report(read_table(spark, folder, RAW_EXPORT, spread_rows=False))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_pair_counts(core_tables(spark, folder, "order_items")["order_items"])


def product_item_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_item_share(core_tables(spark, folder, "order_items")["order_items"])


def profit_by_discount_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_discount_rate(core_tables(spark, folder, "order_items")["order_items"])


def monthly_late_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_shipping_orders", "dim_date")
    return reports.monthly_late_rate_trend(m["fct_shipping_orders"], m["dim_date"])


def approx_customers_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers_by_market(typed_staging(spark, folder))


def approx_shipping_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_tables(spark, folder, "fct_shipping_orders", "dim_shipping_mode")
    return reports.approx_shipping_days_quantiles(m["fct_shipping_orders"], m["dim_shipping_mode"])


def approx_item_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    c = core_tables(spark, folder, "order_items", "products", "categories", "departments")
    return reports.approx_item_sales_quantiles(c["order_items"], c["products"], c["categories"], c["departments"])


def star_query(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order sales, items and customers per market, year and customer segment."""
    return star.star_query(
        "fct_sales_items",
        mart_tables(spark, folder, "fct_sales_items", "dim_location", "dim_date", "dim_customer", "dim_order_status"),
        by=["location.market", "order_date.year", "customer.customer_segment"],
        measures={"sales": ("sum", "sales"), "items": ("count", "order_item_id"), "customers": ("count_distinct", "customer_key")},
        where={"order_status.order_status_name": ["COMPLETE", "CLOSED"]},
    )


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each recent order is to ship late, learnt from the orders before."""
    return late_delivery_probabilities(typed_staging(spark, folder), LEARN_UNTIL)
