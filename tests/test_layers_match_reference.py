"""Every warehouse table equals its independently written DuckDB statement."""

import pytest

from compare import duckdb_rows, same_rows
from supplystar.jobs import warehouse
from supplystar.plans.reference_sql import reference_sql

TABLE_JOBS = {
    "retype_staging": warehouse.retype_staging_job,
    "core_departments": warehouse.core_departments,
    "core_categories": warehouse.core_categories,
    "core_products": warehouse.core_products,
    "core_customers": warehouse.core_customers,
    "core_location": warehouse.core_location,
    "core_shipping_mode": warehouse.core_shipping_mode,
    "core_delivery_status": warehouse.core_delivery_status,
    "core_orders": warehouse.core_orders,
    "core_shipping": warehouse.core_shipping,
    "core_order_items": warehouse.core_order_items,
    "dim_customer": warehouse.dim_customer,
    "dim_product": warehouse.dim_product,
    "dim_location": warehouse.dim_location,
    "dim_date": warehouse.dim_date,
    "dim_order_status": warehouse.dim_order_status,
    "dim_shipping_mode": warehouse.dim_shipping_mode,
    "dim_delivery_status": warehouse.dim_delivery_status,
    "fct_sales_items": warehouse.fct_sales_items,
    "fct_shipping_orders": warehouse.fct_shipping_orders,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
def test_table_matches_reference(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = TABLE_JOBS[name](spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
