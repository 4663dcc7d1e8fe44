"""Every exact report equals its independently written DuckDB statement."""

import pytest

from compare import duckdb_rows, same_rows
from supplystar.jobs import reports
from supplystar.plans.reference_sql import reference_sql

REPORTS = [
    "sales_by_market_month",
    "late_delivery_by_mode",
    "delay_by_region_status",
    "top_products_by_department",
    "sales_rollup_department_category",
    "customer_value_summary",
    "daily_sales_running_total",
    "repeat_customers_by_segment",
    "monthly_cohort_retention",
    "fraud_rate_by_market_type",
    "order_status_conflicts",
    "customer_attribute_conflicts",
    "location_key_collisions",
    "shipped_before_ordered",
    "fact_key_coverage",
    "repeated_line_report",
    "product_pair_counts",
    "product_item_share",
    "profit_by_discount_rate",
    "monthly_late_rate_trend",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(reports, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
