"""Reports on small tables, with answers written out."""

import shutil
from decimal import Decimal

from supplystar.jobs import pipeline, reports as jobs
from supplystar.plans.core import CUSTOMER_ATTRIBUTES
from supplystar.plans.reports import (
    approx_customers_by_market,
    customer_attribute_conflicts,
    delay_by_region_status,
    repeated_line_report,
    top_products_by_department,
)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_product_with_two_departments_stands_in_the_greater_named_one(spark):
    facts = spark.createDataFrame([(1, Decimal(5)), (1, Decimal(2)), (2, Decimal(7)), (3, None), (None, Decimal(1)), (9, Decimal(3))],
                                  "product_key bigint, sales decimal(10,5)")
    products = spark.createDataFrame(
        [(1, "Ball", None), (1, "Ball", "Fitness"), (2, "Bat", "Fitness"), (2, "Bet", "Apparel"), (3, "Net", None)],
        "product_key bigint, product_name string, department_name string",
    )
    found = [tuple(r) for r in top_products_by_department(facts, products).collect()]
    assert sorted(found, key=lambda r: (r[0] or "", r[1])) == [
        (None, 1, 9, None, Decimal(3)),
        (None, 2, None, None, Decimal(1)),
        (None, 3, 3, "Net", None),
        ("Fitness", 1, 1, "Ball", Decimal(7)),
        ("Fitness", 2, 2, "Bet", Decimal(7)),
    ]


def test_repeated_lines_are_counted_without_joining_whole_rows(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", None), (2, None, 1.5), (2, None, 1.5), (2, "", 1.5), (None, "b", 2.0), (None, "b", 2.0)]
    found = repeated_line_report(spark.createDataFrame(rows, "order_item_id bigint, name string, price double"))
    assert "Join" not in plan_of(found)
    assert {tuple(r) for r in found.collect()} == {(1, 2), (2, 2), (None, 2)}


def test_customer_conflicts_do_not_gather_a_frequent_customers_rows(spark):
    # made-up customers: one has most of the rows and two cities
    row = {c: "x" for c in CUSTOMER_ATTRIBUTES}
    rows = [{"customer_id": 1, **row}] * 50 + [{"customer_id": 1, **row, "customer_city": "y"}, {"customer_id": 2, **row}]
    columns = ["customer_id", *CUSTOMER_ATTRIBUTES]
    stg = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], "customer_id bigint, " + ", ".join(f"{c} string" for c in CUSTOMER_ATTRIBUTES))
    found = customer_attribute_conflicts(stg)
    assert "Join" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [(1, "customer_city", 2, "y")]


def test_delays_are_summed_before_they_meet_the_locations(spark):
    facts = spark.createDataFrame([("a", "s", 1, 4), ("a", "s", None, 2), ("b", "s", 4, None), (None, None, None, None)],
                                  "location_key string, delivery_status_id string, shipping_days_variance int, days_for_shipment_scheduled int")
    places = spark.createDataFrame([("a", "East"), ("b", "East"), ("b", "West")], "location_id string, order_region string")
    found = delay_by_region_status(facts, places, spark.createDataFrame([("s", "Late")], "delivery_status_id string, delivery_status_name string"))
    assert plan_of(found).rindex("Aggregate") > plan_of(found).index("Join")
    assert {tuple(r) for r in found.collect()} == {("East", "Late", 3, 2.5, 4, 6), ("West", "Late", 1, 4.0, 4, None), (None, None, 1, None, None, None)}


def test_a_report_builds_only_the_tables_it_reads(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/order_lines.parquet", tmp_path)
    before = set(pipeline._BUILT)
    jobs.approx_customers_by_market(spark, str(tmp_path))
    assert set(pipeline._BUILT) == before
    jobs.profit_by_discount_rate(spark, str(tmp_path))
    (new,) = set(pipeline._BUILT) - before
    assert set(pipeline._BUILT[new][1]) == {"core_order_items"}
    jobs.delay_by_region_status(spark, str(tmp_path))
    assert pipeline.pipeline.STAGING_TABLE not in pipeline._BUILT[new][1]


def test_the_estimate_takes_each_customer_of_a_market_once(spark):
    rows = [("Europe", 1)] * 20 + [("Europe", 2), ("Europe", None), (None, 3), ("Africa", None)]
    found = approx_customers_by_market(spark.createDataFrame(rows, "market string, order_customer_id bigint"))
    assert plan_of(found).count("Aggregate") == 2
    assert {tuple(r) for r in found.collect()} == {("Europe", 2), (None, 1), ("Africa", 0)}
