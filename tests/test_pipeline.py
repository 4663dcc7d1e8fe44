"""The gated refresh and layer publication on made-up exports."""

import datetime as dt

import pytest

from supplystar.plans import pipeline
from supplystar.quality.history import read_store
from supplystar.sources import publish
from supplystar.sources.tables import read_table


def clean_export(spark, raw_schema, order_date="3/4/2024 10:00"):
    """Two made-up order items that satisfy every staging, core and mart rule."""
    rows = []
    for i in (1, 2):
        values = {
            "payment_type": "DEBIT", "days_for_shipping_real": 2, "days_for_shipment_scheduled": 4,
            "benefit_per_order": 5.5, "sales_per_customer": 10.0, "delivery_status": "Advance shipping",
            "late_delivery_risk": 0, "category_id": 10 + i, "category_name": f"Cat {i}", "customer_city": "Town",
            "customer_country": "Land", "customer_email": "masked", "customer_fname": f"F{i}", "customer_id": 100 + i,
            "customer_lname": "L", "customer_password": "masked", "customer_segment": "Consumer",
            "customer_state": "ST", "customer_street": "1 Road", "customer_zipcode": 725.0, "department_id": 1,
            "department_name": "Dept", "latitude": 10.5, "longitude": -20.25, "market": "USCA", "order_city": "Town",
            "order_country": "Land", "order_customer_id": 100 + i, "order_date": order_date, "order_id": 1000 + i,
            "order_item_cardprod_id": 50 + i, "order_item_discount": 1.0, "order_item_discount_rate": 0.1,
            "order_item_id": 5000 + i, "order_item_product_price": 10.0, "order_item_profit_ratio": 0.5,
            "order_item_quantity": 1, "sales": 10.0, "order_item_total": 9.0, "order_profit_per_order": 4.5,
            "order_region": "North", "order_state": "ST", "order_status": "COMPLETE", "order_zipcode": 725.0,
            "product_card_id": 50 + i, "product_category_id": 10 + i, "product_description": None,
            "product_image": "img", "product_name": f"P{i}", "product_price": 10.0, "product_status": 0,
            "shipping_date": "3/6/2024 10:00", "shipping_mode": "Standard Class",
        }
        rows.append(tuple(values[f.name] for f in raw_schema.fields))
    return spark.createDataFrame(rows, raw_schema)


@pytest.fixture()
def inputs(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "order_lines")
    return raw, read_table(spark, sf001, "expectation_rules"), str(tmp_path / "warehouse")


def stages(df):
    return [(r["stage"], r["status"], r["failed_checks"]) for r in df.orderBy("stage_order").collect()]


def test_clean_refresh_publishes_every_layer(spark, inputs):
    raw, rules, root = inputs
    out = pipeline.refresh_warehouse(clean_export(spark, raw.schema), rules, root, dt.date(2025, 1, 1), root + "/results")
    assert [s[1] for s in stages(out)] == ["passed"] * 6
    assert publish.read_published(spark, root, "mart", "fct_sales_items").count() == 2
    assert read_store(spark, root + "/results").select("run_id").distinct().count() == 1
    assert read_store(spark, root + "/results").count() == 49 + 35 + 25


def test_failed_gate_keeps_published_tables(spark, inputs):
    raw, rules, root = inputs
    pipeline.refresh_warehouse(clean_export(spark, raw.schema), rules, root, dt.date(2025, 1, 1))
    before = publish.current_path(spark, root, "staging", "order_lines")
    out = stages(pipeline.refresh_warehouse(raw, rules, root, dt.date(2025, 1, 1)))
    assert out[0] == ("load_staging", "passed", 0)
    assert out[1][:2] == ("gate_staging", "failed") and out[1][2] > 0
    assert [s[1:] for s in out[2:]] == [("skipped", None)] * 4
    assert publish.current_path(spark, root, "staging", "order_lines") == before
    assert publish.read_published(spark, root, "staging", "order_lines").count() == 2


def test_unconvertible_value_fails_the_load(spark, inputs):
    raw, rules, root = inputs
    bad = clean_export(spark, raw.schema, order_date="2/30/2024 2:56")
    out = stages(pipeline.refresh_warehouse(bad, rules, root, dt.date(2025, 1, 1)))
    assert out[0] == ("load_staging", "failed", 0)
    assert all(s[1] == "skipped" for s in out[1:])
    assert publish.current_path(spark, root, "staging", "order_lines") is None


def test_publish_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "w")
    good = spark.range(3)
    publish.publish_tables({"a": good}, root, "core")
    broken = spark.range(3).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        publish.publish_tables({"a": good, "b": broken}, root, "core")
    assert publish.read_published(spark, root, "core", "a").count() == 3
    assert publish.current_path(spark, root, "core", "b") is None


def test_mart_value_suites_on_clean_data(spark, inputs):
    from supplystar.plans import core, mart
    from supplystar.plans.staging import retype_staging
    from supplystar.quality.suites import validate_mart_values

    raw, _, _ = inputs
    tables = mart.build(core.build(retype_staging(clean_export(spark, raw.schema))))
    corrected = validate_mart_values(tables, dt.date(2025, 1, 1)).collect()
    assert len(corrected) == 52 and all(r["success"] for r in corrected)
    as_written = validate_mart_values(tables, dt.date(2025, 1, 1), corrected=False).collect()
    errors = [r for r in as_written if r["error"] is not None]
    failures = [r for r in as_written if r["error"] is None and not r["success"]]
    passes = [r for r in as_written if r["success"]]
    assert (len(passes), len(failures), len(errors)) == (45, 3, 4)
    assert {r["column_name"] for r in errors} == {"customer_name", "location_id", "days_for_shipment_real"}
