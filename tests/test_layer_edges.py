"""Edge rows of the core and mart models, on small made-up staging tables."""

import datetime as dt
from decimal import Decimal

from compare import same_rows
from supplystar.jobs import warehouse
from supplystar.plans import core, mart
from supplystar.plans.staging import STAGING_SCHEMA


def staging(spark, rows):
    """A typed staging table from partial rows (missing columns are NULL)."""
    names = [f.name for f in STAGING_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_customer_attributes_collapse_independently(spark):
    # made-up customer rows
    stg = staging(spark, [
        {"customer_id": 1, "customer_fname": "Ann", "customer_lname": "Young"},
        {"customer_id": 1, "customer_fname": "Zoe", "customer_lname": "Adams"},
        {"customer_id": 2, "customer_fname": "Zoe", "customer_lname": None},
        {"customer_id": 2, "customer_fname": "apple", "customer_lname": None},
    ])
    got = {r["customer_id"]: (r["customer_fname"], r["customer_lname"]) for r in core.customers(stg).collect()}
    assert got == {1: ("Zoe", "Young"), 2: ("apple", None)}


def test_null_status_has_a_dimension_member_but_no_fact_key(spark):
    t = dt.datetime(2024, 1, 2, 3, 4)
    stg = staging(spark, [
        {"order_id": 10, "order_item_id": 100, "order_status": None, "order_date": t},
        {"order_id": 11, "order_item_id": 101, "order_status": "COMPLETE", "order_date": t},
    ])
    c = core.build(stg)
    dim = {r["order_status_name"]: r["order_status_key"] for r in mart.dim_order_status(c["orders"]).collect()}
    assert dim[None] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    facts = {r["order_id"]: r["order_status_key"] for r in mart.fct_sales_items(c["order_items"], c["orders"]).collect()}
    assert facts[10] is None and facts[11] == dim["COMPLETE"]


def test_all_null_location_matches_its_order(spark):
    stg = staging(spark, [{"order_id": 5, "order_item_id": 50}])
    c = core.build(stg)
    loc = c["location"].collect()
    assert len(loc) == 1
    assert c["orders"].first()["location_id"] == loc[0]["location_id"]


def test_dash_collision_multiplies_orders(spark):
    stg = staging(spark, [
        {"order_id": 1, "order_city": "a-b", "order_state": "c"},
        {"order_id": 2, "order_city": "a", "order_state": "b-c"},
    ])
    c = core.build(stg)
    keys = [r["location_id"] for r in c["location"].collect()]
    assert len(keys) == 2 and keys[0] == keys[1]
    assert c["orders"].count() == 4


def test_conflicting_order_headers_all_survive(spark):
    stg = staging(spark, [
        {"order_id": 1, "order_item_id": 1, "order_status": "COMPLETE"},
        {"order_id": 1, "order_item_id": 2, "order_status": "CLOSED"},
    ])
    c = core.build(stg)
    assert c["orders"].count() == 2
    assert mart.fct_sales_items(c["order_items"], c["orders"]).count() == 4


def test_zip_and_latitude_render_without_float_noise(spark):
    stg = staging(spark, [{"order_zipcode": 725.0, "latitude": 0.0005}])
    import hashlib

    text = "-".join(["725", "NULL_CITY", "NULL_STATE", "NULL_COUNTRY", "NULL_REGION", "NULL_MARKET", "0.0005", "NULL_LONG"])
    assert core.location(stg).first()["location_id"] == hashlib.md5(text.encode()).hexdigest()


def test_hashed_lookups_equal_literal_joins(spark, sf001):
    stg = warehouse.typed_staging(spark, sf001)
    c = core.build(stg)
    dd = mart.dim_date(c["orders"], c["shipping"])
    ds = mart.dim_order_status(c["orders"])
    for fact in (mart.fct_sales_items, mart.fct_shipping_orders):
        base = c["order_items"] if fact is mart.fct_sales_items else c["shipping"]
        hashed = fact(base, c["orders"])
        joined = fact(base, c["orders"], dd, ds, lookup="join")
        ok, why = same_rows([tuple(r) for r in hashed.collect()], [tuple(r) for r in joined.collect()])
        assert ok, why
    modes, statuses = core.shipping_mode(stg), core.delivery_status(stg)
    ok, why = same_rows(
        [tuple(r) for r in core.shipping(stg).collect()], [tuple(r) for r in core.shipping(stg, modes, statuses).collect()]
    )
    assert ok, why


def test_money_is_copied_not_recomputed(spark):
    stg = staging(spark, [{"order_item_id": 1, "sales": Decimal("10.00001"), "order_item_total": Decimal("3.00000")}])
    row = core.order_items(stg).first()
    assert (row["sales"], row["order_item_total"]) == (Decimal("10.00001"), Decimal("3.00000"))
