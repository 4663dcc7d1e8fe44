"""The core layer: ten normalised tables derived from typed staging.

Every function takes the typed staging DataFrame (and, where a table depends
on a sibling, that sibling) and returns a DataFrame with the table's columns
in order. Deduplication is by exact row (NULLs equal), never by choosing one
row per key, so conflicting source rows stay visible to the key checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.functions.keys import LOCATION_NULL_MARKERS, text_key, with_location_key
from supplystar.operators.modeling import collapse_by_max, distinct_rows, keyed_dimension

LOCATION_FIELDS = [name for name, _ in LOCATION_NULL_MARKERS]

CUSTOMER_ATTRIBUTES = [
    "customer_fname",
    "customer_lname",
    "customer_email",
    "customer_password",
    "customer_segment",
    "customer_street",
    "customer_city",
    "customer_state",
    "customer_zipcode",
    "customer_country",
]

PRODUCT_ATTRIBUTES = [
    "product_name",
    "product_description",
    "product_price",
    "product_status",
    "product_image",
    "category_id",
]

ITEM_MEASURES = [
    "order_item_quantity",
    "order_item_product_price",
    "order_item_discount_rate",
    "order_item_discount",
    "order_item_profit_ratio",
    "order_item_total",
    "sales",
    "benefit_per_order",
    "order_profit_per_order",
]


def departments(stg: DataFrame) -> DataFrame:
    """Distinct (department_id, department_name) pairs with a non-NULL id."""
    return distinct_rows(stg.where(F.col("department_id").isNotNull()), ["department_id", "department_name"])


def categories(stg: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name, department_id) with a non-NULL id."""
    return distinct_rows(
        stg.where(F.col("category_id").isNotNull()), ["category_id", "category_name", "department_id"]
    )


def products(stg: DataFrame) -> DataFrame:
    """One row per product_card_id; every attribute its own maximum."""
    return collapse_by_max(stg, "product_card_id", PRODUCT_ATTRIBUTES)


def customers(stg: DataFrame) -> DataFrame:
    """One row per customer_id; every attribute its own maximum."""
    return collapse_by_max(stg, "customer_id", CUSTOMER_ATTRIBUTES)


def location(stg: DataFrame) -> DataFrame:
    """Distinct order locations (all rows, NULLs equal) with their hashed key."""
    places = distinct_rows(stg, LOCATION_FIELDS)
    return with_location_key(places).select("location_id", *LOCATION_FIELDS)


def shipping_mode(stg: DataFrame) -> DataFrame:
    """Distinct non-NULL shipping modes keyed by the MD5 of their text."""
    return keyed_dimension(stg, "shipping_mode", "shipping_mode_id", text_key, False, "shipping_mode_name")


def delivery_status(stg: DataFrame) -> DataFrame:
    """Distinct non-NULL delivery statuses keyed by the MD5 of their text."""
    return keyed_dimension(stg, "delivery_status", "delivery_status_id", text_key, False, "delivery_status_name")


def order_headers(stg: DataFrame) -> DataFrame:
    """The header of each item row that has an order id, repeated and without its location's key."""
    return stg.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("order_customer_id").alias("customer_id"),
        "order_date",
        "order_status",
        F.col("payment_type").alias("transaction_type"),
        *LOCATION_FIELDS,
    )


def orders(stg: DataFrame, location_table: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Distinct order headers, each with the key of its location.

    Rendering a place as text and hashing it is costly, so it is done once for
    each distinct place, and the headers take the hash over. It is then looked
    up in the location table: a hash held by several location rows gives one
    header row per match, and a hash the table lacks gives NULL. An order
    whose items disagree yields one row per version. ``places`` is
    :func:`location` of the same staging rows where that is already stored.
    """
    places = (location(stg) if places is None else places).select(F.col("location_id").alias("location_hash"), *[F.col(c).alias(f"__{c}") for c in LOCATION_FIELDS])
    same_place = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in LOCATION_FIELDS]
    columns = ["order_id", "customer_id", "order_date", "order_status", "transaction_type"]
    headers = order_headers(stg).distinct().join(places, same_place, "left").select(*columns, "location_hash").distinct()
    keys = location_table.select("location_id")
    return headers.join(keys, F.col("location_hash") == F.col("location_id"), "left").select(*columns, "location_id")


def shipping(stg: DataFrame, modes: DataFrame | None = None, statuses: DataFrame | None = None) -> DataFrame:
    """Distinct shipments per order with mode and status replaced by their keys.

    The mode and status tables hold every distinct non-NULL label of the same
    staging table keyed by the label's MD5, so the lookup equals hashing the
    label where it is not NULL; that is what runs unless explicit tables are
    given, in which case they are left-joined on the label.
    """
    ships = distinct_rows(
        stg.where(F.col("order_id").isNotNull()),
        [
            "order_id",
            "shipping_date",
            "days_for_shipment_scheduled",
            "days_for_shipping_real",
            "late_delivery_risk",
            "shipping_mode",
            "delivery_status",
        ],
    )
    if modes is None or statuses is None:
        joined = ships.select(
            "*",
            F.when(F.col("shipping_mode").isNotNull(), text_key(F.col("shipping_mode"))).alias("shipping_mode_id"),
            F.when(F.col("delivery_status").isNotNull(), text_key(F.col("delivery_status"))).alias(
                "delivery_status_id"
            ),
        )
    else:
        joined = ships.join(modes, ships["shipping_mode"] == modes["shipping_mode_name"], "left").join(
            statuses, ships["delivery_status"] == statuses["delivery_status_name"], "left"
        )
    return joined.select(
        "order_id",
        "shipping_date",
        "days_for_shipment_scheduled",
        "days_for_shipping_real",
        "late_delivery_risk",
        "shipping_mode_id",
        "delivery_status_id",
    )


def order_items(stg: DataFrame) -> DataFrame:
    """Items with their three ids and nine measures; nothing deduplicated."""
    return stg.where(F.col("order_item_id").isNotNull()).select(
        "order_item_id",
        "order_id",
        F.col("order_item_cardprod_id").alias("product_card_id"),
        *ITEM_MEASURES,
    )


def build(stg: DataFrame) -> dict[str, DataFrame]:
    """All ten core tables as DataFrames, siblings wired to each other."""
    loc = location(stg)
    modes = shipping_mode(stg)
    statuses = delivery_status(stg)
    return {
        "departments": departments(stg),
        "categories": categories(stg),
        "products": products(stg),
        "customers": customers(stg),
        "location": loc,
        "shipping_mode": modes,
        "delivery_status": statuses,
        "orders": orders(stg, loc),
        "shipping": shipping(stg),
        "order_items": order_items(stg),
    }


# Tables in build order: a table's siblings come before it.
CORE_TABLES = [
    "departments",
    "categories",
    "products",
    "customers",
    "location",
    "shipping_mode",
    "delivery_status",
    "orders",
    "shipping",
    "order_items",
]
