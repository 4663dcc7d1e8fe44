"""The mart layer: seven dimensions and two facts over the core tables.

Facts look up dimension keys. Every key of the date, order-status,
shipping-mode and delivery-status dimensions is the MD5 of its label, and
those dimensions are built from the same core tables as the facts, so each
lookup equals hashing the fact's own label (a NULL label matches nothing and
stays NULL). The facts therefore derive these keys in the row projection
instead of joining: no shuffle and no broadcast, whatever the data size. The
one real join, items or shipments to order headers on ``order_id``, is a
shuffle join on the shared key. ``lookup='join'`` switches to literal left
joins against given dimension tables, for dimensions built elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.functions import calendar
from supplystar.functions.keys import NULL_MARKER, date_key
from supplystar.operators.modeling import union_distinct

LOCATION_COLUMNS = [
    "location_id",
    "order_zipcode",
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "market",
    "latitude",
    "longitude",
]


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customers keyed by customer_key, without the password."""
    return customers.select(
        F.col("customer_id").alias("customer_key"),
        "customer_fname",
        "customer_lname",
        "customer_email",
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_zipcode",
        "customer_street",
    )


def dim_product(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with category and department names in place of their ids.

    Left joins: a product without a category keeps NULL names, an id held by
    several category or department rows multiplies the product.
    """
    p = products.alias("p")
    c = categories.alias("c")
    d = departments.alias("d")
    return (
        p.join(c, F.col("p.category_id") == F.col("c.category_id"), "left")
        .join(d, F.col("c.department_id") == F.col("d.department_id"), "left")
        .select(
            F.col("p.product_card_id").alias("product_key"),
            F.col("p.product_name"),
            F.col("p.product_description"),
            F.col("p.product_price"),
            F.col("p.product_status"),
            F.col("p.product_image"),
            F.col("c.category_name"),
            F.col("d.department_name"),
        )
    )


def dim_location(location: DataFrame) -> DataFrame:
    """A copy of the core locations."""
    return location.select(*LOCATION_COLUMNS)


def dim_date(orders: DataFrame, shipping: DataFrame, pad_names: bool = True) -> DataFrame:
    """One row per calendar day that has an order or a shipment, ascending.

    Times are cast to days before the union so only one deduplication runs.
    """
    days = union_distinct(
        orders.select(F.col("order_date").cast("date").alias("full_date")),
        shipping.select(F.col("shipping_date").cast("date").alias("full_date")),
    ).where(F.col("full_date").isNotNull())
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        calendar.year(d).alias("year"),
        calendar.quarter(d).alias("quarter"),
        calendar.month_number(d).alias("month_number"),
        calendar.month_name(d, pad_names).alias("month_name"),
        calendar.day_of_month(d).alias("day_of_month"),
        calendar.day_of_week(d).alias("day_of_week"),
        calendar.day_name(d, pad_names).alias("day_name"),
    ).orderBy("full_date")


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Distinct order statuses with hashed key, keeping a NULL member."""
    statuses = orders.select(F.col("order_status").alias("order_status_name")).distinct()
    return statuses.select(
        F.md5(F.coalesce(F.col("order_status_name"), F.lit(NULL_MARKER))).alias("order_status_key"),
        "order_status_name",
    )


def dim_shipping_mode(shipping_mode: DataFrame) -> DataFrame:
    """A copy of the core shipping modes."""
    return shipping_mode.select("shipping_mode_id", "shipping_mode_name")


def dim_delivery_status(delivery_status: DataFrame) -> DataFrame:
    """A copy of the core delivery statuses."""
    return delivery_status.select("delivery_status_id", "delivery_status_name")


def _day_key(ts_col: str) -> F.Column:
    return F.when(F.col(ts_col).isNotNull(), date_key(F.col(ts_col).cast("date")))


def _status_key(status_col: str) -> F.Column:
    return F.when(F.col(status_col).isNotNull(), F.md5(F.col(status_col)))


def _headers(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("h_order_id"),
        F.col("customer_id").alias("h_customer_id"),
        F.col("location_id").alias("h_location_id"),
        F.col("order_date").alias("h_order_date"),
        F.col("order_status").alias("h_order_status"),
    )


def _join_dims(
    df: DataFrame, dim_dates: DataFrame, dim_statuses: DataFrame, date_roles: dict[str, str]
) -> DataFrame:
    for role, ts_col in date_roles.items():
        dd = dim_dates.select(F.col("full_date").alias(f"{role}_day"), F.col("date_key").alias(role))
        df = df.join(dd, F.col(ts_col).cast("date") == F.col(f"{role}_day"), "left")
    st = dim_statuses.select(
        F.col("order_status_name").alias("s_name"), F.col("order_status_key").alias("order_status_key")
    )
    return df.join(st, F.col("h_order_status") == F.col("s_name"), "left")


def fct_sales_items(
    order_items: DataFrame,
    orders: DataFrame,
    dim_dates: DataFrame | None = None,
    dim_statuses: DataFrame | None = None,
    lookup: str = "hash",
) -> DataFrame:
    """Sales fact at item grain: two ids, five dimension keys, seven measures.

    Each item is left-joined to its order headers (a multi-version order
    multiplies its items). The date key is the order day's key and the status
    key the status's key; a NULL status gives a NULL key.
    """
    joined = order_items.join(_headers(orders), F.col("order_id") == F.col("h_order_id"), "left")
    if lookup == "join":
        joined = _join_dims(joined, dim_dates, dim_statuses, {"order_date_key": "h_order_date"})
        date_col, status_col = F.col("order_date_key"), F.col("order_status_key")
    else:
        date_col, status_col = _day_key("h_order_date"), _status_key("h_order_status")
    return joined.select(
        "order_item_id",
        "order_id",
        date_col.alias("order_date_key"),
        F.col("product_card_id").alias("product_key"),
        F.col("h_customer_id").alias("customer_key"),
        F.col("h_location_id").alias("location_key"),
        status_col.alias("order_status_key"),
        "sales",
        "order_item_quantity",
        "order_item_discount",
        "order_item_total",
        "benefit_per_order",
        "order_profit_per_order",
        "order_item_profit_ratio",
    )


def fct_shipping_orders(
    shipping: DataFrame,
    orders: DataFrame,
    dim_dates: DataFrame | None = None,
    dim_statuses: DataFrame | None = None,
    lookup: str = "hash",
) -> DataFrame:
    """Shipping fact at order grain: how early or late each order shipped.

    The date dimension plays two roles, order day and shipping day.
    ``shipping_days_variance`` is real minus scheduled days, positive when
    late; ``order_count`` is 1 on every row so sums count orders.
    """
    joined = shipping.join(_headers(orders), F.col("order_id") == F.col("h_order_id"), "left")
    if lookup == "join":
        joined = _join_dims(
            joined,
            dim_dates,
            dim_statuses,
            {"order_date_key": "h_order_date", "shipping_date_key": "shipping_date"},
        )
        order_day, ship_day = F.col("order_date_key"), F.col("shipping_date_key")
        status_col = F.col("order_status_key")
    else:
        order_day, ship_day = _day_key("h_order_date"), _day_key("shipping_date")
        status_col = _status_key("h_order_status")
    return joined.select(
        "order_id",
        order_day.alias("order_date_key"),
        ship_day.alias("shipping_date_key"),
        F.col("h_customer_id").alias("customer_key"),
        F.col("h_location_id").alias("location_key"),
        status_col.alias("order_status_key"),
        "shipping_mode_id",
        "delivery_status_id",
        "days_for_shipment_scheduled",
        "days_for_shipping_real",
        calendar.days_variance(F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")).alias(
            "shipping_days_variance"
        ),
        "late_delivery_risk",
        calendar.unit_measure().alias("order_count"),
    )


# Each mart table with its builder and the core tables it is built from.
MART_SOURCES = {
    "dim_customer": (dim_customer, ["customers"]),
    "dim_product": (dim_product, ["products", "categories", "departments"]),
    "dim_location": (dim_location, ["location"]),
    "dim_date": (dim_date, ["orders", "shipping"]),
    "dim_order_status": (dim_order_status, ["orders"]),
    "dim_shipping_mode": (dim_shipping_mode, ["shipping_mode"]),
    "dim_delivery_status": (dim_delivery_status, ["delivery_status"]),
    "fct_sales_items": (fct_sales_items, ["order_items", "orders"]),
    "fct_shipping_orders": (fct_shipping_orders, ["shipping", "orders"]),
}
MART_TABLES = list(MART_SOURCES)


def build(core: dict[str, DataFrame], names: Iterable[str] = MART_TABLES) -> dict[str, DataFrame]:
    """The named mart tables, all nine by default, from the core tables."""
    chosen = {name: MART_SOURCES[name] for name in names}
    return {name: builder(*[core[t] for t in sources]) for name, (builder, sources) in chosen.items()}
