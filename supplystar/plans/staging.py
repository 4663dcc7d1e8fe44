"""The typed staging table: one row per order item, 53 columns.

The raw export arrives with text times, float money and integral counts.
Retyping fixes nineteen columns in one projection; the other 34 keep their
values and types. A value that does not convert fails the whole job, so a
staging table is either fully typed or not written at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.operators.modeling import retype_columns

MONEY = T.DecimalType(10, 5)

# The nineteen retyped columns and their declared types.
RETYPED: dict[str, T.DataType] = {
    "order_date": T.TimestampNTZType(),
    "shipping_date": T.TimestampNTZType(),
    "sales": MONEY,
    "product_price": MONEY,
    "order_item_total": MONEY,
    "order_item_discount": MONEY,
    "sales_per_customer": MONEY,
    "benefit_per_order": MONEY,
    "order_profit_per_order": MONEY,
    "order_item_product_price": MONEY,
    "order_item_discount_rate": T.DecimalType(3, 2),
    "order_item_profit_ratio": T.DecimalType(5, 4),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "order_item_quantity": T.IntegerType(),
    "days_for_shipment_scheduled": T.IntegerType(),
    "days_for_shipping_real": T.IntegerType(),
    "late_delivery_risk": T.ShortType(),
    "product_status": T.ShortType(),
}

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

# All 53 staging columns in table order, with their typed-staging types.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("payment_type", _S),
            ("days_for_shipping_real", RETYPED["days_for_shipping_real"]),
            ("days_for_shipment_scheduled", RETYPED["days_for_shipment_scheduled"]),
            ("benefit_per_order", MONEY),
            ("sales_per_customer", MONEY),
            ("delivery_status", _S),
            ("late_delivery_risk", RETYPED["late_delivery_risk"]),
            ("category_id", _L),
            ("category_name", _S),
            ("customer_city", _S),
            ("customer_country", _S),
            ("customer_email", _S),
            ("customer_fname", _S),
            ("customer_id", _L),
            ("customer_lname", _S),
            ("customer_password", _S),
            ("customer_segment", _S),
            ("customer_state", _S),
            ("customer_street", _S),
            ("customer_zipcode", _D),
            ("department_id", _L),
            ("department_name", _S),
            ("latitude", _D),
            ("longitude", _D),
            ("market", _S),
            ("order_city", _S),
            ("order_country", _S),
            ("order_customer_id", _L),
            ("order_date", RETYPED["order_date"]),
            ("order_id", _L),
            ("order_item_cardprod_id", _L),
            ("order_item_discount", MONEY),
            ("order_item_discount_rate", RETYPED["order_item_discount_rate"]),
            ("order_item_id", _L),
            ("order_item_product_price", MONEY),
            ("order_item_profit_ratio", RETYPED["order_item_profit_ratio"]),
            ("order_item_quantity", RETYPED["order_item_quantity"]),
            ("sales", MONEY),
            ("order_item_total", MONEY),
            ("order_profit_per_order", MONEY),
            ("order_region", _S),
            ("order_state", _S),
            ("order_status", _S),
            ("order_zipcode", _D),
            ("product_card_id", _L),
            ("product_category_id", _L),
            ("product_description", _S),
            ("product_image", _S),
            ("product_name", _S),
            ("product_price", MONEY),
            ("product_status", RETYPED["product_status"]),
            ("shipping_date", RETYPED["shipping_date"]),
            ("shipping_mode", _S),
        ]
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]


def retype_staging(raw: DataFrame) -> DataFrame:
    """Typed staging from the raw export: same rows, same 53 columns and names.

    Times become ``timestamp_ntz`` from month-first or ISO text, money becomes
    ``decimal(10,5)`` rounded half away from zero, counts and flags become
    whole numbers. Text is never trimmed or case-changed. Any value that does
    not convert raises when the job runs.
    """
    missing = [c for c in STAGING_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw export lacks staging columns: {missing}")
    typed = retype_columns(raw.select(*STAGING_COLUMNS), RETYPED)
    # The 34 untouched columns keep their source type; bring ids and text to
    # the declared staging types without changing any value.
    return typed.select(
        *[
            typed[f.name] if typed.schema[f.name].dataType == f.dataType else typed[f.name].cast(f.dataType).alias(f.name)
            for f in STAGING_SCHEMA.fields
        ]
    )


def sync_staging(staging: DataFrame, latest: DataFrame) -> DataFrame:
    """Typed staging after the latest change of each item: (order_item_id, op, after).

    Rows of a deleted item ('d') go. Rows of a changed item take the fields of
    ``after``, NULLs included, and keep their other columns; an item without
    rows gets one. All other rows stay, also those without an item id. A field
    that does not convert to its staging type raises when the job runs.
    """
    fields = latest.schema["after"].dataType
    after = F.when(F.col("op") != "d", F.col("after"))
    changed = latest.select(F.col("order_item_id").alias("__item"), F.col("op").alias("__op"), after.alias("after"))
    changed = changed.select("__item", "__op", *[F.col(f"after.{c}").alias(c) for c in fields.names])
    types = {f.name: RETYPED[f.name] for f in fields if f.name in RETYPED and f.dataType != RETYPED[f.name]}
    changed = retype_columns(changed, types).select("__item", "__op", *[F.col(c).alias(f"__{c}") for c in fields.names])
    joined = staging.join(changed, F.col("order_item_id") == F.col("__item"), "full_outer")
    values = {c: F.when(F.col("__item").isNotNull(), F.col(f"__{c}")).otherwise(F.col(c)) for c in fields.names}
    values["order_item_id"] = F.coalesce("order_item_id", "__item")
    return joined.where(F.col("__item").isNull() | (F.col("__op") != "d")).select(
        *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields]
    )
