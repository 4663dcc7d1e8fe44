"""The warehouse's check suites: staging rules, core keys, mart keys and mart values.

The staging suite is data: rule rows (see :func:`rules_to_checks`). The key
suites follow the layers' declared keys and relationships. Every suite
evaluates to the common result schema of :mod:`supplystar.quality.checks`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.quality.checks import RESULT_COLUMNS, RESULT_SCHEMA, Check, evaluate

RULE_COLUMNS = [
    "rule_id",
    "suite_name",
    "table_name",
    "check_type",
    "column_name",
    "other_column",
    "value_set",
    "min_value",
    "max_value",
    "or_equal",
]


def rules_to_checks(rules: DataFrame, as_of: dt.date | dt.datetime) -> list[Check]:
    """Read a suite's rule rows into checks.

    Rule tables are suite definitions (tens of rows, not data), so they are
    collected to build the check expressions.
    """
    checks = []
    for r in rules.select(*RULE_COLUMNS).orderBy("rule_id").collect():
        checks.append(
            Check(
                kind=r["check_type"],
                column=r["column_name"],
                values=tuple(r["value_set"]) if r["value_set"] is not None else None,
                min_value=r["min_value"],
                max_value=r["max_value"],
                other=r["other_column"],
                or_equal=bool(r["or_equal"]),
                as_of=as_of if r["check_type"] == "not_future" else None,
                rule_id=r["rule_id"],
            )
        )
    return checks


def validate_suite(df: DataFrame, rules: DataFrame, as_of: dt.date | dt.datetime) -> DataFrame:
    """Evaluate rule rows against ``df``: one result per rule, keyed by rule_id.

    Rules of several suites or tables in one rule table each keep their own
    suite and table name.
    """
    checks = rules_to_checks(rules, as_of)
    meta = {r["rule_id"]: (r["suite_name"], r["table_name"]) for r in rules.select("rule_id", "suite_name", "table_name").collect()}
    groups: dict[tuple[str, str], list[Check]] = {}
    for c in checks:
        groups.setdefault(meta[c.rule_id], []).append(c)
    parts = [evaluate(df, cs, suite, table) for (suite, table), cs in groups.items()]
    if not parts:
        return evaluate(df, [], None, None)
    return reduce(lambda a, b: a.unionByName(b), parts).select(*RESULT_COLUMNS)


def gate_verdict(results: DataFrame, suite: str | None = None, overall: str | None = None) -> DataFrame:
    """One row per suite: number of checks, failed checks (errors included) and success.

    With ``overall`` a row of that name counts the checks of all suites.
    """
    chosen = results if suite is None else results.where(F.col("suite") == suite)
    grouped = chosen.groupBy("suite") if overall is None else chosen.where("suite is not null").rollup("suite")
    return grouped.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
    ).select(F.coalesce("suite", F.lit(overall)).alias("suite"), "checks", "failed", (F.col("failed") == 0).alias("success"))


# First column of each core table: its key.
CORE_KEYS = {
    "departments": "department_id",
    "categories": "category_id",
    "products": "product_card_id",
    "customers": "customer_id",
    "location": "location_id",
    "shipping_mode": "shipping_mode_id",
    "delivery_status": "delivery_status_id",
    "orders": "order_id",
    "shipping": "order_id",
    "order_items": "order_item_id",
}

# Required foreign keys of the core layer.
CORE_REQUIRED = [
    ("categories", "department_id"),
    ("products", "category_id"),
    ("orders", "customer_id"),
    ("orders", "location_id"),
    ("order_items", "order_id"),
    ("order_items", "product_card_id"),
]

# Core relationships: (child table, child column, parent table, parent column).
CORE_RELATIONSHIPS = [
    ("categories", "department_id", "departments", "department_id"),
    ("products", "category_id", "categories", "category_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "location_id", "location", "location_id"),
    ("shipping", "order_id", "orders", "order_id"),
    ("shipping", "shipping_mode_id", "shipping_mode", "shipping_mode_id"),
    ("shipping", "delivery_status_id", "delivery_status", "delivery_status_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_card_id", "products", "product_card_id"),
]

MART_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_location": "location_id",
    "dim_date": "date_key",
    "dim_order_status": "order_status_key",
    "dim_shipping_mode": "shipping_mode_id",
    "dim_delivery_status": "delivery_status_id",
    "fct_sales_items": "order_item_id",
    "fct_shipping_orders": "order_id",
}

MART_REQUIRED = [
    ("fct_sales_items", "order_id"),
    ("fct_sales_items", "order_date_key"),
    ("fct_sales_items", "product_key"),
    ("fct_sales_items", "customer_key"),
]

MART_RELATIONSHIPS = [
    ("fct_sales_items", "order_date_key", "dim_date", "date_key"),
    ("fct_sales_items", "product_key", "dim_product", "product_key"),
    ("fct_sales_items", "customer_key", "dim_customer", "customer_key"),
]


def _key_suite(
    tables: dict[str, DataFrame],
    suite: str,
    keys: dict[str, str],
    required: list[tuple[str, str]],
    relationships: list[tuple[str, str, str, str]],
) -> DataFrame:
    per_table: dict[str, list[Check]] = {t: [] for t in keys}
    for table, key in keys.items():
        per_table[table].append(Check("unique_values", key, name="unique"))
        per_table[table].append(Check("not_null", key))
    for table, col in required:
        per_table[table].append(Check("not_null", col))
    for child, col, parent, pcol in relationships:
        per_table[child].append(Check("relationship", col, parent=tables[parent], parent_column=pcol))
    parts = [evaluate(tables[t], cs, suite, t) for t, cs in per_table.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).drop("rule_id")


def validate_core_keys(core: dict[str, DataFrame]) -> DataFrame:
    """The 35 key checks of the core layer."""
    return _key_suite(core, "core_keys", CORE_KEYS, CORE_REQUIRED, CORE_RELATIONSHIPS)


def validate_mart_keys(mart: dict[str, DataFrame]) -> DataFrame:
    """The 25 key checks of the mart layer."""
    return _key_suite(mart, "mart_keys", MART_KEYS, MART_REQUIRED, MART_RELATIONSHIPS)


# Allowed labels, as the staging rules declare them.
ORDER_STATUSES = (
    "COMPLETE", "PENDING_PAYMENT", "PROCESSING", "PENDING", "CLOSED",
    "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW",
)
SHIPPING_MODES = ("First Class", "Same Day", "Second Class", "Standard Class")
DELIVERY_STATUSES = ("Advance shipping", "Late delivery", "Shipping canceled", "Shipping on time")
MARKETS = ("Pacific Asia", "USCA", "Africa", "Europe", "LATAM")
SEGMENTS = ("Consumer", "Corporate", "Home Office")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def mart_value_checks(as_of: dt.date | dt.datetime, corrected: bool = True) -> dict[str, list[Check]]:
    """The 52 value checks of the nine mart suites.

    The corrected form (the default) fixes five rules that cannot pass as
    first declared: the customer's name is ``customer_fname`` (there is no
    ``customer_name``); the facts' location key is ``location_key`` (not
    ``location_id``); real shipping days is ``days_for_shipping_real``;
    coordinates are expected as doubles rather than NUMERIC; month names are
    compared without their blank padding. ``corrected=False`` gives the rules
    as first declared, whose missing columns yield error rows.
    """
    year_now = as_of.year
    name_col = "customer_fname" if corrected else "customer_name"
    fact_location = "location_key" if corrected else "location_id"
    real_days = "days_for_shipping_real" if corrected else "days_for_shipment_real"
    coordinate_type = ("double",) if corrected else ("numeric",)
    month_col = "month_name_trimmed" if corrected else "month_name"

    def key(col: str) -> list[Check]:
        return [Check("not_null", col), Check("unique_rows", col, name="unique")]

    return {
        "dim_customer": key("customer_key")
        + [Check("not_null", name_col), Check("in_set", "customer_segment", values=SEGMENTS)],
        "dim_product": key("product_key")
        + [Check("not_null", c) for c in ("product_name", "category_name", "department_name")],
        "dim_location": key("location_id")
        + [
            Check("not_null", "order_city"),
            Check("in_set", "market", values=MARKETS),
            Check("column_type", "latitude", values=coordinate_type),
            Check("column_type", "longitude", values=coordinate_type),
        ],
        "dim_date": key("date_key")
        + [
            Check("column_type", "full_date", values=("date",)),
            Check("between", "year", min_value=2000, max_value=year_now),
            Check("between", "month_number", min_value=1, max_value=12),
            Check("in_set", month_col, values=MONTH_NAMES, name="in_set"),
        ],
        "dim_order_status": key("order_status_key") + [Check("in_set", "order_status_name", values=ORDER_STATUSES)],
        "dim_shipping_mode": key("shipping_mode_id") + [Check("in_set", "shipping_mode_name", values=SHIPPING_MODES)],
        "dim_delivery_status": key("delivery_status_id")
        + [Check("in_set", "delivery_status_name", values=DELIVERY_STATUSES)],
        "fct_sales_items": key("order_item_id")
        + [Check("between", "sales", min_value=0)]
        + [
            Check("not_null", c)
            for c in ("order_status_key", "order_date_key", "customer_key", "product_key", fact_location)
        ]
        + [Check("between", "order_item_quantity", min_value=1), Check("not_null", "benefit_per_order")],
        "fct_shipping_orders": key("order_id")
        + [Check("in_set", "late_delivery_risk", values=("0", "1"))]
        + [
            Check("not_null", c)
            for c in (
                "order_date_key",
                "customer_key",
                "shipping_date_key",
                fact_location,
                "order_status_key",
                "shipping_mode_id",
                "delivery_status_id",
            )
        ]
        + [
            Check("between", "days_for_shipment_scheduled", min_value=0),
            Check("between", real_days, min_value=0),
        ],
    }


def _type_results(df: DataFrame, checks: list[Check], suite: str, table: str) -> DataFrame:
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for c in checks:
        actual = schema.get(c.column)
        ok = actual in (c.values or ())
        rows.append(
            (None, suite, table, "column_type", c.column, None, None, None, None, ok,
             None if actual is not None else "missing column")
        )
    return df.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


def validate_mart_values(
    mart: dict[str, DataFrame], as_of: dt.date | dt.datetime, corrected: bool = True
) -> DataFrame:
    """Run the nine mart value suites; suite names are ``validate_<table>``."""
    parts = []
    for table, checks in mart_value_checks(as_of, corrected).items():
        df = mart[table]
        if table == "dim_date":
            df = df.withColumn("month_name_trimmed", F.rtrim(F.col("month_name")))
        suite = f"validate_{table}"
        typed = [c for c in checks if c.kind == "column_type"]
        data = [c for c in checks if c.kind != "column_type"]
        parts.append(evaluate(df, data, suite, table))
        if typed:
            parts.append(_type_results(df, typed, suite, table))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn(
        "column_name", F.when(F.col("column_name") == "month_name_trimmed", F.lit("month_name")).otherwise(F.col("column_name"))
    ).drop("rule_id")

