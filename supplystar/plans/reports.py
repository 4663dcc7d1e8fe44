"""Reports over the warehouse: sales, delivery, customers, products and data
conflicts.

Every report is a function of the layer tables it reads. Aggregations group
on their keys with map-side partial aggregation; dimension lookups are
left joins whose small side Spark broadcasts once its measured size is known
(adaptive execution), and ordered results use the distributed operators of
:mod:`supplystar.operators.ordering` instead of single-task windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.functions.calendar import wall_micros
from supplystar.operators.ordering import running_totals, top_k_per_group, trailing_sum
from supplystar.plans.core import CUSTOMER_ATTRIBUTES, LOCATION_FIELDS

TOTAL = T.DecimalType(20, 5)
FRAUD_STATUS = "SUSPECTED_FRAUD"


def _total(c: str) -> F.Column:
    return F.sum(F.col(c)).cast(TOTAL)


def sales_by_market_month(fct_sales: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Items, orders, sales, net totals and profit per market and calendar month."""
    loc = dim_location.select(F.col("location_id").alias("__loc"), "market")
    days = dim_date.select(F.col("date_key").alias("__day"), "year", "month_number")
    joined = fct_sales.join(loc, F.col("location_key") == F.col("__loc"), "left").join(
        days, F.col("order_date_key") == F.col("__day"), "left"
    )
    return joined.groupBy("market", "year", "month_number").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        _total("sales").alias("sales"),
        _total("order_item_total").alias("total"),
        _total("order_profit_per_order").alias("profit"),
    )


def late_delivery_by_mode(fct_ship: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Share of late orders and mean delay per shipping mode (exact text)."""
    modes = dim_mode.select(F.col("shipping_mode_id").alias("__mode"), "shipping_mode_name")
    joined = fct_ship.join(modes, F.col("shipping_mode_id") == F.col("__mode"), "left")
    agg = joined.groupBy("shipping_mode_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late_orders"),
        F.avg("shipping_days_variance").alias("mean_variance"),
    )
    return agg.select(
        "shipping_mode_name",
        "orders",
        "late_orders",
        (F.col("late_orders") / F.col("orders")).alias("late_rate"),
        "mean_variance",
    )


def delay_by_region_status(fct_ship: DataFrame, dim_location: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Mean and worst shipping delay per order region and delivery status.

    Delays are summed per location key and status before they meet the
    dimensions, so a frequent location is a few rows in the join.
    """
    variance = F.col("shipping_days_variance")
    summed = fct_ship.groupBy("location_key", "delivery_status_id").agg(
        F.count(F.lit(1)).alias("__orders"),
        F.sum(variance).alias("__variance"),
        F.count(variance).alias("__known"),
        F.max(variance).alias("__worst"),
        F.sum("days_for_shipment_scheduled").alias("__scheduled"),
    )
    loc = dim_location.select(F.col("location_id").alias("__loc"), "order_region")
    st = dim_status.select(F.col("delivery_status_id").alias("__st"), "delivery_status_name")
    joined = summed.join(loc, F.col("location_key") == F.col("__loc"), "left").join(
        st, F.col("delivery_status_id") == F.col("__st"), "left"
    )
    known = F.sum("__known")
    return joined.groupBy("order_region", "delivery_status_name").agg(
        F.sum("__orders").alias("orders"),
        F.when(known > 0, F.sum("__variance").cast("double") / known).alias("mean_variance"),
        F.max("__worst").cast("int").alias("max_variance"),
        F.sum("__scheduled").cast("bigint").alias("scheduled_days"),
    )


def top_products_by_department(fct_sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by sales in each department.

    Sales are summed per product before touching the dimension, so a hot
    product costs one row. A product with several dimension rows takes the
    greatest name and department, so it stands in one department only. Ties in
    sales go to the smaller product key.
    """
    per_product = fct_sales.groupBy("product_key").agg(_total("sales").alias("sales"))
    names = dim_product.groupBy(F.col("product_key").alias("__p")).agg(
        *[F.max(c).alias(c) for c in ("product_name", "department_name")]
    )
    joined = per_product.join(names, F.col("product_key") == F.col("__p"), "left")
    top = top_k_per_group(
        joined.select("department_name", "product_key", "product_name", "sales"),
        ["department_name"],
        [F.col("sales").desc_nulls_last(), F.col("product_key").asc_nulls_last()],
        k,
        salt_col="product_key",
    )
    return top.select("department_name", F.col("rank").cast("int"), "product_key", "product_name", "sales")


def sales_rollup_department_category(stg: DataFrame) -> DataFrame:
    """Sales by (department, category), per department and in total.

    ``level`` is 2 for detail rows, 1 for department subtotals and 0 for the
    grand total, so a NULL name in the data stays distinguishable from a
    rolled-up column.
    """
    items = stg.where(F.col("order_item_id").isNotNull())
    agg = items.rollup("department_name", "category_name").agg(
        F.count(F.lit(1)).alias("items"),
        _total("sales").alias("sales"),
        _total("order_profit_per_order").alias("profit"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "department_name", "category_name", "items", "sales", "profit")


def customer_value_summary(fct_sales: DataFrame, core_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and value per customer key of the sales fact."""
    facts = fct_sales.where(F.col("customer_key").isNotNull())
    measures = facts.groupBy("customer_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _total("order_item_total").alias("spend"),
    )
    their_orders = facts.select("customer_key", "order_id").distinct()
    headers = core_orders.select(F.col("order_id").alias("__o"), "order_date")
    span = (
        their_orders.join(headers, F.col("order_id") == F.col("__o"), "left")
        .groupBy("customer_key")
        .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    )
    out = measures.join(span, "customer_key", "left")
    return out.select(
        "customer_key",
        "orders",
        "items",
        "spend",
        "first_order",
        "last_order",
        F.datediff(F.lit(as_of), F.col("last_order").cast("date")).cast("int").alias("recency_days"),
    )


def daily_sales_running_total(fct_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily items and sales, the running total over all days and a 7-day trailing sum."""
    days = dim_date.select(F.col("date_key").alias("__day"), "full_date")
    daily = (
        fct_sales.join(days, F.col("order_date_key") == F.col("__day"))
        .groupBy("full_date")
        .agg(F.count(F.lit(1)).alias("items"), _total("sales").alias("sales"))
    )
    with_week = trailing_sum(daily, "full_date", 7, {"sales_7d": F.col("sales")})
    with_run = running_totals(with_week, [F.col("full_date")], {"running_sales": F.col("sales")})
    return with_run.select(
        "full_date",
        "items",
        "sales",
        F.col("running_sales").cast(T.DecimalType(25, 5)).alias("running_sales"),
        F.col("sales_7d").cast(T.DecimalType(25, 5)).alias("sales_7d"),
    )


def repeat_customers_by_segment(core_orders: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Customers per segment and how many of them ordered more than once."""
    per_customer = (
        core_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("__orders"))
    )
    seg = core_customers.select(F.col("customer_id").alias("__c"), "customer_segment")
    joined = per_customer.join(seg, F.col("customer_id") == F.col("__c"), "left")
    agg = joined.groupBy("customer_segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct(F.when(F.col("__orders") >= 2, F.col("customer_id"))).alias("repeat_customers"),
    )
    return agg.select(
        "customer_segment",
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"),
    )


def monthly_cohort_retention(core_orders: DataFrame) -> DataFrame:
    """Customers by month of first order and how many ordered in each later month."""
    active = (
        core_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = (
        active.join(first, "customer_id")
        .select("cohort_month", months_after.cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_after", "cohort_size", "active")


def fraud_rate_by_market_type(core_orders: DataFrame, core_location: DataFrame) -> DataFrame:
    """Share of orders with a suspected-fraud status per market and payment type."""
    loc = core_location.select(F.col("location_id").alias("__loc"), "market")
    joined = core_orders.join(loc, F.col("location_id") == F.col("__loc"), "left")
    agg = joined.groupBy("market", "transaction_type").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("order_status") == FRAUD_STATUS, F.col("order_id"))).alias("fraud_orders"),
    )
    return agg.select(
        "market", "transaction_type", "orders", "fraud_orders", (F.col("fraud_orders") / F.col("orders")).alias("fraud_rate")
    )


HEADER_FIELDS = ["order_customer_id", "order_date", "order_status", "payment_type", *LOCATION_FIELDS]


def order_status_conflicts(stg: DataFrame) -> DataFrame:
    """Orders whose items disagree on the header (customer, time, status, type, location)."""
    rows = stg.where(F.col("order_id").isNotNull())
    versions = (
        rows.select("order_id", *HEADER_FIELDS)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("header_versions"),
            F.array_join(F.array_sort(F.collect_set("order_status")), "|").alias("statuses"),
        )
        .where(F.col("header_versions") > 1)
    )
    items = rows.groupBy(F.col("order_id").alias("__o")).agg(F.count(F.lit(1)).alias("items"))
    return versions.join(items, F.col("order_id") == F.col("__o")).select(
        "order_id", "header_versions", "statuses", "items"
    )


def customer_attribute_conflicts(stg: DataFrame) -> DataFrame:
    """Customer attributes holding two or more distinct non-NULL values for one id.

    A customer's rows repeat the same attributes, so these are first reduced
    to the different ones, before the shuffle and without gathering a frequent
    customer's rows in one task. They are then unpivoted into (column, value)
    rows, so one grouping handles all ten columns; ``max_value`` is the
    column's own maximum (numeric for the zip code), rendered as text.
    """
    stg = stg.select("customer_id", *CUSTOMER_ATTRIBUTES).distinct()
    types = {f.name: f.dataType for f in stg.schema.fields}
    vals = []
    for c in CUSTOMER_ATTRIBUTES:
        numeric = isinstance(types[c], (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType))
        vals.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("s"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("d"),
            )
        )
    long = stg.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.inline(F.array(*vals))
    ).where(F.col("s").isNotNull() | F.col("d").isNotNull())
    agg = long.groupBy("customer_id", "column_name").agg(
        F.countDistinct(F.coalesce(F.col("s"), F.col("d").cast("string"))).alias("distinct_values"),
        F.max("s").alias("__smax"),
        F.max("d").alias("__dmax"),
    )
    return agg.where(F.col("distinct_values") >= 2).select(
        "customer_id",
        "column_name",
        "distinct_values",
        F.coalesce(F.col("__smax"), F.col("__dmax").cast("string")).alias("max_value"),
    )


def location_key_collisions(core_location: DataFrame) -> DataFrame:
    """Location keys held by two or more distinct location tuples."""
    return (
        core_location.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("tuples"))
        .where(F.col("tuples") >= 2)
    )


def shipped_before_ordered(core_shipping: DataFrame, core_orders: DataFrame) -> DataFrame:
    """Orders shipped before they were placed, with the gap in whole minutes."""
    ships = core_shipping.select("order_id", "shipping_date").where(F.col("shipping_date").isNotNull())
    heads = core_orders.select(F.col("order_id").alias("__o"), "order_date").where(F.col("order_date").isNotNull())
    pairs = (
        ships.join(heads, F.col("order_id") == F.col("__o"))
        .where(F.col("shipping_date") < F.col("order_date"))
        .select("order_id", "order_date", "shipping_date")
        .distinct()
    )
    micros = wall_micros(F.col("order_date")) - wall_micros(F.col("shipping_date"))
    gap = F.floor(micros / F.lit(60_000_000)).cast("bigint")
    return pairs.select("order_id", "order_date", "shipping_date", gap.alias("gap_minutes"))


def fact_key_coverage(
    fct_sales: DataFrame,
    dims: dict[str, tuple[DataFrame, str]],
) -> DataFrame:
    """For each dimension key of the sales fact: NULL keys and keys with no dimension row.

    Keys are counted per distinct value before meeting the dimension, so a
    hot key is one row in the join.
    """
    parts = []
    for key_col, (dim, dim_col) in dims.items():
        counted = fct_sales.groupBy(F.col(key_col).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        keys = dim.select(F.col(dim_col).alias("__d")).where(F.col("__d").isNotNull()).distinct()
        joined = counted.join(keys, F.col("__k") == F.col("__d"), "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.coalesce(
                    F.sum(F.when(F.col("__k").isNotNull() & F.col("__d").isNull(), F.col("__n"))), F.lit(0)
                ).cast("bigint").alias("orphan_keys"),
            ).select(F.lit(key_col).alias("key_column"), "rows", "null_keys", "orphan_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_line_report(raw: DataFrame) -> DataFrame:
    """Raw rows that occur more than once, identical in every column.

    Rows are told apart by the SHA-256 digest of all their columns, so a
    shuffled row is a few dozen bytes however wide the extract is. Zeros of
    either sign are equal, as in any grouping; the hash keeps apart texts whose
    bytes differ only where they are not valid UTF-8.
    """
    doubles = {f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    values = [F.when(F.col(c) == 0, F.abs(c)).otherwise(F.col(c)).alias(c) if c in doubles else F.col(c) for c in raw.columns]
    row = F.struct(*values)
    return (
        raw.select("order_item_id", F.sha2(F.to_json(row), 256).alias("__digest"), F.xxhash64(row).alias("__hash"))
        .groupBy("order_item_id", "__digest", "__hash")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("order_item_id", "copies")
    )


def product_pair_counts(order_items: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in most orders.

    Each order contributes every unordered pair of its distinct products
    once. Pairs are counted with map-side partial aggregation; the ranking is
    a distributed top-k.
    """
    basket = order_items.where(F.col("product_card_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_card_id"
    ).distinct()
    a = basket.select("order_id", F.col("product_card_id").alias("product_a"))
    b = basket.select(F.col("order_id").alias("__o"), F.col("product_card_id").alias("product_b"))
    pairs = a.join(b, (F.col("order_id") == F.col("__o")) & (F.col("product_a") < F.col("product_b")))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    top = top_k_per_group(
        counts.withColumn("__all", F.lit(1)),
        ["__all"],
        [F.col("orders").desc(), F.col("product_a").asc(), F.col("product_b").asc()],
        k,
        salt_col="product_a",
        salt_buckets=64,
    )
    return top.select(F.col("rank").cast("int"), "product_a", "product_b", "orders")


def product_item_share(order_items: DataFrame) -> DataFrame:
    """Each product's share of all items, ranked, with the cumulative share (Pareto)."""
    per_product = (
        order_items.where(F.col("product_card_id").isNotNull())
        .groupBy("product_card_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    ranked = running_totals(
        per_product,
        [F.col("items").desc(), F.col("product_card_id").asc()],
        {"cum_items": F.col("items")},
        rank_col="rank",
        grand_totals=True,
    )
    return ranked.select(
        "product_card_id",
        "rank",
        "items",
        (F.col("items") / F.col("cum_items_total")).alias("share"),
        (F.col("cum_items") / F.col("cum_items_total")).alias("cumulative_share"),
    )


def profit_by_discount_rate(order_items: DataFrame) -> DataFrame:
    """Sales, discount, profit and margin at each discount rate."""
    agg = order_items.groupBy("order_item_discount_rate").agg(
        F.count(F.lit(1)).alias("items"),
        _total("sales").alias("sales"),
        _total("order_item_discount").alias("discount"),
        _total("order_profit_per_order").alias("profit"),
        F.sum("order_item_total").alias("__total"),
    )
    margin = F.when(F.col("__total") != 0, F.col("profit").cast("double") / F.col("__total").cast("double"))
    return agg.select("order_item_discount_rate", "items", "sales", "discount", "profit", margin.alias("margin"))


def monthly_late_rate_trend(fct_ship: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly share of late orders with the mean over this and the two
    previous months that have orders."""
    days = dim_date.select(F.col("date_key").alias("__day"), "year", "month_number")
    monthly = (
        fct_ship.join(days, F.col("order_date_key") == F.col("__day"))
        .groupBy("year", "month_number")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("late_delivery_risk").alias("late_rate"))
        .withColumn("__m", F.col("year") * 12 + F.col("month_number") - 1)
    )
    trend = trailing_sum(
        monthly,
        "__m",
        3,
        {"__rate_sum": F.col("late_rate"), "__rate_n": F.when(F.col("late_rate").isNotNull(), F.lit(1)).otherwise(0)},
        step="int",
    )
    return trend.select(
        F.col("year").cast("int"),
        F.col("month_number").cast("int"),
        "orders",
        F.col("late_rate").cast("double"),
        (F.col("__rate_sum") / F.col("__rate_n")).cast("double").alias("moving_avg_3m"),
    )


def approx_customers_by_market(stg: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per market (HyperLogLog++).

    Repeats don't change an estimate, so they are dropped first: the wide
    estimator then takes each customer of a market once, not each item.
    """
    return stg.select("market", "order_customer_id").distinct().groupBy("market").agg(
        F.approx_count_distinct("order_customer_id", relative_error).cast("bigint").alias("customers")
    )


def approx_shipping_days_quantiles(fct_ship: DataFrame, dim_mode: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of real shipping days per mode."""
    modes = dim_mode.select(F.col("shipping_mode_id").alias("__mode"), "shipping_mode_name")
    joined = fct_ship.join(modes, F.col("shipping_mode_id") == F.col("__mode"), "left")
    q = F.percentile_approx("days_for_shipping_real", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("shipping_mode_name").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return agg.select(
        "shipping_mode_name",
        "orders",
        *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_item_sales_quantiles(
    order_items: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate sales quartiles of items per department (exact item counts)."""
    p = products.select(F.col("product_card_id").alias("__p"), F.col("category_id").alias("__cat"))
    c = categories.select(F.col("category_id").alias("__c"), F.col("department_id").alias("__dept"))
    d = departments.select(F.col("department_id").alias("__d"), "department_name")
    joined = (
        order_items.join(p, F.col("product_card_id") == F.col("__p"), "left")
        .join(c, F.col("__cat") == F.col("__c"), "left")
        .join(d, F.col("__dept") == F.col("__d"), "left")
    )
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    agg = joined.groupBy("department_name").agg(F.count(F.lit(1)).alias("items"), q.alias("__q"))
    money = T.DecimalType(10, 5)
    return agg.select(
        "department_name",
        "items",
        *[F.col("__q")[i].cast(money).alias(n) for i, n in enumerate(["q1", "q2", "q3"])],
    )
