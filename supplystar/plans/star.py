"""Ad-hoc queries over the star schema: measures of a fact grouped by the
attributes of the dimensions a user names, with an optional filter.

Only the dimensions that the grouping or the filter mention are joined, each
reduced to its key and the attributes used; filters on dimension attributes
are applied to the dimension before the join so Spark can prune both sides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# For each fact: dimension role -> (dimension table, fact key column, dimension key column).
STAR = {
    "fct_sales_items": {
        "order_date": ("dim_date", "order_date_key", "date_key"),
        "product": ("dim_product", "product_key", "product_key"),
        "customer": ("dim_customer", "customer_key", "customer_key"),
        "location": ("dim_location", "location_key", "location_id"),
        "order_status": ("dim_order_status", "order_status_key", "order_status_key"),
    },
    "fct_shipping_orders": {
        "order_date": ("dim_date", "order_date_key", "date_key"),
        "shipping_date": ("dim_date", "shipping_date_key", "date_key"),
        "customer": ("dim_customer", "customer_key", "customer_key"),
        "location": ("dim_location", "location_key", "location_id"),
        "order_status": ("dim_order_status", "order_status_key", "order_status_key"),
        "shipping_mode": ("dim_shipping_mode", "shipping_mode_id", "shipping_mode_id"),
        "delivery_status": ("dim_delivery_status", "delivery_status_id", "delivery_status_id"),
    },
}

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "count_distinct": F.countDistinct,
}


def _split(name: str) -> tuple[str | None, str]:
    role, _, attr = name.rpartition(".")
    return (role or None), attr


def _out_name(name: str) -> str:
    role, attr = _split(name)
    return f"{role}_{attr}" if role else attr


def star_query(
    fact_name: str,
    tables: Mapping[str, DataFrame],
    by: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
    where: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Aggregate ``measures`` of fact ``fact_name`` grouped by ``by``.

    ``by`` and ``where`` name fact columns ('sales') or dimension attributes
    by role ('location.market', 'order_date.year'). ``measures`` maps output
    names to (aggregate, fact column), aggregate one of sum, avg, min, max,
    count, count_distinct. ``where`` keeps rows whose attribute is one of the
    listed values. Group columns of dimensions are named ``<role>_<attribute>``.
    """
    roles = STAR[fact_name]
    where = dict(where or {})
    used: dict[str, set[str]] = {}
    for name in [*by, *where]:
        role, attr = _split(name)
        if role is not None:
            if role not in roles:
                raise KeyError(f"{fact_name} has no dimension role {role}")
            used.setdefault(role, set()).add(attr)
    df = tables[fact_name]
    for name, values in where.items():
        role, attr = _split(name)
        if role is None:
            df = df.where(F.col(attr).isin(list(values)))
    for role, attrs in used.items():
        dim_name, fact_key, dim_key = roles[role]
        dim = tables[dim_name].select(
            F.col(dim_key).alias(f"__{role}_key"), *[F.col(a).alias(f"{role}_{a}") for a in sorted(attrs)]
        )
        for name, values in where.items():
            r, attr = _split(name)
            if r == role:
                dim = dim.where(F.col(f"{role}_{attr}").isin(list(values)))
        how = "inner" if any(_split(n)[0] == role for n in where) else "left"
        df = df.join(dim, F.col(fact_key) == F.col(f"__{role}_key"), how)
    aggs: list[Column] = [AGGREGATES[fn](F.col(col)).alias(out) for out, (fn, col) in measures.items()]
    return df.groupBy(*[F.col(_out_name(b)) for b in by]).agg(*aggs)
