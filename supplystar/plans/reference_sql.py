"""Reference SQL (DuckDB dialect) stating what each query returns.

Each query's SQL lives in ``sql/<query>.sql`` beside the query's code (the
plans, quality and streaming packages) and may name the typed staging
table (``staging``), the core tables (``core_<table>``) and the mart tables by
their names. :func:`reference_sql` prefixes the definitions of those tables as
common table expressions, so the text runs against the raw input tables
alone. It is an independent statement of the results, used by the tests to
check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Layer tables in dependency order, each defined by ``sql/<name>.sql``.
LAYER_TABLES = [
    "staging",
    "core_departments",
    "core_categories",
    "core_products",
    "core_customers",
    "core_location",
    "core_shipping_mode",
    "core_delivery_status",
    "core_orders",
    "core_shipping",
    "core_order_items",
    "dim_customer",
    "dim_product",
    "dim_location",
    "dim_date",
    "dim_order_status",
    "dim_shipping_mode",
    "dim_delivery_status",
    "fct_sales_items",
    "fct_shipping_orders",
]


SQL_PACKAGES = ["supplystar.plans", "supplystar.quality", "supplystar.streaming"]


def load(name: str) -> str:
    """Text of ``sql/<name>.sql`` without comment lines."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            text = path.read_text(encoding="utf-8")
            return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    raise KeyError(f"no reference SQL for {name}")


def available() -> list[str]:
    names = set()
    for package in SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        names |= {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(names - {"staging"})


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for query ``name`` over the raw input tables."""
    ctes = ",\n".join(f"{t} AS (\n{load(t)}\n)" for t in LAYER_TABLES)
    return f"WITH {ctes}\nSELECT * FROM (\n{load(name)}\n) AS result"
