"""The star query against a hand-written join, and approximate reports within their bounds."""

import duckdb

from compare import duckdb_rows, same_rows
from supplystar.jobs import pipeline, reports
from supplystar.plans.reference_sql import LAYER_TABLES, load
from supplystar.plans.star import star_query


def test_star_query_equals_explicit_joins(spark, sf001):
    m = pipeline.mart_of(pipeline.layers(spark, sf001))
    got = star_query(
        "fct_shipping_orders",
        m,
        by=["shipping_mode.shipping_mode_name", "order_date.year", "late_delivery_risk"],
        measures={"orders": ("count", "order_id"), "days": ("sum", "days_for_shipping_real")},
        where={"delivery_status.delivery_status_name": ["Late delivery", "Advance shipping"]},
    )
    f, mode, d, st = m["fct_shipping_orders"], m["dim_shipping_mode"], m["dim_date"], m["dim_delivery_status"]
    want = (
        f.join(st, "delivery_status_id")
        .where(st.delivery_status_name.isin("Late delivery", "Advance shipping"))
        .join(mode, "shipping_mode_id", "left")
        .join(d, f.order_date_key == d.date_key, "left")
        .groupBy("shipping_mode_name", "year", "late_delivery_risk")
        .agg({"order_id": "count", "days_for_shipping_real": "sum"})
    )
    ok, why = same_rows(
        [tuple(r) for r in got.collect()],
        [(r[0], r[1], r[2], r["count(order_id)"], r["sum(days_for_shipping_real)"]) for r in want.collect()],
    )
    assert ok, why


def exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{folder}/order_lines.parquet')")
    ctes = ",\n".join(f"{t} AS (\n{load(t)}\n)" for t in LAYER_TABLES)
    return con.execute(f"WITH {ctes}\n{sql}").fetchall()


def test_approximate_distinct_customers_within_five_percent(spark, sf001):
    got = {r["market"]: r["customers"] for r in reports.approx_customers_by_market(spark, sf001).collect()}
    want = dict(exact(sf001, "SELECT market, count(DISTINCT order_customer_id) FROM staging GROUP BY market"))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    got = reports.approx_shipping_days_quantiles(spark, sf001).collect()
    rows = exact(
        sf001,
        "SELECT m.shipping_mode_name, f.days_for_shipping_real FROM fct_shipping_orders f "
        "LEFT JOIN dim_shipping_mode m ON f.shipping_mode_id = m.shipping_mode_id",
    )
    by_mode = {}
    for mode, days in rows:
        by_mode.setdefault(mode, []).append(days)
    for r in got:
        values = sorted(v for v in by_mode[r["shipping_mode_name"]] if v is not None)
        n = len(values)
        assert r["orders"] == len(by_mode[r["shipping_mode_name"]])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < r[name])
            hi = sum(1 for v in values if v <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
