"""Distributed ordered operators against brute-force computations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from supplystar.operators.ordering import running_by_group, running_totals, top_k_per_group, trailing_sum


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(0, 20)) for i in range(500)]
    # one hot group holding most rows
    rows += [("hot", 1000 + i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id bigint, v int")
    got = {
        (r["g"], r["rank"]): r["id"]
        for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, salt_col="id").collect()
    }
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(members, start=1):
            expected[(g, i)] = r[1]
    assert got == expected


def test_running_totals_rank_and_prefix(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 9)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id bigint, items int")
    out = running_totals(
        df, [F.col("items").desc(), F.col("id").asc()], {"cum": F.col("items")}, rank_col="rank", ranges=7, grand_totals=True
    ).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected, total = {}, 0
    for rank, (i, items) in enumerate(ordered, start=1):
        total += items
        expected[i] = (rank, total)
    assert {r["id"]: (r["rank"], r["cum"]) for r in out} == expected
    assert {r["cum_total"] for r in out} == {sum(r[1] for r in rows)}


def test_trailing_sum_skips_missing_days(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    df = spark.createDataFrame([(d, 10 ** i) for i, d in enumerate(days)], "day date, v bigint")
    got = {r["day"]: r["s"] for r in trailing_sum(df, "day", 7, {"s": F.col("v")}).collect()}
    assert got == {days[0]: 1, days[1]: 11, days[2]: 110, days[3]: 1110}


def test_running_sums_and_neighbours_of_a_group_in_many_ranges(spark):
    rows = [(None if g == 3 else g, i, (i * 7) % 5) for g, n in ((1, 400), (2, 3), (3, 50), (4, 1)) for i in range(n)]
    found = running_by_group(
        spark.createDataFrame(rows, "g int, i int, v int"), "g", ["i"], sums={"total": F.col("v")},
        beside={"before": (-1, F.struct("v")), "after": (1, F.struct("v"))}, ranges=9,
    )
    expected = set()
    for group in {g for g, _, _ in rows}:
        values = [v for g, _, v in rows if g == group]
        for i, v in enumerate(values):
            before, after = ((values[j],) if 0 <= j < len(values) else None for j in (i - 1, i + 1))
            expected.add((group, i, v, sum(values[: i + 1]), before, after))
    assert {tuple(tuple(x) if isinstance(x, tuple) else x for x in r) for r in found.collect()} == expected


def test_running_total_of_rows_without_a_value_is_the_total_so_far(spark):
    rows = [(i, None if i < 5 or 20 <= i < 60 else i) for i in range(80)]
    found = running_totals(spark.createDataFrame(rows, "i int, v int"), [F.col("i")], {"total": F.col("v")}, ranges=16)
    totals = {r.i: r.total for r in found.collect()}
    assert totals == {i: sum(v or 0 for _, v in rows[: i + 1]) if i >= 5 else None for i, _ in rows}
