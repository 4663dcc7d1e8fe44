"""Check counting rules on small made-up tables, clean and dirty."""

import datetime as dt

from pyspark.sql import functions as F

from supplystar.quality.checks import Check, evaluate
from supplystar.quality.details import violation_details


def results(df, checks):
    return {(r["check_name"], r["column_name"]): r for r in evaluate(df, checks).collect()}


def test_two_meanings_of_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "id bigint")
    r = results(df, [Check("unique_rows", "id"), Check("unique_values", "id"), Check("not_null", "id")])
    assert r[("unique_rows", "id")]["unexpected_count"] == 3
    assert r[("unique_values", "id")]["unexpected_count"] == 1
    assert r[("not_null", "id")]["unexpected_count"] == 1
    assert r[("unique_rows", "id")]["evaluated_count"] == 4
    assert r[("not_null", "id")]["evaluated_count"] == 5


def test_between_is_inclusive_and_skips_null(spark):
    df = spark.createDataFrame([(90.0,), (90.1,), (None,)], "latitude double")
    r = results(df, [Check("between", "latitude", min_value=-90.0, max_value=90.0)])[("between", "latitude")]
    assert (r["evaluated_count"], r["unexpected_count"], r["unexpected_percent"], r["success"]) == (2, 1, 50.0, False)


def test_not_future_uses_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0),), (dt.datetime(2025, 1, 1, 8, 0),)], "order_date timestamp_ntz"
    )
    r = results(df, [Check("not_future", "order_date", as_of=dt.date(2025, 1, 1))])
    assert r[("not_future", "order_date")]["unexpected_count"] == 1


def test_pair_order(spark):
    t = dt.datetime(2024, 1, 2, 3, 4)
    df = spark.createDataFrame(
        [(t, t), (t - dt.timedelta(minutes=1), t), (None, t), (None, None)], "ship timestamp_ntz, ord timestamp_ntz"
    )
    r = results(df, [Check("pair_order", "ship", other="ord", or_equal=True)])[("pair_order", "ship")]
    assert (r["evaluated_count"], r["unexpected_count"]) == (3, 1)


def test_in_set_is_exact(spark):
    df = spark.createDataFrame([("COMPLETE",), ("complete",), ("COMPLETE ",), (None,)], "s string")
    r = results(df, [Check("in_set", "s", values=("COMPLETE",))])[("in_set", "s")]
    assert (r["evaluated_count"], r["unexpected_count"]) == (3, 2)


def test_integer_sets_compare_as_text(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "flag smallint")
    r = results(df, [Check("in_set", "flag", values=("0", "1"))])[("in_set", "flag")]
    assert r["unexpected_count"] == 1


def test_missing_column_is_an_error_row_and_others_run(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    r = results(df, [Check("not_null", "nope"), Check("not_null", "id")])
    assert r[("not_null", "nope")]["error"] == "missing column"
    assert r[("not_null", "nope")]["success"] is False
    assert r[("not_null", "nope")]["unexpected_count"] is None
    assert r[("not_null", "id")]["success"] is True


def test_empty_table_passes_with_null_percent(spark):
    df = spark.createDataFrame([], "id bigint, x double")
    r = results(df, [Check("unique_rows", "id"), Check("between", "x", min_value=0.0), Check("not_null", "id")])
    assert all(row["success"] for row in r.values())
    assert r[("between", "x")]["unexpected_percent"] is None


def test_relationship_counts_child_rows(spark):
    child = spark.createDataFrame([(1,), (1,), (3,), (None,)], "pid bigint")
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    r = results(child, [Check("relationship", "pid", parent=parent, parent_column="id")])[("relationship", "pid")]
    assert (r["element_count"], r["evaluated_count"], r["unexpected_count"]) == (4, 3, 1)


def test_violation_details_ranks_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("OK",), (None,)], "s string")
    checks = [Check("in_set", "s", values=("OK",), rule_id=7), Check("not_null", "s", rule_id=8)]
    rows = [tuple(r) for r in violation_details(df, checks, top=2).orderBy("rule_id", "rank").collect()]
    assert rows == [(7, "s", 1, "a", 2), (7, "s", 2, "b", 1), (8, "s", 1, None, 1)]


def test_length_counts_characters(spark):
    # made-up descriptions: multi-byte letters count once each
    df = spark.createDataFrame([("é" * 100,), ("e" * 99,), (None,)], "d string")
    r = results(df, [Check("length", "d", min_value=100)])[("length", "d")]
    assert (r["evaluated_count"], r["unexpected_count"]) == (2, 1)
