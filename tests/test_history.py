"""The check-results store and its reports, on made-up run histories."""

import datetime as dt

from supplystar.quality import history

T0 = dt.datetime(2024, 1, 1)


def runs(spark, rows):
    return spark.createDataFrame(
        [
            (run, T0 + dt.timedelta(days=day, minutes=m), "staging_suite", "order_lines", check, "c", 10, bad, ok, err)
            for run, day, m, check, bad, ok, err in rows
        ],
        history.HISTORY_SCHEMA,
    )


def test_store_is_idempotent_and_keeps_pieces(spark, tmp_path):
    store = str(tmp_path / "store")
    first = runs(spark, [("r1", 0, 0, "not_null", 0, True, None), ("r1", 0, 0, "not_null", 0, True, None)])
    history.store_results(first, store)
    history.store_results(first, store)
    assert history.read_store(spark, store).count() == 1
    history.store_results(runs(spark, [("r1", 0, 1, "in_set", 2, False, None)]), store)
    history.store_results(runs(spark, [("r2", 1, 0, "in_set", 0, True, None)]), store)
    assert history.read_store(spark, store).count() == 3


def test_quality_summary_counts(spark):
    df = runs(spark, [
        ("r1", 0, 3, "a", 0, True, None),
        ("r1", 0, 1, "b", 1, False, None),
        ("r1", 0, 1, "b", 1, False, None),
        ("r1", 0, 2, "c", None, False, "missing column"),
    ])
    row = history.quality_summary(df).first()
    assert (row["checks"], row["passed"], row["failed"], row["errored"]) == (3, 1, 1, 1)
    assert row["run_time"] == T0 + dt.timedelta(minutes=1)


def test_failure_streak(spark):
    df = runs(spark, [
        ("r1", 0, 0, "a", 1, False, None),
        ("r2", 1, 0, "a", 0, True, None),
        ("r3", 2, 0, "a", 1, False, None),
        ("r4", 3, 0, "a", 1, False, None),
        ("r1", 0, 0, "b", 0, True, None),
        ("r2", 1, 0, "b", 1, False, None),
    ])
    got = {r["check_name"]: (r["runs"], r["failures"], r["last_failure"], r["current_streak"]) for r in history.check_failure_history(df).collect()}
    assert got["a"] == (4, 3, T0 + dt.timedelta(days=3), 2)
    assert got["b"] == (2, 1, T0 + dt.timedelta(days=1), 1)
