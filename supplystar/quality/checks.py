"""Declarative data-quality checks evaluated as Spark aggregations.

A :class:`Check` names a kind of rule and its column. :func:`evaluate` turns a
list of checks on one table into a result DataFrame with one row per check.
All row-level rules of a table (not-null, value sets, bounds, pair order,
patterns, lengths, time bounds) are fused into a single aggregation, so the
table is scanned once for all of them. Uniqueness and relationship rules
group by the key first (partial aggregation on the map side), so a hot key
costs one row per task in the shuffle.

Counting rules shared by every kind: ``element_count`` is all rows;
``evaluated_count`` the rows examined (all rows for not-null, non-NULL rows
otherwise); ``unexpected_percent`` is 100 * unexpected / evaluated, NULL when
nothing was evaluated; ``success`` is ``unexpected_count == 0``. A rule whose
column is missing yields an error row with NULL counts and does not stop the
other rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("suite", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("evaluated_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]
CHECK_COLUMNS = [
    "check_name",
    "column_name",
    "element_count",
    "evaluated_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]

ROW_KINDS = {"not_null", "in_set", "between", "not_future", "pair_order", "regex", "length"}
KEY_KINDS = {"unique_rows", "unique_values", "relationship"}
MISSING_COLUMN = "missing column"


@dataclass(frozen=True)
class Check:
    """One rule on one column.

    ``kind`` is one of not_null, unique_rows (every row of a repeated value
    counts), unique_values (each repeated value counts once), in_set,
    between, not_future, pair_order, regex, length, relationship.
    """

    kind: str
    column: str
    values: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    other: str | None = None
    or_equal: bool = False
    pattern: str | None = None
    as_of: dt.datetime | None = None
    parent: DataFrame | None = field(default=None, compare=False, hash=False)
    parent_column: str | None = None
    name: str | None = None
    rule_id: int | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    def columns(self) -> list[str]:
        return [self.column] + ([self.other] if self.kind == "pair_order" and self.other else [])


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def violation(check: Check, df: DataFrame) -> tuple[Column, Column]:
    """(evaluated, unexpected) row predicates of a row-level check."""
    c = F.col(f"`{check.column}`")
    if check.kind == "not_null":
        return F.lit(True), c.isNull()
    if check.kind == "in_set":
        text = c.cast("string")
        return c.isNotNull(), c.isNotNull() & ~text.isin(list(check.values or ()))
    if check.kind == "between":
        bad = F.lit(False)
        if check.min_value is not None:
            bad = bad | (c < F.lit(check.min_value))
        if check.max_value is not None:
            bad = bad | (c > F.lit(check.max_value))
        return c.isNotNull(), c.isNotNull() & bad
    if check.kind == "not_future":
        bound = F.lit(_midnight(check.as_of)).cast("timestamp_ntz")
        return c.isNotNull(), c.isNotNull() & (c > bound)
    if check.kind == "pair_order":
        o = F.col(f"`{check.other}`")
        bad = (c < o) if check.or_equal else (c <= o)
        return c.isNotNull() | o.isNotNull(), c.isNotNull() & o.isNotNull() & bad
    if check.kind == "regex":
        return c.isNotNull(), c.isNotNull() & ~c.cast("string").rlike(check.pattern or "")
    if check.kind == "length":
        n = F.char_length(c.cast("string"))
        bad = F.lit(False)
        if check.min_value is not None:
            bad = bad | (n < F.lit(int(check.min_value)))
        if check.max_value is not None:
            bad = bad | (n > F.lit(int(check.max_value)))
        return c.isNotNull(), c.isNotNull() & bad
    raise ValueError(f"not a row-level check: {check.kind}")


def _midnight(as_of: dt.date | dt.datetime | None) -> str:
    if as_of is None:
        raise ValueError("a not_future check needs as_of")
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return f"{day.isoformat()} 00:00:00"


def _result_row(
    check: Check, suite: str | None, table: str | None, element: Column, evaluated: Column, unexpected: Column
) -> Column:
    percent = F.when(evaluated > 0, F.lit(100.0) * unexpected / evaluated)
    return F.struct(
        F.lit(check.rule_id).cast("bigint").alias("rule_id"),
        F.lit(suite).cast("string").alias("suite"),
        F.lit(table).cast("string").alias("table_name"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        element.cast("bigint").alias("element_count"),
        evaluated.cast("bigint").alias("evaluated_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        (unexpected == 0).alias("success"),
        F.lit(None).cast("string").alias("error"),
    )


def _row_checks(df: DataFrame, checks: Sequence[Check], suite: str | None, table: str | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, chk in enumerate(checks):
        ev, bad = violation(chk, df)
        aggs.append(_count_if(ev).alias(f"__ev{i}"))
        aggs.append(_count_if(bad).alias(f"__bad{i}"))
    counts = df.agg(*aggs)
    rows = [
        _result_row(chk, suite, table, F.col("__rows"), F.col(f"__ev{i}"), F.col(f"__bad{i}"))
        for i, chk in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _key_checks(df: DataFrame, column: str, checks: Sequence[Check], suite: str | None, table: str | None) -> DataFrame:
    """Uniqueness (and not-null) checks of one column from one grouping by it."""
    key = F.col(f"`{column}`")
    groups = df.groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    present = F.col("__k").isNotNull()
    repeated = present & (F.col("__n") > 1)
    counts = groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("e"),
        F.coalesce(F.sum(F.when(present, F.col("__n")).otherwise(0)), F.lit(0)).alias("v"),
        F.coalesce(F.sum(F.when(~present, F.col("__n")).otherwise(0)), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(repeated, F.col("__n")).otherwise(0)), F.lit(0)).alias("rows"),
        _count_if(repeated).alias("values"),
    )
    results = []
    for chk in checks:
        if chk.kind == "not_null":
            results.append(_result_row(chk, suite, table, F.col("e"), F.col("e"), F.col("nulls")))
        elif chk.kind == "unique_rows":
            results.append(_result_row(chk, suite, table, F.col("e"), F.col("v"), F.col("rows")))
        else:
            results.append(_result_row(chk, suite, table, F.col("e"), F.col("v"), F.col("values")))
    return counts.select(F.inline(F.array(*results)))


def _relationship_check(df: DataFrame, chk: Check, suite: str | None, table: str | None) -> DataFrame:
    if chk.parent is None or chk.parent_column is None:
        raise ValueError("a relationship check needs parent and parent_column")
    children = df.groupBy(F.col(f"`{chk.column}`").alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    parents = (
        chk.parent.select(F.col(f"`{chk.parent_column}`").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    )
    joined = children.join(parents, F.col("__k") == F.col("__p"), "left")
    orphan = F.col("__k").isNotNull() & F.col("__p").isNull()
    counts = joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("e"),
        F.coalesce(F.sum(F.when(F.col("__k").isNotNull(), F.col("__n")).otherwise(0)), F.lit(0)).alias("v"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n")).otherwise(0)), F.lit(0)).alias("u"),
    )
    return counts.select(F.inline(F.array(_result_row(chk, suite, table, F.col("e"), F.col("v"), F.col("u")))))


def _error_rows(spark: SparkSession, checks: Sequence[Check], suite: str | None, table: str | None) -> DataFrame:
    data = [
        (c.rule_id, suite, table, c.check_name, c.column, None, None, None, None, False, MISSING_COLUMN)
        for c in checks
    ]
    return spark.createDataFrame(data, RESULT_SCHEMA)


def evaluate(
    df: DataFrame, checks: Sequence[Check], suite: str | None = None, table: str | None = None
) -> DataFrame:
    """Evaluate ``checks`` on ``df``: one result row per check, in RESULT_SCHEMA."""
    spark = df.sparkSession
    present = set(df.columns)
    missing = [c for c in checks if any(col not in present for col in c.columns())]
    runnable = [c for c in checks if all(col in present for col in c.columns())]
    parts: list[DataFrame] = []
    # columns with a uniqueness check are grouped once; their not-null checks ride along
    unique_cols = {c.column for c in runnable if c.kind in ("unique_rows", "unique_values")}
    keyed = [c for c in runnable if c.column in unique_cols and c.kind in ("unique_rows", "unique_values", "not_null")]
    row_checks = [c for c in runnable if c.kind in ROW_KINDS and c not in keyed]
    if row_checks:
        parts.append(_row_checks(df, row_checks, suite, table))
    for column in sorted(unique_cols):
        parts.append(_key_checks(df, column, [c for c in keyed if c.column == column], suite, table))
    for chk in runnable:
        if chk.kind == "relationship":
            parts.append(_relationship_check(df, chk, suite, table))
        elif chk.kind not in ROW_KINDS and chk.kind not in ("unique_rows", "unique_values"):
            raise ValueError(f"unknown check kind: {chk.kind}")
    if missing:
        parts.append(_error_rows(spark, missing, suite, table))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts).select(*RESULT_COLUMNS)


def check_columns(results: DataFrame) -> DataFrame:
    """The per-check view of results, without suite bookkeeping."""
    return results.select(*CHECK_COLUMNS)


def column_types(df: DataFrame, expected: dict[str, T.DataType]) -> DataFrame:
    """One row per expected column: its expected and actual Spark type names.

    Reads only the schema, never the data. A missing column has a NULL
    actual type and fails.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, dtype in expected.items():
        actual = schema[name].simpleString() if name in schema else None
        rows.append((name, dtype.simpleString(), actual, actual == dtype.simpleString()))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, success boolean"
    )
