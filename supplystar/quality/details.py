"""The rows behind failed checks: the commonest offending values per rule.

All row-level rules are evaluated in one scan: each row yields the
(rule, value) pairs it violates, which are counted with partial
aggregation. Uniqueness rules count repeated values by grouping on the
column. The top values per rule come from a salted top-k, so a rule that
fails on every row does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.operators.ordering import top_k_per_group
from supplystar.quality.checks import ROW_KINDS, Check, violation

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def render(c: Column, dtype: T.DataType) -> Column:
    """A value as text; times as 'yyyy-MM-dd HH:mm:ss'."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring(c.cast("string"), 1, len(TIME_TEXT))
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TIME_TEXT)
    return c.cast("string")


def offending_values(df: DataFrame, checks: list[Check]) -> DataFrame:
    """(rule_id, column_name, bad_value, value_count) for every rule with violations."""
    types = {f.name: f.dataType for f in df.schema.fields}
    runnable = [c for c in checks if all(col in types for col in c.columns())]
    parts = []
    row_rules = [c for c in runnable if c.kind in ROW_KINDS]
    if row_rules:
        hits = []
        for chk in row_rules:
            _, bad = violation(chk, df)
            value = F.lit(None).cast("string") if chk.kind == "not_null" else render(F.col(chk.column), types[chk.column])
            hits.append(
                F.when(
                    F.coalesce(bad, F.lit(False)),
                    F.struct(F.lit(chk.rule_id).cast("bigint").alias("rule_id"), F.lit(chk.column).alias("column_name"), value.alias("bad_value")),
                )
            )
        exploded = df.select(F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h")).select("h.*")
        parts.append(exploded.groupBy("rule_id", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("value_count")))
    for chk in runnable:
        if chk.kind in ("unique_rows", "unique_values"):
            c = F.col(chk.column)
            repeated = df.where(c.isNotNull()).groupBy(c.alias("__v")).agg(F.count(F.lit(1)).alias("value_count"))
            parts.append(
                repeated.where(F.col("value_count") > 1).select(
                    F.lit(chk.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(chk.column).alias("column_name"),
                    render(F.col("__v"), types[chk.column]).alias("bad_value"),
                    "value_count",
                )
            )
    if not parts:
        return df.sparkSession.createDataFrame([], "rule_id bigint, column_name string, bad_value string, value_count bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def violation_details(df: DataFrame, checks: list[Check], top: int = 20) -> DataFrame:
    """The ``top`` commonest offending values of each failed rule, ranked.

    Ties in count go to the smaller text, NULL first.
    """
    values = offending_values(df, checks)
    ranked = top_k_per_group(
        values,
        ["rule_id"],
        [F.col("value_count").desc(), F.col("bad_value").asc_nulls_first()],
        top,
        salt_col="bad_value",
    )
    return ranked.select("rule_id", "column_name", F.col("rank").cast("int"), "bad_value", "value_count")
