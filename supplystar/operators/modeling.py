"""Generic modelling operators over DataFrames.

These know nothing about supply chains: strict retyping, exact-row
deduplication, collapse-by-max and keyed dimensions. Each is a thin,
declarative composition so Catalyst keeps full freedom to push filters into
the scan, prune columns and pick join strategies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.functions import casts


def try_convert_column(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Conversion of one column from ``source`` to ``target``; NULL when a value does not convert."""
    if source == target:
        return c
    if isinstance(target, T.TimestampNTZType):
        return casts.try_text_timestamp(c) if isinstance(source, T.StringType) else c.try_cast(target)
    if isinstance(target, T.DecimalType):
        return casts.try_decimal(c, target.precision, target.scale)
    if isinstance(target, (T.IntegerType, T.ShortType, T.LongType, T.ByteType)):
        return casts.try_whole(c, source, target.simpleString())
    if isinstance(target, T.DoubleType):
        return casts.try_double(c)
    return c.try_cast(target)


def retype_columns(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Convert the named columns, keeping column order.

    A value that does not convert raises when the job runs, so nothing
    downstream (in particular a table write) can commit a partially typed
    result. Conversions run in one projection and the checks in a second
    one over its results, which keeps each generated method small enough
    for whole-stage code generation.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns to retype are absent: {missing}")
    schema = {f.name: f.dataType for f in df.schema.fields}
    converted = df.select(
        "*",
        *[
            try_convert_column(F.col(f"`{name}`"), schema[name], types[name]).alias(f"__converted_{name}")
            for name in types
        ],
    )
    return converted.select(
        *[
            casts.strict(F.col(f"__converted_{name}"), F.col(f"`{name}`"), name).alias(name)
            if name in types
            else F.col(f"`{name}`")
            for name in df.columns
        ]
    )


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all selected columns, NULLs equal; conflicting rows all stay."""
    return (df.select(*cols) if cols else df).distinct()


def collapse_by_max(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key, each attribute independently its maximum.

    ``max`` skips NULLs and compares text by UTF-8 bytes. Taking the maximum
    of text sorts its input, so repeated rows are dropped first, by hash and
    on the map side: what is shuffled and sorted grows with the different
    rows, and a hot key costs no more than its different rows.
    """
    return (
        df.where(F.col(key).isNotNull())
        .select(key, *cols)
        .distinct()
        .groupBy(key)
        .agg(*[F.max(c).alias(c) for c in cols])
    )


def keyed_dimension(
    df: DataFrame,
    label: str,
    key_name: str,
    key_fn: Callable[[Column], Column],
    keep_null: bool,
    label_name: str | None = None,
) -> DataFrame:
    """Distinct labels with a hashed key, with or without a NULL member."""
    base = df.select(F.col(label).alias(label_name or label))
    if not keep_null:
        base = base.where(F.col(label_name or label).isNotNull())
    base = base.distinct()
    return base.select(key_fn(F.col(label_name or label)).alias(key_name), label_name or label)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by column name without duplicates."""
    return a.unionByName(b).distinct()
