"""Column profiles: what a table holds, as a basis for writing checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketches of this many (as a power of two) numbers count distinct values with a standard error of about 1%.
SKETCH_SIZE = 13
RANGES = {
    "min_number": "double", "max_number": "double", "mean_number": "double", "min_time": "timestamp_ntz",
    "max_time": "timestamp_ntz", "min_length": "int", "max_length": "int",
}


def _ranges(c: Column, data_type: T.DataType) -> dict[str, Column]:
    if isinstance(data_type, T.NumericType):
        return {"min_number": F.min(c), "max_number": F.max(c), "mean_number": F.avg(c.cast("double"))}
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return {"min_time": F.min(c), "max_time": F.max(c)}
    if isinstance(data_type, T.StringType):
        return {"min_length": F.min(F.char_length(c)), "max_length": F.max(F.char_length(c))}
    return {}


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, NULLs, distinct values (estimated) and range.

    Numbers have a smallest, largest and mean value, times a first and last
    one, texts a least and greatest length in code points; what does not apply
    or has no value is NULL. All columns are read in one scan, and only
    their sketches are shuffled.
    """
    measured, rows = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        # hashes, as sketches take few types
        sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_SIZE))
        found = {"null_count": F.count_if(c.isNull()), "distinct_count": F.hll_sketch_estimate(sketch)}
        found |= _ranges(c, field.dataType)
        measured += [value.alias(f"{i}_{name}") for name, value in found.items()]
        types = {"null_count": "bigint", "distinct_count": "bigint", **RANGES}
        values = [(F.col(f"{i}_{name}") if name in found else F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"), *values))
    return df.agg(*measured).select(F.inline(F.array(*rows)))
