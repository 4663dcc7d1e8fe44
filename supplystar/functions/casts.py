"""Strict column conversions for typing raw extracts.

Every converter returns a Column that either holds the converted value or,
when a non-NULL input cannot be converted, raises an error at execution time.
The failure aborts the whole Spark job, which is what makes retyping
all-or-nothing: a write of the converted table never commits partial output.

The ``try_*`` twins return NULL instead of raising; the CSV ingest uses them
to route unreadable records to quarantine rather than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text layouts for order and shipping times: month-first with
# unpadded month, day and hour ('1/17/2024 1:44', optional seconds) and ISO
# ('2024-01-17 01:44:00', optionally with up to six fractional digits).
MONTH_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"


def _fail(raw: Column, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), raw.cast("string")))


def strict(converted: Column, raw: Column, what: str) -> Column:
    """Return ``converted``, raising when ``raw`` is non-NULL but did not convert."""
    return F.when(raw.isNotNull() & converted.isNull(), _fail(raw, what)).otherwise(converted)


def try_text_timestamp(text: Column) -> Column:
    """Parse order-time text into ``timestamp_ntz``; NULL when no layout fits.

    Impossible calendar values such as February 30 give NULL as well. The
    parse is done from the digits, so no session time zone is involved and a
    wall-clock time never shifts.
    """
    s = F.trim(text)
    # one-character separator: the split needs no regular expression
    parts = F.split(F.translate(s, "-/:", "   "), " ")
    month_first = s.rlike(MONTH_FIRST_PATTERN)
    iso = s.rlike(ISO_PATTERN)

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    year = F.when(month_first, part(3)).when(iso, part(1))
    month = F.when(month_first, part(1)).when(iso, part(2))
    day = F.when(month_first, part(2)).when(iso, part(3))
    hour = part(4)
    minute = part(5)
    second = F.coalesce(F.try_element_at(parts, F.lit(6)).try_cast(T.DecimalType(8, 6)), F.lit(0))
    return F.when(
        month_first | iso,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def try_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round to ``decimal(precision, scale)`` half away from zero; NULL on overflow."""
    return value.try_cast(T.DecimalType(precision, scale))


def try_whole(value: Column, source: T.DataType, target: str) -> Column:
    """Integer conversion: integral sources range-checked, floats rounded half to
    even, text only when it is all digits (so '3.0' does not convert)."""
    if isinstance(source, T.StringType):
        txt = F.trim(value)
        return F.when(txt.rlike(WHOLE_NUMBER_PATTERN), txt.try_cast("decimal(38,0)")).try_cast(target)
    if isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.bround(value, 0).try_cast(target)
    return value.try_cast(target)


def try_double(value: Column) -> Column:
    return value.try_cast("double")


def to_timestamp_strict(text: Column, what: str) -> Column:
    return strict(try_text_timestamp(text), text, what)


def to_decimal_strict(value: Column, precision: int, scale: int, what: str) -> Column:
    return strict(try_decimal(value, precision, scale), value, what)


def to_whole_strict(value: Column, source: T.DataType, target: str, what: str) -> Column:
    return strict(try_whole(value, source, target), value, what)


def to_double_strict(value: Column, what: str) -> Column:
    return strict(try_double(value), value, what)


def cast_date(ts: Column) -> Column:
    """Calendar day of a timestamp."""
    return ts.cast("date")
