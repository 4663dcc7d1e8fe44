"""Column functions: key text of doubles, hashed keys, calendar names, strict casts."""

import datetime as dt
import math
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from supplystar.functions import calendar, casts, keys


def shortest_text(x: float) -> str:
    """Reference rendering: shortest round-trip digits, exponent below 1e-4 or from 1e15."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    d = Decimal(repr(abs(x)))
    if d == 0:
        return sign + "0"
    digits = str(int("".join(map(str, d.as_tuple().digits)))).rstrip("0") or "0"
    exp10 = d.adjusted()
    if exp10 < -4 or exp10 >= 15:
        mant = digits[0] + ("." + digits[1:] if len(digits) > 1 else "")
        return f"{sign}{mant}e{'-' if exp10 < 0 else '+'}{abs(exp10):02d}"
    if exp10 >= 0:
        if len(digits) <= exp10 + 1:
            return sign + digits + "0" * (exp10 + 1 - len(digits))
        return sign + digits[: exp10 + 1] + "." + digits[exp10 + 1 :]
    return sign + "0." + "0" * (-exp10 - 1) + digits


FIXED = [725.0, 0.0005, 1e-05, 1e15, 46.51742911855216, -0.0, 0.0, 123456789.0, 1.5e300, 2.5e-100, -33.9, 1e16, 0.001, 2.848094538889218e-306, 5e-324]


def test_double_text_fixed_values(spark):
    df = spark.createDataFrame([(x,) for x in FIXED], "x double")
    got = [r[0] for r in df.select(keys.double_text(F.col("x"))).collect()]
    assert got == [shortest_text(x) for x in FIXED]
    assert got[:4] == ["725", "0.0005", "1e-05", "1e+15"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**64 - 1), min_size=200, max_size=200))
def test_double_text_matches_shortest_repr(spark, bits):
    values = [struct.unpack("d", struct.pack("Q", b))[0] for b in bits]
    # the promise of double_text covers magnitudes below 1e17
    values = [v for v in values if not math.isnan(v) and abs(v) < 1e17]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    staged = keys.with_double_texts(df, ["x"], prefix="t_")
    for x, text in staged.select("x", "t_x").collect():
        assert text == shortest_text(x), x


def test_known_keys(spark):
    df = spark.createDataFrame([("Standard Class", None, dt.date(2018, 5, 6))], "m string, s string, d date")
    row = df.select(keys.text_key(F.col("m")), keys.text_key(F.col("s")), keys.date_key(F.col("d"))).first()
    assert tuple(row) == (
        "54acba9d282b4353c08c43e6f1f5e3eb",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "02057040eee0709e083ec2e4da7c5f9f",
    )


def test_calendar_names_are_padded_and_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2018, 5, 6),)], "d date")
    row = df.select(
        calendar.day_of_week(F.col("d")), calendar.month_name(F.col("d")), calendar.day_name(F.col("d"))
    ).first()
    assert tuple(row) == (0, "May      ", "Sunday   ")


def test_time_layouts(spark):
    df = spark.createDataFrame(
        [("1/3/2018 2:56",), ("2018-01-03 02:56:00",), ("2018-01-03 02:56:00.000000",), ("2/30/2018 2:56",), ("x",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(casts.try_text_timestamp(F.col("t"))).collect()]
    assert got[0] == got[1] == got[2] == dt.datetime(2018, 1, 3, 2, 56)
    assert got[3:] == [None, None, None]


def test_strict_time_raises_on_impossible_date(spark):
    df = spark.createDataFrame([("2/30/2018 2:56",)], "t string")
    with pytest.raises(PySparkException):
        df.select(casts.to_timestamp_strict(F.col("t"), "order_date")).collect()


def test_numeric_conversions(spark):
    df = spark.createDataFrame([(1.005, 0.125, 3.5, 2.5)], "a double, r double, q double, h double")
    row = df.select(
        casts.to_decimal_strict(F.col("a"), 10, 2, "a"),
        casts.to_decimal_strict(F.col("r"), 3, 2, "r"),
        casts.to_whole_strict(F.col("q"), df.schema["q"].dataType, "int", "q"),
        casts.to_whole_strict(F.col("h"), df.schema["h"].dataType, "int", "h"),
    ).first()
    assert tuple(row) == (Decimal("1.01"), Decimal("0.13"), 4, 2)


def test_money_overflow_raises(spark):
    df = spark.createDataFrame([(100000.0,)], "s double")
    with pytest.raises(PySparkException):
        df.select(casts.to_decimal_strict(F.col("s"), 10, 5, "sales")).collect()


def test_whole_text_rejects_fractions(spark):
    df = spark.createDataFrame([("3",), ("3.0",), (" 7 ",)], "t string")
    got = [r[0] for r in df.select(casts.try_whole(F.col("t"), df.schema["t"].dataType, "int")).collect()]
    assert got == [3, None, 7]
