"""Hashed surrogate keys.

Keys are the lower-case hex MD5 of the key fields rendered as text and joined
with '-'. A NULL field is replaced by a marker before hashing, so NULLs hash to
a stable value instead of vanishing from the joined text. All of it is
built-in Spark expressions, so keys are computed inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker hashed in place of a NULL field when no per-column marker is given.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Markers for the eight location fields, in key order.
LOCATION_NULL_MARKERS = (
    ("order_zipcode", "NULL_ZIP"),
    ("order_city", "NULL_CITY"),
    ("order_state", "NULL_STATE"),
    ("order_country", "NULL_COUNTRY"),
    ("order_region", "NULL_REGION"),
    ("market", "NULL_MARKET"),
    ("latitude", "NULL_LAT"),
    ("longitude", "NULL_LONG"),
)

# A double rendered in scientific form: sign, one digit, fraction, exponent.
_SCIENTIFIC = r"^(-?)(\d)(?:\.(\d+))?[eE]([+-]?\d+)$"
_FINITE = r"^-?\d"


def _significant_digits(s: Column) -> Column:
    """Number of significant digits in Spark's text of a double."""
    mantissa = F.regexp_replace(F.regexp_extract(s, r"^-?([0-9]+(?:\.[0-9]+)?)", 1), r"\.", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, r"^0+", ""), r"0+$", ""))


def _with_precision(x: Column, digits: Column) -> Column:
    """``x`` in scientific form with ``digits`` significant digits."""
    fmt = F.concat(F.lit("%."), F.greatest(digits - 1, F.lit(0)).cast("string"), F.lit("e"))
    return F.call_function("format_string", fmt, x)


def _shortest_scientific(x: Column, n: Column, shorter2: Column, shorter1: Column) -> Column:
    """The shortest scientific text of ``x`` that reads back to ``x``.

    Spark's text has at most one or two digits more than needed (the JVM's
    double printing is not always minimal), so the two shorter candidates
    are tried first and kept when they read back to the same double.
    """
    return (
        F.when((n >= 3) & (shorter2.try_cast("double") == x), shorter2)
        .when((n >= 2) & (shorter1.try_cast("double") == x), shorter1)
        .otherwise(_with_precision(x, F.greatest(n, F.lit(1))))
    )


def _double_text_parts(x: Column, s: Column, sci: Column) -> list[tuple[str, Column]]:
    return [
        ("finite", s.rlike(_FINITE)),
        ("zero", x == 0),
        ("sign", F.regexp_extract(sci, _SCIENTIFIC, 1)),
        ("lead", F.regexp_extract(sci, _SCIENTIFIC, 2)),
        ("frac", F.regexp_replace(F.regexp_extract(sci, _SCIENTIFIC, 3), r"0+$", "")),
        ("exp", F.regexp_extract(sci, _SCIENTIFIC, 4)),
    ]


def _double_text_final(
    s: Column, finite: Column, zero: Column, sign: Column, lead: Column, frac: Column, exp_txt: Column
) -> Column:
    e = exp_txt.try_cast("int")
    nfrac = F.length(frac)
    exponent_form = F.concat(
        sign,
        lead,
        F.when(nfrac > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string"))).otherwise(F.abs(e).cast("string")),
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), lead, frac)
    large = F.when(nfrac <= e, F.concat(sign, lead, frac, F.repeat(F.lit("0"), e - nfrac))).otherwise(
        F.concat(sign, lead, F.substring(frac, F.lit(1), e), F.lit("."), F.substring(frac, e + 1, F.lit(1 << 20)))
    )
    laid_out = F.when((e < -4) | (e >= 15), exponent_form).when(e < 0, small).otherwise(large)
    return (
        F.when(~finite, s)
        .when(zero, F.when(s.startswith("-"), F.lit("-0")).otherwise(F.lit("0")))
        .otherwise(laid_out)
    )


def double_text(x: Column) -> Column:
    """Render a double as the shortest text that reads back to the same value.

    Whole numbers lose the trailing '.0' (725), magnitudes whose decimal
    exponent is below -4 or at least 15 use an exponent of at least two
    digits (1e-05, 1e+15), the rest is positional (0.0005, 46.51742911855216).
    NaN and infinities keep Spark's spelling. Checked against Python's
    shortest round-trip text on random doubles below 1e17 in magnitude; above
    that the JVM may pick a different last digit among equally short texts.

    For many columns at once prefer :func:`with_double_texts`, which stages
    the work in projections and keeps generated code small.
    """
    s = x.cast("string")
    n = _significant_digits(s)
    sci = _shortest_scientific(x, n, _with_precision(x, n - 2), _with_precision(x, n - 1))
    parts = dict(_double_text_parts(x, s, sci))
    return _double_text_final(
        s, parts["finite"], parts["zero"], parts["sign"], parts["lead"], parts["frac"], parts["exp"]
    )


def with_double_texts(df: DataFrame, cols: Sequence[str], prefix: str = "__text_") -> DataFrame:
    """Add ``prefix + col`` holding :func:`double_text` of each column.

    The rendering runs as a chain of projections so each intermediate, above
    all each formatted number, is computed once per row.
    """

    def step(name: str, c: str) -> Column:
        return F.col(f"{prefix}{c}__{name}")

    steps = [
        lambda c: [("s", F.col(c).cast("string"))],
        lambda c: [("n", _significant_digits(step("s", c)))],
        lambda c: [(f"shorter{k}", _with_precision(F.col(c), step("n", c) - k)) for k in (2, 1)],
        lambda c: [("sci", _shortest_scientific(F.col(c), *[step(k, c) for k in ("n", "shorter2", "shorter1")]))],
        lambda c: _double_text_parts(F.col(c), step("s", c), step("sci", c)),
    ]
    tmp = df
    for named in steps:
        tmp = tmp.select("*", *[value.alias(f"{prefix}{c}__{name}") for c in cols for name, value in named(c)])
    finals = [
        _double_text_final(
            *[F.col(f"{prefix}{c}__{k}") for k in ("s", "finite", "zero", "sign", "lead", "frac", "exp")]
        ).alias(f"{prefix}{c}")
        for c in cols
    ]
    return tmp.select(*[F.col(f"`{c}`") for c in df.columns], *finals)


def surrogate_key(fields: Sequence[Column]) -> Column:
    """MD5 of the fields' text joined by '-', NULLs replaced by the generic marker."""
    return F.md5(F.concat_ws("-", *[F.coalesce(f.cast("string"), F.lit(NULL_MARKER)) for f in fields]))


def text_key(c: Column) -> Column:
    """Key of a single text label: MD5 of the text, the marker's MD5 for NULL."""
    return surrogate_key([c])


def with_location_key(df: DataFrame, out: str = "location_id") -> DataFrame:
    """Add the location key over the eight location fields of ``df``.

    Each field is rendered as text (doubles by :func:`double_text`), a NULL
    becomes its field's marker, and the parts are joined by '-' and hashed.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    doubles = [n for n, _ in LOCATION_NULL_MARKERS if isinstance(types[n], (T.DoubleType, T.FloatType))]
    staged = with_double_texts(df, doubles, prefix="__loc_")
    parts = [
        F.coalesce(F.col(f"__loc_{n}") if n in doubles else F.col(n).cast("string"), F.lit(marker))
        for n, marker in LOCATION_NULL_MARKERS
    ]
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], F.md5(F.concat_ws("-", *parts)).alias(out))


def date_key(d: Column) -> Column:
    """MD5 of the day as 'yyyy-MM-dd'."""
    return F.md5(F.date_format(d, "yyyy-MM-dd"))
