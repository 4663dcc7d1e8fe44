"""Calendar attributes of a day, as the date dimension presents them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and weekday names are right-padded with blanks to this width, the
# width of the longest English name ('September', 'Wednesday').
NAME_WIDTH = 9


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970 as a wall clock counts them: no time zone, no clock changes."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)
    return F.unix_date(ts.cast("date")).cast("bigint") * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")


def start_of_hour(ts: Column) -> Column:
    """The time without zone at which the hour of ``ts`` began."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def year(d: Column) -> Column:
    return F.year(d)


def quarter(d: Column) -> Column:
    return F.quarter(d)


def month_number(d: Column) -> Column:
    return F.month(d)


def day_of_month(d: Column) -> Column:
    return F.dayofmonth(d)


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(d) - 1


def month_name(d: Column, pad: bool = True) -> Column:
    """English month name, blank-padded to nine characters unless ``pad`` is False."""
    name = F.date_format(d, "MMMM")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_name(d: Column, pad: bool = True) -> Column:
    """English weekday name, blank-padded to nine characters unless ``pad`` is False."""
    name = F.date_format(d, "EEEE")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def days_variance(real: Column, scheduled: Column) -> Column:
    """Real minus scheduled shipping days; positive means late."""
    return (real - scheduled).cast("int")


def unit_measure() -> Column:
    """Constant 1 per row, summed to count orders."""
    return F.lit(1).cast("int")
