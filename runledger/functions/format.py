"""Formatting and rounding expressions for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, whatever the
    session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall_clock(ts))


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of an instant in UTC: 1 = Monday ... 7 = Sunday."""
    return F.pmod(F.dayofweek(utc_wall_clock(ts)) + 5, F.lit(7)) + 1


def rounded_mean(values: Column, scale: int = 2, precision: int = 12) -> Column:
    """Aggregate: exact mean of non-NULL decimals rounded half away from zero.

    Widening the input keeps the intermediate average at 16 places, so the
    final rounding sees the exact quotient (a plain ``round(avg(x), 2)``
    would round twice). NULL when there is no value.
    """
    return F.round(F.avg(values.cast("decimal(26,12)")), scale).cast(f"decimal({precision},{scale})")


def mean_of(total: Column, count: Column) -> Column:
    """Exact mean of ``count`` amounts that sum up to ``total`` hundredths (a
    whole number), rounded half away from zero to hundredths. NULL without amounts."""
    twice = 2 * count
    rounded = F.call_function("div", 2 * F.abs(total) + count, F.when(count > 0, twice))
    return (F.signum(total).cast("long") * rounded).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")


def format_run_time(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS+00:00``, with ``.ffffff`` before the offset when
    the fraction of the second is nonzero. Rendered in UTC."""
    micros_of_second = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.concat(F.lit("."), F.lpad(micros_of_second.cast("string"), 6, "0"))
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"),
            F.when(micros_of_second != 0, fraction).otherwise(F.lit("")),
            F.lit("+00:00"),
        ),
    )


def format_rate(rate: Column) -> Column:
    """A percentage with one decimal, rounded from its exact binary value
    (ties to even), then ``%``."""
    return F.concat(F.format_number(rate, 1), F.lit("%"))


def csv_field(value: Column) -> Column:
    """One CSV field: NULL and empty text as nothing; quoted (inner quotes
    doubled) only when it holds a comma, a double quote, CR or LF."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def mask_digits(text: Column) -> Column:
    """Replace every maximal run of ASCII digits by ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")
