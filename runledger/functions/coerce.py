"""Coercion of loosely typed JSON values into run-table types.

Each coercion takes a :class:`~runledger.functions.json.JsonValue` and
returns ``(value, violated)``: the typed value (NULL when it
cannot be used) and a boolean Column that is true when the input must make
the row unstorable (an unparseable time, an out-of-range number). A value
that is merely unusable, such as the text ``"abc"`` for a number, gives
NULL without a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.functions import json as J

# A plain decimal number: sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An integer written as text.
PLAIN_INTEGER = r"^[+-]?\d+$"
# Spellings of infinity accepted in numeric text (compared lower-cased).
INFINITY_WORDS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]
# ISO date-time: date, 'T' or space, hours and minutes, optional seconds and
# fraction, optional offset.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?$"
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def coerce_text(value: J.JsonValue) -> tuple[Column, Column]:
    """Text unchanged and untrimmed; other JSON values become their JSON text."""
    return J.text_or_json(value), F.lit(False)


def parse_utc_timestamp(text: Column) -> Column:
    """ISO date-time text to a timestamp instant, independent of the session
    time zone: naive text is taken as UTC, an offset keeps its instant."""
    # The pattern is the costly part, so it runs once; a final line end passes it.
    ended = F.rtrim(text, F.lit("\r\n\u0085\u2028\u2029"))
    zoned = F.substring(ended, 17, 24).rlike("[Z+-]")
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(F.when(zoned, ended).otherwise(F.concat(ended, F.lit("+00:00")))))


def coerce_timestamp(value: J.JsonValue) -> tuple[Column, Column]:
    """ISO date-time text to a UTC instant. Any other present value (other
    text, numbers such as epoch seconds) gives NULL and a violation."""
    parsed = F.when(J.is_text(value), parse_utc_timestamp(value.raw))
    violated = J.is_present(value) & parsed.isNull()
    return parsed, violated


def coerce_decimal(value: J.JsonValue, precision: int, scale: int) -> tuple[Column, Column]:
    """A JSON number or text of one plain decimal number, rounded half away
    from zero from its shortest decimal form to ``scale`` places.

    NaN and unusable text give NULL. Infinity or a magnitude that does not
    fit ``decimal(precision, scale)`` gives NULL and a violation.
    """
    dtype = T.DecimalType(precision, scale)
    bound = float(10 ** (precision - scale))
    text = J.number_text(value)
    plain = text.rlike(PLAIN_NUMBER)
    infinite = F.lower(text).isin(INFINITY_WORDS) | (
        J.is_number(value) & F.lower(text).isin(["infinity", "-infinity"])
    )
    as_decimal = text.try_cast(dtype)
    too_big = plain & ((F.abs(text.try_cast("double")) >= F.lit(bound)) | as_decimal.isNull())
    violated = F.coalesce(infinite | too_big, F.lit(False))
    result = F.when(plain & ~violated, as_decimal)
    return result, violated


def coerce_int(value: J.JsonValue) -> tuple[Column, Column]:
    """A JSON number truncated toward zero, or integer text (outer blanks
    allowed). Fractional text gives NULL; values beyond 32 bits give NULL and
    a violation."""
    number = F.when(J.is_number(value), value.raw.try_cast("double"))
    text = J.number_text(value)
    whole = F.when(J.is_text(value) & text.rlike(PLAIN_INTEGER), text.try_cast("decimal(38,0)"))
    # Truncation toward zero keeps a number in range when it lies strictly
    # between the 32-bit bounds widened by one.
    number_ok = (number > F.lit(INT32_MIN - 1.0)) & (number < F.lit(INT32_MAX + 1.0))
    whole_ok = (whole >= F.lit(INT32_MIN)) & (whole <= F.lit(INT32_MAX))
    result = F.when(number_ok, number.cast("int")).when(whole_ok, whole.cast("int"))
    violated = F.coalesce(
        (number.isNotNull() & ~number_ok) | (J.is_text(value) & text.rlike(PLAIN_INTEGER) & ~F.coalesce(whole_ok, F.lit(False))),
        F.lit(False),
    )
    return result, violated
