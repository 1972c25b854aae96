"""Number formatting and exact rounding of raw double measures.

Raw measures arrive as doubles. Two conversions matter:

* ``number_text`` prints a double as its shortest decimal text that reads back
  as the same double, always positional and with at least one digit after the
  point (``25.0``, ``-0.04``, ``40.04``, ``10000000.0``, ``0.0005``). Spark's
  own double-to-string cast already yields the shortest digits but switches to
  ``1.0E7`` style outside [1e-3, 1e7); the exponent form is rewritten here with
  string functions so the whole expression stays in codegen.
* ``to_tenths`` rounds half away from zero to one decimal, starting from that
  shortest text (so ``0.14999999999999997`` gives ``0.1`` and ``27.25`` gives
  ``27.3``), and yields null when the result does not fit the stored precision.
  Spark's double-to-decimal cast is defined on the shortest text and rounds
  half up, which is exactly this rule.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType


def number_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, in positional notation."""
    s = value.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    raw_digits = F.regexp_replace(mantissa, r"[-.]", "")
    trimmed = F.regexp_replace(raw_digits, "0+$", "")
    digits = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    n = F.length(digits)
    # Digits before the decimal point once the exponent is applied.
    point = exponent + 1
    body = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."),
                            digits.substr(point + 1, F.lit(1_000_000))))
    )
    sci = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(value.isNull(), F.lit(None).cast("string")) \
        .when(s.contains("E"), sci).otherwise(s)


def to_tenths(value: Column, precision: int) -> Column:
    """Half-up rounding to one decimal as ``decimal(precision, 1)``; null if it does not fit."""
    return value.try_cast(DecimalType(precision, 1))


def fits(value: Column, precision: int) -> Column:
    """True when a non-null double, rounded to tenths, fits ``decimal(precision, 1)``."""
    return value.isNull() | value.try_cast(DecimalType(precision, 1)).isNotNull()


def is_missing(value: Column) -> Column:
    """A measure is missing when null or NaN; zero is a value."""
    return value.isNull() | F.isnan(value)
