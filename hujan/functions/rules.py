"""Validation and plausibility rules for raw readings, as column expressions.

A raw reading is rejected by the first failing rule, checked in this order:

1. a measure is missing (null or NaN), tested for ``temp_max_c``,
   ``temp_min_c``, ``temp_mean_c``, ``rainfall_mm`` in that order;
2. the minimum exceeds the maximum (equal passes; the mean is never compared);
3. rainfall is negative (zero passes; there is no upper bound).

Station and date are not checked here; loads check them separately because
they decide whether a batch can be stored, not whether a reading is plausible.
Valid readings may also carry soft warnings when the maximum temperature is
unusually high or low; warnings never reject.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hujan.functions.numbers import is_missing, number_text
from hujan.schemas import MEASURES

HIGH_TEMP_C = 40.0
LOW_TEMP_C = 15.0

# Short rule names used when counting rejections, in rule order.
RULE_NAMES = {
    "temp_max_c": "missing temp_max_c",
    "temp_min_c": "missing temp_min_c",
    "temp_mean_c": "missing temp_mean_c",
    "rainfall_mm": "missing rainfall_mm",
    "order": "min above max",
    "negative": "negative rainfall",
    "valid": "valid",
}


def _c(name: str) -> Column:
    return F.col(name)


def is_valid() -> Column:
    """True when no rule fails. Cheaper than building the message."""
    ok = None
    for m in MEASURES:
        cond = ~is_missing(_c(m))
        ok = cond if ok is None else ok & cond
    return ok & ~(_c("temp_min_c") > _c("temp_max_c")) & ~(_c("rainfall_mm") < 0)


def missing_reason() -> Column:
    """``missing value for F`` for the first missing measure, else null."""
    return F.coalesce(*[F.when(is_missing(_c(m)), F.lit(f"missing value for {m}")) for m in MEASURES])


def order_reason() -> Column:
    """``temp_min_c (MIN) > temp_max_c (MAX)`` when the minimum exceeds the maximum, else null."""
    return F.when(
        _c("temp_min_c") > _c("temp_max_c"),
        F.concat(F.lit("temp_min_c ("), number_text(_c("temp_min_c")),
                 F.lit(") > temp_max_c ("), number_text(_c("temp_max_c")), F.lit(")")))


def negative_reason() -> Column:
    """``negative rainfall_mm (R)`` when rainfall is below zero, else null."""
    return F.when(_c("rainfall_mm") < 0,
                  F.concat(F.lit("negative rainfall_mm ("), number_text(_c("rainfall_mm")), F.lit(")")))


def reason() -> Column:
    """Message of the first failing rule, or null for a valid reading."""
    missing = [F.when(is_missing(_c(m)), F.lit(f"missing value for {m}")) for m in MEASURES]
    return F.coalesce(*missing, order_reason(), negative_reason())


def rule() -> Column:
    """Short name of the first failing rule, or ``valid``."""
    checks = [F.when(is_missing(_c(m)), F.lit(RULE_NAMES[m])) for m in MEASURES]
    checks.append(F.when(_c("temp_min_c") > _c("temp_max_c"), F.lit(RULE_NAMES["order"])))
    checks.append(F.when(_c("rainfall_mm") < 0, F.lit(RULE_NAMES["negative"])))
    return F.coalesce(*checks, F.lit(RULE_NAMES["valid"]))


def warnings(high: float = HIGH_TEMP_C, low: float = LOW_TEMP_C) -> Column:
    """Soft warnings of a valid reading; both tests are strict and both use the maximum."""
    t = _c("temp_max_c")
    return F.array_compact(F.array(
        F.when(t > F.lit(high), F.concat(F.lit("unusually high temp_max_c ("), number_text(t), F.lit(")"))),
        F.when(t < F.lit(low), F.concat(F.lit("unusually low temp_max_c ("), number_text(t), F.lit(")"))),
    ))


def warning_line(warning: Column) -> Column:
    """Log line of one warning, naming station and day exactly as sent."""
    return F.concat(F.lit("WARNING: "), _c("city_name"), F.lit(" "), _c("reading_date"),
                    F.lit(": "), warning)
