"""Lenient number parsing that gives NULL for junk instead of failing.

Spark's plain casts either throw (ANSI mode) or accept forms the feeds must reject, such as a
Java type suffix ('1d') or a hexadecimal float. The parsers below check the text against the
accepted form first and then use ``try_cast``, so they behave the same whatever the session's
error mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both forms end with the text: a plain '$' would also match before a final line separator.
# Optional sign, then digits with an optional '.' and further digits; at least a digit or a dot.
INT_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z"

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
DOUBLE_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings of the special double values, compared in lower case.
NAN_SPELLINGS = ["nan", "+nan", "-nan"]
POSITIVE_INFINITY_SPELLINGS = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY_SPELLINGS = ["-inf", "-infinity"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_int_form(text: Column | str) -> Column:
    """True when the trimmed text is a sign, digits and an optional fraction."""
    return _col(text).rlike(INT_FORM)


def lenient_int(text: Column | str) -> Column:
    """32-bit integer part of an already trimmed text, truncated toward zero, else NULL.

    '12.7' gives 12, '-12.7' gives -12, '.5' gives 0; '1e2', '0x10', '30,5', words and values
    outside the 32-bit range give NULL.
    """
    t = _col(text)
    # The form check guarantees one optional sign, so removing '+' and '-' leaves the digits.
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.translate(F.substring_index(t, ".", 1), "+-", "")
    return F.when(has_int_form(t), F.concat(sign, F.lit("0"), digits).try_cast("int"))


def lenient_double(text: Column | str) -> Column:
    """Double value of an already trimmed text, else NULL.

    Decimal or scientific notation with an optional sign; NaN and Infinity spellings give those
    values; comma decimals, words and empty text give NULL.
    """
    t = _col(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(DOUBLE_FORM), t.try_cast("double"))
        .when(low.isin(NAN_SPELLINGS), F.lit(float("nan")))
        .when(low.isin(POSITIVE_INFINITY_SPELLINGS), F.lit(float("inf")))
        .when(low.isin(NEGATIVE_INFINITY_SPELLINGS), F.lit(float("-inf")))
    )


def finite(number: Column) -> Column:
    """The number, or NULL if it is infinite or NaN."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)
