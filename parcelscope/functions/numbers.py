"""Parsing of numbers that land as text.

The lake stores every number as text: ``400``, ``400.0``, `` 400 ``,
``1.788372E+12`` or ``1788372688344.0``; junk such as ``nan``, ``None`` or an
empty string means "no value".  Text is read as an exact decimal (scientific
notation allowed) and truncated toward zero.  Going through ``decimal`` keeps
13-digit epoch milliseconds exact, where a plain ``try_cast`` to ``bigint``
would give null for ``1788372688344.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = "decimal(38,18)"

# Fraction digits beyond the decimal's scale would be rounded, which could carry
# into the integer part; cut them first so the result is a true truncation.
# Only texts longer than 19 characters can have that many digits, so the
# (comparatively slow) regular expression runs on those alone.
_LONG_FRACTION = r"^([+-]?[0-9]*\.[0-9]{18})[0-9]+$"
_SHORT_TEXT = 19
_WHITE_SPACE = " \t\n\u000b\f\r"


# Scientific notation: sign, integer digits, fraction digits, exponent.
_SCIENTIFIC = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)$"


def _scientific_to_long(text: Column) -> Column:
    """Integer part of scientific-notation text, by moving the decimal point in the digits.

    Exact for any mantissa length, where a decimal cast would first round the
    mantissa to the decimal's scale.
    """
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    whole = F.regexp_extract(text, _SCIENTIFIC, 2)
    fraction = F.regexp_extract(text, _SCIENTIFIC, 3)
    exponent = F.regexp_extract(text, _SCIENTIFIC, 4).try_cast("int").cast("bigint")
    digits = F.concat(whole, fraction)
    point = F.length(whole) + exponent
    has_digits = (F.length(digits) > 0) & text.rlike(_SCIENTIFIC)
    significant = F.regexp_replace(digits, "^0+", "")
    zero = F.length(significant) == 0
    # Integer digits beyond the leading zeros; more than 19 cannot fit a
    # bigint.  The check also bounds the padding below by the text's length.
    fits = (point - (F.length(digits) - F.length(significant))) <= 19
    integer_digits = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(digits, point.try_cast("int"), "0"))
    value = F.concat(sign, integer_digits).try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(has_digits & zero, F.lit(0).cast("bigint")).when(has_digits & fits, value)


def _unusual_to_long(text: Column) -> Column:
    """Parse trimmed text that is long or has an exponent."""
    cut = F.regexp_replace(text, _LONG_FRACTION, "$1")
    plain = cut.try_cast(_DECIMAL).try_cast("bigint")
    return F.when(F.lower(text).contains("e"), _scientific_to_long(text)).otherwise(plain)


def text_to_long(c: Column | str) -> Column:
    """Parse number text to ``bigint``: trim, read as decimal, truncate; else null."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.btrim(col, F.lit(_WHITE_SPACE))
    usual = (F.length(trimmed) <= _SHORT_TEXT) & ~F.lower(trimmed).contains("e")
    # Spark evaluates a lambda apart from the code that it generates for a stage.  That code
    # stays small enough for the JVM to compile, however many columns are parsed.
    unusual = F.transform(F.array(trimmed), _unusual_to_long)[0]
    return F.when(usual, trimmed.try_cast(_DECIMAL).try_cast("bigint")).when(trimmed.isNotNull(), unusual)


def text_to_int(c: Column | str) -> Column:
    """Parse number text to ``int`` as :func:`text_to_long` does; out of range gives null."""
    return text_to_long(c).try_cast("int")


def long_to_float_text(c: Column | str) -> Column:
    """Write a whole number as the lake's float text: digits, then ``.0``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.concat(col.cast("string"), F.lit(".0")))
