"""Lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_unicode

# Decimal numbers only: parsers also take suffixes (``2019f``), hexadecimal and ``NaN``.
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def coerce_int(c: Column | str) -> Column:
    """Text to int: surrounding spaces ignored, fractions truncated toward zero, sign kept.

    Null, blank or non-numeric text gives 0, as does a value outside the int range.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = strip_unicode(c)
    as_double = F.when(text.rlike(NUMBER), text.try_cast("double"))
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < 2147483648.0)
    truncated = F.when(as_double < 0, F.ceil(as_double)).otherwise(F.floor(as_double))
    return F.when(finite, truncated.cast("int")).otherwise(F.lit(0))
