"""Parsing of lab values sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_engine.functions.text import _col, strip_space

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
NOT_A_NUMBER = r"^(?i)nan$"


def _cleaned(c: Column | str) -> Column:
    # Thousands separators go first, then the surrounding white space.
    return strip_space(F.replace(_col(c), F.lit(","), F.lit("")))


def parse_number(c: Column | str) -> Column:
    """Parse a lab value text into a double.

    Commas are removed, then surrounding white space. A decimal number gives
    its value, ``NaN`` in any case gives NaN, anything else (null, empty,
    blank, bounds such as ``<5``, words) gives null.
    """
    s = _cleaned(c)
    return (
        F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
        .when(s.rlike(NOT_A_NUMBER), F.lit(float("nan")))
    )


def value_problem(c: Column | str) -> Column:
    """Why a lab value text does not parse, or null when it does.

    ``null_value`` for null, ``empty_value`` for empty or white space only,
    ``bound`` for texts starting with ``<`` or ``>`` once stripped, and
    ``not_numeric`` otherwise.
    """
    raw = _col(c)
    stripped = strip_space(raw)
    return (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(parse_number(raw).isNotNull(), F.lit(None).cast("string"))
        .when(stripped == "", F.lit("empty_value"))
        .when(stripped.startswith("<") | stripped.startswith(">"), F.lit("bound"))
        .otherwise(F.lit("not_numeric"))
    )
