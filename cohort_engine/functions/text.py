"""Text normalisation for drug and lab test names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; (?U) makes \s the Unicode White_Space class, so tabs, line
# breaks and no-break spaces (U+00A0) count as well as plain spaces.
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove all leading and trailing white space; inner white space stays.

    Most texts begin and end with a visible ASCII character and stay as they are,
    which is much cheaper to see than to search them for white space.
    """
    text = _col(c)
    visible = lambda end: F.ascii(end).between(0x21, 0x7E)
    clean = visible(F.substring(text, 1, 1)) & visible(F.substring(text, -1, 1))
    return F.when(clean, text).otherwise(F.regexp_replace(text, SURROUNDING_SPACE, ""))


def normalize_name(c: Column | str) -> Column:
    """Strip surrounding white space, then lower-case. Null stays null.

    Idempotent, and names that differ only in case or surrounding white space
    map to one value.
    """
    return F.lower(strip_space(c))
