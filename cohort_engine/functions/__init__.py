"""Column expressions used by the operators; all evaluate inside the JVM."""

from cohort_engine.functions.numbers import parse_number, value_problem
from cohort_engine.functions.text import normalize_name, strip_space
from cohort_engine.functions.times import (
    epoch_seconds,
    parse_feed_date,
    parse_instant,
    utc_date,
    utc_month,
)

__all__ = [
    "epoch_seconds",
    "normalize_name",
    "parse_feed_date",
    "parse_instant",
    "parse_number",
    "strip_space",
    "utc_date",
    "utc_month",
    "value_problem",
]
