"""Reading the feeds' time texts as instants, and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_engine.functions.text import _col

# The time rule: a date, optionally followed by 'T' or a space, a time with
# optional fraction, and an optional zone Z, +-HH, +-HHMM or +-HH:MM.
INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# The strict feed pattern yyyy-MM-ddTHH:mm:ss with zone Z, +-HH or +-HHMM.
FEED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)\z"

MICROS_PER_DAY = 86_400_000_000


# The same shape without a zone: such times are UTC.
ZONELESS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"


def parse_instant(c: Column | str) -> Column:
    """Read an ISO-8601 time text as a UTC instant (the time rule).

    'T' or a space may separate date and time; a fraction is optional; the
    zone may be Z, +-HH, +-HHMM or +-HH:MM. No zone means UTC and a bare date
    means midnight UTC. Anything else, impossible dates included, is null.
    The result does not depend on the session time zone.

    One regular expression validates the shape; Spark's own timestamp cast
    then reads it, with an explicit 'Z' added where the text has no zone.
    """
    raw = _col(c)
    explicit = (
        F.when(F.length(raw) == 10, F.concat(raw, F.lit("T00:00:00Z")))
        .when(raw.rlike(ZONELESS), F.concat(raw, F.lit("Z")))
        .otherwise(raw)
    )
    # Instants hold microseconds; further digits of a fraction are cut off.
    explicit = F.when(F.length(raw) > 26, F.regexp_replace(explicit, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(explicit)
    return F.when(raw.rlike(INSTANT), explicit.try_cast("timestamp"))


def parse_feed_date(c: Column | str) -> Column:
    """Calendar date of a text in the strict feed pattern, as written.

    Only 'yyyy-MM-ddTHH:mm:ss' followed by Z, +-HH or +-HHMM is valid, and it
    must be a real date and time. The date is taken as written, without a
    shift to UTC. Other texts give null.
    """
    raw = _col(c)
    valid = raw.rlike(FEED_PATTERN) & parse_instant(raw).isNotNull()
    return F.when(valid, F.substring(raw, 1, 10).try_cast("date"))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01T00:00:00Z as a double, microseconds in the fraction."""
    return F.unix_micros(_col(c).cast("timestamp")) / F.lit(1_000_000.0)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """The UTC month of an instant as 'YYYY-MM'."""
    return F.date_format(utc_date(c), "yyyy-MM")
