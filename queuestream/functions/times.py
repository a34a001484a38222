"""Time functions that do not depend on the session time zone.

Envelope times are text (ISO-8601 with seven fractional digits); broker times
are ``TIMESTAMP``.  Days and hours are always UTC, computed from epoch
microseconds so that the session's time zone setting cannot shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optionally a dot and 1 to 9 digits, then Z or +HH:MM / -HH:MM.
# ``\z`` ends the text exactly (``$`` would also match before a final newline).
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\z"

# The producer's own format: seconds, a dot, exactly seven digits, then Z.
PRODUCER_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{7}Z\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a ``TIMESTAMP``; the fraction is cut to microseconds.

    Anything outside the accepted form (surrounding white space, no zone, an
    impossible date) gives null rather than an error.
    """
    frac = F.rpad(F.substring(F.regexp_extract(text, ISO_INSTANT, 2), 1, 6), 6, "0")
    normalized = F.concat(
        F.regexp_extract(text, ISO_INSTANT, 1), F.lit("."), frac, F.regexp_extract(text, ISO_INSTANT, 3)
    )
    return F.when(
        text.rlike(ISO_INSTANT),
        F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column) -> Column:
    """0..23, the UTC hour of day."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def millis_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in milliseconds, microseconds kept as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds, with fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds (floor) of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(1000))
