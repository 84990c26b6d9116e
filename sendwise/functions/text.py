"""Text clean-up and time parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card issue dates arrive as text in exactly one of these two shapes.
ISSUE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_category(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; empty text becomes null.

    Values outside the known category list are kept as they are, so that
    downstream encoders can treat them as unknown rather than losing the row.
    """
    cleaned = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def parse_issue_time(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' to a timestamp.

    Any other text, an impossible calendar date, empty text or null gives null.
    The result has no time zone, like the event times it is compared with.
    """
    text = _col(c)
    return F.when(text.rlike(ISSUE_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a bigint.

    Computed without any session time zone, so a wall-clock time maps to the
    same number on every cluster.
    """
    since = _col(c).cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, counted to the microsecond."""
    diff = epoch_micros(end) - epoch_micros(start)
    day = F.lit(86_400_000_000)
    return ((diff - F.pmod(diff, day)) / day).cast("bigint")
