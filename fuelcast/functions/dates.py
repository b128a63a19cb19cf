"""Tolerant parsing of the raw date and time strings.

Both parsers return null instead of failing on malformed input, whatever the
session's ANSI setting, and neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, then yyyy-mm-dd, optionally followed by 'T' or a
# space and anything else.
_DATE_TEXT = r"^\s*\d{4}-\d{2}-\d{2}([T ].*)?\s*$"

# ISO date-time: date, 'T' or space, hh:mm:ss, optional fraction, optional
# 'Z' or +hh:mm / -hh:mm offset.
_ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_effective_date(col: Column | str) -> Column:
    """Parse a price day.

    After trimming white space the text must start with ``yyyy-mm-dd``
    (optionally followed by ``T`` or a space and anything) and name a real
    calendar day; anything else gives null.  One regular expression checks
    the shape; Spark's own date cast, which trims white space and accepts
    exactly such suffixes, does the parsing.
    """
    text = _as_col(col)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def parse_collected_at(col: Column | str) -> Column:
    """Parse an ISO date-time into a timestamp; a missing offset means UTC.

    One regular expression checks the shape; a text without a zone gets a
    ``Z`` so that Spark's timestamp cast reads it as UTC, whatever the session
    time zone.  Once the shape is known, a zone is present exactly when the
    text ends in ``Z`` or has a sign six characters from its end.
    """
    text = _as_col(col)
    has_zone = (F.substring(text, -1, 1) == F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIMESTAMP), zoned.try_cast("timestamp"))
