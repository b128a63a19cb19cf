"""String cleanup expressions used by curation.

Cleanup is deliberately narrow: only the space character U+0020 is stripped
(tabs stay), and title-casing starts a word only after a space, so hyphenated
names such as ``winston-salem`` become ``Winston-salem``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; other white space is kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def normalize_code(col: Column | str) -> Column:
    """Upper-case (Unicode-aware), then strip edge spaces."""
    return strip_spaces(F.upper(F.col(col) if isinstance(col, str) else col))


def normalize_city(col: Column | str) -> Column:
    """Strip edge spaces, then capitalise each space-separated word."""
    return F.initcap(strip_spaces(col))
