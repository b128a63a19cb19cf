"""Column expressions for words and lines, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def window_hashes(items: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive items; none if there are fewer items."""
    starts = F.sequence(F.lit(0), F.size(items) - size)
    return F.when(F.size(items) >= size,
                  F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(size)]))
                  ).otherwise(F.array().cast("array<bigint>"))


def covered(starts: Column, size: int) -> Column:
    """How many places windows of ``size`` cover, given their distinct starts in ascending order."""
    gaps = F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(size)), F.lit(size)))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)
