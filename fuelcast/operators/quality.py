"""Data-quality summary and gates.

The summary counts, over any table with ``event_id``, ``price`` and
``station_id``: all rows, rows with a null price (NaN is a value, not a
null), ids that occur in more than one row (null ids together count as one
id), and distinct stations (null counted as one value when present).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import DataQualityError

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = ["total_rows", "null_price_rows", "duplicate_event_ids", "distinct_stations"]


def quality_summary(df: DataFrame, id_col: str = "event_id", price_col: str = "price",
                    station_col: str = "station_id") -> DataFrame:
    """One-row summary of ``df``.

    Two partially aggregated groupings (by id and by station) are stacked and
    reduced once more, so the plan needs no join and no collect; every hot id
    or station is pre-aggregated on the map side.
    """
    per_id = (df.groupBy(id_col)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(price_col).isNull()).alias("null_prices"))
              .select("n", "null_prices", F.lit(0).alias("station")))
    per_station = (df.select(station_col).distinct()
                   .select(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("null_prices"),
                           F.lit(1).alias("station")))
    return summarize_counts(per_id.unionByName(per_station))


def summarize_counts(counts: DataFrame) -> DataFrame:
    """The summary, from rows and null prices (n, null_prices) of each id and a row with ``station`` 1 for each station."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("null_prices"), F.lit(0)).cast("long").alias("null_price_rows"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_event_ids"),
        F.coalesce(F.sum("station"), F.lit(0)).cast("long").alias("distinct_stations"),
    )


def log_quality_summary(df: DataFrame, label: str) -> dict:
    """Compute and log the summary; it never fails a run."""
    row = quality_summary(df).first()
    values = row.asDict() if row is not None else dict.fromkeys(SUMMARY_COLUMNS, 0)
    log.info("quality summary of %s: %s", label, values)
    return values


def enforce_minimum_rows(df: DataFrame, minimum_rows: int, label: str = "dataset") -> int:
    """Raise :class:`DataQualityError` when ``df`` has fewer than ``minimum_rows`` rows.

    Counting stops after ``minimum_rows`` rows, so the gate stays cheap on a
    large table.
    """
    found = df.limit(minimum_rows).count()
    if found < minimum_rows:
        raise DataQualityError(f"{label}: expected at least {minimum_rows} rows, found {found}")
    return found
