"""Daily features: curated readings to one row per series and day.

A series is (country_code, fuel_type, brand, geohash), a null brand forming
its own series, ordered by day with gaps left unfilled.  Rolling windows count
rows, not days: "7d" is the current and up to six earlier observed days, the
lag is the previous observed day and the label the next observed day.

Plan shape: readings are aggregated per (day, series) with map-side partial
aggregation, then the much smaller daily table is shuffled once by series for
all five window expressions, which share a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.geohash import with_geohash
from fuelcast.settings import (DAILY_KEY, GEOHASH_PRECISION, LONG_WINDOW_ROWS, SERIES_KEY,
                               SHORT_WINDOW_ROWS)

FEATURE_COLUMNS = [
    "effective_date", "country_code", "fuel_type", "brand", "geohash",
    "avg_price", "station_price_stddev", "stations_count",
    "moving_avg_7d", "moving_avg_30d", "volatility_7d", "lag_1d_price", "target_next_day_price",
    "day_of_week", "is_weekend",
]
DAILY_AGGREGATE_COLUMNS = [*DAILY_KEY, "avg_price", "station_price_stddev", "stations_count"]


def add_cells(curated: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Add the geohash cell of each reading."""
    return with_geohash(curated, precision=precision)


def daily_aggregates(curated: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Per (day, series): mean price over readings, population deviation, stations."""
    cells = add_cells(curated.select("effective_date", "country_code", "fuel_type", "brand",
                                     "station_id", "price", "latitude", "longitude"), precision)
    return aggregate_cells(cells)


def aggregate_cells(cells: DataFrame) -> DataFrame:
    """The same for readings that have their geohash cell."""
    return cells.groupBy(*DAILY_KEY).agg(
        F.avg("price").alias("avg_price"),
        F.stddev_pop("price").alias("station_price_stddev"),
        F.count_distinct("station_id").alias("stations_count"),
    )


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy("effective_date")


def rolling_features(daily: DataFrame, short_rows: int = SHORT_WINDOW_ROWS,
                     long_rows: int = LONG_WINDOW_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """Add rolling means, volatility, lag, label and calendar flags to daily rows; ``keep`` names further columns to return."""
    w = series_window()
    short = w.rowsBetween(-(short_rows - 1), 0)
    long = w.rowsBetween(-(long_rows - 1), 0)
    dow = F.dayofweek("effective_date")
    out = daily.select(
        *DAILY_AGGREGATE_COLUMNS,
        F.avg("avg_price").over(short).alias("moving_avg_7d"),
        F.avg("avg_price").over(long).alias("moving_avg_30d"),
        F.stddev_pop("avg_price").over(short).alias("volatility_7d"),
        F.lag("avg_price", 1).over(w).alias("lag_1d_price"),
        F.lead("avg_price", 1).over(w).alias("target_next_day_price"),
        dow.alias("day_of_week"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        *keep,
    )
    return out.fillna(0.0, subset=["station_price_stddev", "volatility_7d"]).select(*FEATURE_COLUMNS, *keep)


def build_features(curated: DataFrame, precision: int = GEOHASH_PRECISION,
                   short_rows: int = SHORT_WINDOW_ROWS, long_rows: int = LONG_WINDOW_ROWS) -> DataFrame:
    """Daily feature table from curated readings."""
    return rolling_features(daily_aggregates(curated, precision), short_rows, long_rows)


def latest_date(features: DataFrame, date_col: str = "effective_date"):
    """The greatest date in the table, or None when it has no dates."""
    return features.agg(F.max(date_col)).first()[0]


def on_latest_day(df: DataFrame, date_col: str = "effective_date") -> DataFrame:
    """Rows dated on the greatest date of ``df``; none when it has no dates.

    The day is found first and applied as a literal, so that a table stored by
    day is read for that day alone.
    """
    return df.where(F.col(date_col) == F.lit(latest_date(df, date_col)))
