"""Shared inputs of the reports: the tables of a folder and their curated forms.

Every report reads the raw tables of one folder (``<folder>/<name>.parquet``).
Curated readings and daily features are derived from them once, stored in
the shared work folder (as the daily jobs would store them) and then read by
every report, so a report's plan starts from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators.curation import CURATED_COLUMNS, curate
from fuelcast.operators.features import FEATURE_COLUMNS, build_features
from fuelcast.plans import materialized
from fuelcast.sources import tables

# Load time stamped on curated rows by the reports, so that two runs over the
# same tables give identical rows.  Jobs stamp the real time instead.
REPORT_LOAD_TIME = "2029-08-01T00:00:00Z"


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.PRICE_READINGS)


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.PRICE_BANDS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.FEED_LINES)


def stored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.FORECASTS)


def _raw_paths(folder: str) -> list[str]:
    return [tables.table_path(folder, tables.PRICE_READINGS), tables.table_path(folder, tables.PRICE_BANDS)]


def curated_readings(spark: SparkSession, folder: str, ingested_at=REPORT_LOAD_TIME) -> DataFrame:
    """Curated readings of the folder's raw table, stored once and then read."""
    def build():
        return curate(raw_readings(spark, folder), price_bands(spark, folder), ingested_at=ingested_at)
    return materialized.stored(spark, "curated", _raw_paths(folder), build,
                               extra=str(ingested_at), partition_by="effective_date").select(*CURATED_COLUMNS)


def daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily features of the folder's curated readings, stored once and then read."""
    return materialized.stored(spark, "features", _raw_paths(folder),
                               lambda: build_features(curated_readings(spark, folder)),
                               partition_by="effective_date").select(*FEATURE_COLUMNS)
