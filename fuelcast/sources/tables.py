"""Named tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_READINGS = "price_readings"
PRICE_BANDS = "price_bands"
FEED_LINES = "feed_lines"
FORECASTS = "forecasts"
STORED_MODELS = "stored_models"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
