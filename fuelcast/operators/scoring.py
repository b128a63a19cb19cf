"""Scoring daily feature rows with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError
from fuelcast.operators.boosting import PREDICTION_COL, FittedModel
from fuelcast.operators.features import latest_date
from fuelcast.settings import SERIES_KEY

PREDICTION_COLUMNS = ["effective_date", *SERIES_KEY, "prediction_for_date", "predicted_price_next_day", "model_uri"]


def forecast_rows(model: FittedModel, features: DataFrame) -> DataFrame:
    """Every feature row with its next-day forecast (fills apply to null inputs)."""
    scored = model.predict(features)
    return scored.withColumns({
        "prediction_for_date": F.date_add("effective_date", 1),
        "predicted_price_next_day": F.col(PREDICTION_COL).cast("double"),
    })


def score_latest(model: FittedModel, features: DataFrame, model_uri: str) -> DataFrame:
    """Forecasts for every series observed on the table's latest day."""
    day = latest_date(features)
    if day is None:
        raise PipelineConfigurationError("the feature table has no dates")
    snapshot = features.filter(F.col("effective_date") == F.lit(day))
    if snapshot.isEmpty():
        raise PipelineConfigurationError(f"no feature rows on {day}")
    return forecast_rows(model, snapshot).withColumn("model_uri", F.lit(model_uri)).select(*PREDICTION_COLUMNS)


def score_history(model: FittedModel, features: DataFrame) -> DataFrame:
    """Forecasts for every historical feature row, beside the next observed price."""
    return forecast_rows(model, features).select(
        "effective_date", *SERIES_KEY, "prediction_for_date", "predicted_price_next_day",
        F.col("target_next_day_price").alias("actual_next_price"))
