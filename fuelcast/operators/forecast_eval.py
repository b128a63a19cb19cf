"""Evaluation of stored next-day forecasts against the prices later observed.

A forecast matches the daily feature row of the same series (equal strings,
null brand matching null brand) dated on its ``prediction_for_date``; that
row's ``avg_price`` is the actual price.  Repeated forecast rows count each
time they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.settings import SERIES_KEY


_NULL_SAFE = ("brand", "geohash")


def _series_match(forecasts: DataFrame, actuals: DataFrame, date_col: str = "prediction_for_date") -> list:
    """Join condition of a forecast and its observed series day.

    ``brand`` matches null to null.  ``geohash`` is never null on either side;
    comparing it null-safely keeps the optimizer from inferring a not-null
    filter that it would push, with the geohash expression inlined, below the
    feature aggregation.
    """
    cond = [forecasts[date_col] == actuals["effective_date"]]
    for c in SERIES_KEY:
        cond.append(forecasts[c].eqNullSafe(actuals[c]) if c in _NULL_SAFE else forecasts[c] == actuals[c])
    return cond


def forecasts_with_actuals(forecasts: DataFrame, features: DataFrame, how: str = "left") -> DataFrame:
    """Each forecast row with ``actual`` (null when no observation matched)."""
    actuals = features.select("effective_date", *SERIES_KEY, F.col("avg_price").alias("actual"))
    f = forecasts.select("model_uri", *SERIES_KEY, "prediction_for_date", "predicted_price_next_day")
    joined = f.join(actuals, _series_match(f, actuals), how)
    return joined.select(f["model_uri"], *[f[c] for c in SERIES_KEY], f["prediction_for_date"],
                         f["predicted_price_next_day"], actuals["actual"])


def _error_columns():
    err = F.col("predicted_price_next_day") - F.col("actual")
    return err, [
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]


def forecast_accuracy(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    rows = forecasts_with_actuals(forecasts, features, "left")
    err, cols = _error_columns()
    return rows.groupBy("model_uri").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.count("actual").alias("matched_rows"),
        *cols,
        F.avg(err).alias("bias"),
    )


def forecast_error_by_segment(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    rows = forecasts_with_actuals(forecasts, features, "inner")
    err, cols = _error_columns()
    return rows.groupBy("model_uri", "country_code", "fuel_type").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        *cols,
        F.avg(F.abs(err) / F.col("actual")).alias("mape"),
    )


def forecast_coverage(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Per observed day: series observed, series forecast, coverage, unmatched forecasts."""
    forecast_keys = (forecasts.select(F.col("prediction_for_date").alias("effective_date"), *SERIES_KEY)
                     .distinct().withColumn("__forecast", F.lit(True)))
    observed = features.select("effective_date", *SERIES_KEY).withColumn("__observed", F.lit(True))
    cond = [forecast_keys["effective_date"] == observed["effective_date"]]
    cond += [forecast_keys[c].eqNullSafe(observed[c]) if c in _NULL_SAFE else forecast_keys[c] == observed[c]
             for c in SERIES_KEY]
    both = forecast_keys.join(observed, cond, "full_outer").select(
        F.coalesce(observed["effective_date"], forecast_keys["effective_date"]).alias("effective_date"),
        F.coalesce(observed["__observed"], F.lit(False)).alias("obs"),
        F.coalesce(forecast_keys["__forecast"], F.lit(False)).alias("fc"))
    agg = both.groupBy("effective_date").agg(
        F.count_if("obs").alias("series_observed"),
        F.count_if(F.col("obs") & F.col("fc")).alias("series_forecast"),
        F.count_if(~F.col("obs") & F.col("fc")).alias("forecasts_unmatched"),
    ).filter(F.col("series_observed") > 0)
    return agg.select("effective_date", "series_observed", "series_forecast",
                      (F.col("series_forecast") / F.col("series_observed")).alias("coverage"),
                      "forecasts_unmatched")


def forecast_run_conflicts(forecasts: DataFrame) -> DataFrame:
    keys = ["effective_date", *SERIES_KEY, "model_uri"]
    return forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("predicted_price_next_day").alias("distinct_predictions"),
        F.min("predicted_price_next_day").alias("min_prediction"),
        F.max("predicted_price_next_day").alias("max_prediction"),
    ).filter(F.col("rows") >= 2)


def forecast_drift(forecasts: DataFrame, features: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Per model and predicted day, live rmse against the holdout rmse stored with the model.

    ``drift`` is positive when live errors are larger, and null when the day
    has no observed price or the model no stored metrics.
    """
    err = F.col("predicted_price_next_day") - F.col("actual")
    live = forecasts_with_actuals(forecasts, features).groupBy("model_uri", "prediction_for_date").agg(
        F.count(F.lit(1)).alias("forecast_rows"), F.count("actual").alias("matched_rows"),
        F.sqrt(F.avg(err * err)).alias("live_rmse"))
    stored = stored_models.select("model_uri", F.col("rmse").alias("holdout_rmse"))
    return live.join(stored, "model_uri", "left").withColumn("drift", F.col("live_rmse") - F.col("holdout_rmse"))
