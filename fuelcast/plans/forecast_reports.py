"""Reports comparing stored forecasts with the prices later observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import forecast_eval
from fuelcast.plans import inputs, sql_common
from fuelcast.sources import tables


def forecast_accuracy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: forecast rows, matched rows, MAE, RMSE and bias."""
    return forecast_eval.forecast_accuracy(inputs.stored_forecasts(spark, folder), inputs.daily_features(spark, folder))


def forecast_error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, country and fuel: matched rows, MAE, RMSE and MAPE."""
    return forecast_eval.forecast_error_by_segment(inputs.stored_forecasts(spark, folder),
                                                   inputs.daily_features(spark, folder))


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per observed day, how many series had a forecast and how many forecasts found nothing."""
    return forecast_eval.forecast_coverage(inputs.stored_forecasts(spark, folder), inputs.daily_features(spark, folder))


def forecast_run_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts written more than once for a day, series and model, and whether they disagree."""
    return forecast_eval.forecast_run_conflicts(inputs.stored_forecasts(spark, folder))


def forecast_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and day, how far live errors drift from the model's holdout error."""
    return forecast_eval.forecast_drift(inputs.stored_forecasts(spark, folder), inputs.daily_features(spark, folder),
                                        tables.load(spark, folder, tables.STORED_MODELS))


_F = sql_common.feature_ctes()
_MATCH = """f.prediction_for_date = a.effective_date AND f.country_code = a.country_code
  AND f.fuel_type = a.fuel_type AND f.geohash = a.geohash AND f.brand IS NOT DISTINCT FROM a.brand"""

FORECAST_ACCURACY_BACKTEST_SQL = f"""WITH {_F}
SELECT f.model_uri, CAST(count(*) AS BIGINT) AS forecast_rows, CAST(count(a.avg_price) AS BIGINT) AS matched_rows,
  avg(abs(f.predicted_price_next_day - a.avg_price)) AS mae,
  sqrt(avg((f.predicted_price_next_day - a.avg_price) ^ 2)) AS rmse,
  avg(f.predicted_price_next_day - a.avg_price) AS bias
FROM forecasts f LEFT JOIN features a ON {_MATCH} GROUP BY f.model_uri"""

FORECAST_ERROR_BY_SEGMENT_SQL = f"""WITH {_F}
SELECT f.model_uri, f.country_code, f.fuel_type, CAST(count(*) AS BIGINT) AS matched_rows,
  avg(abs(f.predicted_price_next_day - a.avg_price)) AS mae,
  sqrt(avg((f.predicted_price_next_day - a.avg_price) ^ 2)) AS rmse,
  avg(abs(f.predicted_price_next_day - a.avg_price) / a.avg_price) AS mape
FROM forecasts f JOIN features a ON {_MATCH} GROUP BY f.model_uri, f.country_code, f.fuel_type"""

FORECAST_COVERAGE_SQL = f"""WITH {_F},
fk AS (SELECT DISTINCT prediction_for_date, country_code, fuel_type, brand, geohash FROM forecasts),
obs AS (SELECT a.effective_date, count(*) AS series_observed, count(f.country_code) AS series_forecast
  FROM features a LEFT JOIN fk f ON {_MATCH} GROUP BY a.effective_date),
un AS (SELECT f.prediction_for_date AS effective_date, count(*) AS n FROM fk f
  WHERE NOT EXISTS (SELECT 1 FROM features a WHERE {_MATCH}) GROUP BY 1)
SELECT obs.effective_date, CAST(series_observed AS BIGINT) AS series_observed,
  CAST(series_forecast AS BIGINT) AS series_forecast, series_forecast / series_observed AS coverage,
  CAST(coalesce(un.n, 0) AS BIGINT) AS forecasts_unmatched
FROM obs LEFT JOIN un USING (effective_date)"""

FORECAST_RUN_CONFLICTS_SQL = """SELECT effective_date, country_code, fuel_type, brand, geohash, model_uri,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT predicted_price_next_day) AS BIGINT) AS distinct_predictions,
  min(predicted_price_next_day) AS min_prediction, max(predicted_price_next_day) AS max_prediction
FROM forecasts GROUP BY effective_date, country_code, fuel_type, brand, geohash, model_uri HAVING count(*) >= 2"""

FORECAST_DRIFT_MONITOR_SQL = f"""WITH {_F},
live AS (SELECT f.model_uri, f.prediction_for_date, CAST(count(*) AS BIGINT) AS forecast_rows,
  CAST(count(a.avg_price) AS BIGINT) AS matched_rows,
  sqrt(avg((f.predicted_price_next_day - a.avg_price) ^ 2)) AS live_rmse
  FROM forecasts f LEFT JOIN features a ON {_MATCH} GROUP BY ALL)
SELECT live.*, m.rmse AS holdout_rmse, live_rmse - m.rmse AS drift
FROM live LEFT JOIN stored_models m USING (model_uri)"""
