"""Reports over the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import point_in_time
from fuelcast.operators.features import build_features, on_latest_day
from fuelcast.plans import inputs, jobs, sql_common
from fuelcast.runtime import new_work_path


def build_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored table of one feature row per series and day."""
    return jobs.publish(build_features(inputs.curated_readings(spark, folder)), new_work_path(spark, "features"))


def latest_day_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Average price, 7-row trend and volatility of each series seen on the latest day."""
    features = inputs.daily_features(spark, folder)
    return on_latest_day(features).select(
        "effective_date", "country_code", "fuel_type", "brand", "geohash",
        "avg_price", "moving_avg_7d", "volatility_7d")


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's features as that day's run saw them, so later readings cannot leak into training."""
    return point_in_time.point_in_time_features(inputs.raw_readings(spark, folder), inputs.price_bands(spark, folder))


BUILD_DAILY_FEATURES_SQL = f"""WITH {sql_common.feature_ctes()}
SELECT * FROM features"""

LATEST_DAY_TREND_SQL = f"""WITH {sql_common.feature_ctes()}
SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price, moving_avg_7d, volatility_7d
FROM features WHERE effective_date = (SELECT max(effective_date) FROM features)"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH {sql_common.feature_ctes()},
runs AS (SELECT DISTINCT effective_date AS run FROM normalized WHERE effective_date IS NOT NULL),
newest AS (SELECT run, n.* FROM runs JOIN normalized n
  ON n.collected_at_ts <= run + INTERVAL '1 day' + INTERVAL '4 hours 30 minutes' WHERE {sql_common.COMPLETE_CONDITION}
  QUALIFY row_number() OVER (PARTITION BY run, event_id ORDER BY {sql_common.VERSION_ORDER}) = 1),
by_run AS (SELECT run, effective_date, n.country_code, n.fuel_type, brand, {sql_common.geohash_sql()} AS geohash,
  avg(price) AS avg_price, stddev_pop(price) AS station_price_stddev, count(DISTINCT station_id) AS stations_count
  FROM newest n JOIN bands b ON n.country_code = b.country_code AND n.fuel_type = b.fuel_type
  WHERE price BETWEEN min_price AND max_price AND effective_date <= run GROUP BY ALL),
rolled AS (SELECT *, coalesce(brand, chr(1)) AS brand_key,
  avg(avg_price) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
  avg(avg_price) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d,
  coalesce(stddev_pop(avg_price) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS volatility_7d,
  lag(avg_price, 1) OVER s AS lag_1d_price
  FROM by_run WINDOW s AS (PARTITION BY run, country_code, fuel_type, brand, geohash ORDER BY effective_date)),
labels AS (SELECT *, coalesce(brand, chr(1)) AS brand_key FROM features)
SELECT r.effective_date, r.country_code, r.fuel_type, r.brand, r.geohash, r.avg_price, r.station_price_stddev,
  r.stations_count, r.moving_avg_7d, r.moving_avg_30d, r.volatility_7d, r.lag_1d_price,
  l.avg_price AS target_next_day_price, CAST(dayofweek(r.effective_date) + 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN dayofweek(r.effective_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT * FROM rolled WHERE run = effective_date) r ASOF LEFT JOIN labels l
  ON r.country_code = l.country_code AND r.fuel_type = l.fuel_type AND r.brand_key = l.brand_key
  AND r.geohash = l.geohash AND r.effective_date < l.effective_date"""
