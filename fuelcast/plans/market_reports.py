"""Market reports: series coverage, price moves, price maps and station boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import proximity, reports, trends
from fuelcast.operators.features import latest_date, on_latest_day
from fuelcast.plans import inputs, sql_common


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day, observed days, gaps and usable training rows per series."""
    return reports.series_coverage(inputs.daily_features(spark, folder))


def daily_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day price change of every series against its previous observed day."""
    return reports.daily_price_changes(inputs.daily_features(spark, folder))


def top_movers_latest_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """On the latest day, the k series per country and fuel with the largest relative move."""
    features = inputs.daily_features(spark, folder)
    changes = reports.daily_price_changes(features)
    return reports.top_movers(changes.where(F.col("effective_date") == F.lit(latest_date(features))), k)


def most_volatile_cells(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """On the latest day, the k series per country and fuel with the highest 7-row volatility."""
    return reports.most_volatile(on_latest_day(inputs.daily_features(spark, folder)), k)


def weekend_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily series price on weekends versus weekdays, per country and fuel."""
    return reports.weekend_price_effect(inputs.daily_features(spark, folder))


def cell_price_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per geohash cell and fuel, the prices of the cell's most recent observed day."""
    return reports.cell_price_map(inputs.curated_readings(spark, folder))


def cheapest_cells_latest_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """On the latest curated day, the k cheapest cells per country and fuel."""
    curated = inputs.curated_readings(spark, folder)
    return reports.cheapest_cells(on_latest_day(curated), k)


def country_fuel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings, stations, cells and price range per country and fuel."""
    return reports.country_fuel_daily_summary(inputs.curated_readings(spark, folder))


def brand_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price per brand against the whole market of its country and fuel."""
    return reports.brand_daily_prices(inputs.curated_readings(spark, folder))


def reading_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """How far each curated reading sits from its series' average on the same day."""
    return reports.reading_price_deviation(inputs.curated_readings(spark, folder))


def latest_station_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently collected curated price for each station and fuel."""
    return reports.latest_station_prices(inputs.curated_readings(spark, folder))


def approx_cell_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting stations per series and day."""
    return reports.approx_cell_station_counts(inputs.curated_readings(spark, folder))


def approx_daily_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per day, country and fuel."""
    return reports.approx_daily_price_quantiles(inputs.curated_readings(spark, folder))


def station_reporting_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, active days and share of all curated readings per station."""
    curated = inputs.curated_readings(spark, folder)
    total = curated.count()
    return reports.station_reporting_activity(curated, total)


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per price day, curated readings collected on later (or earlier) UTC days."""
    return reports.late_readings_report(inputs.curated_readings(spark, folder))


def invalid_coordinate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings whose coordinates cannot be real station positions."""
    return reports.invalid_coordinate_readings(inputs.curated_readings(spark, folder))


def currency_mismatch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings whose currency is missing or not their country's currency."""
    return reports.currency_mismatch_readings(inputs.curated_readings(spark, folder))


def station_cell_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose readings fall into more than one geohash cell."""
    return reports.station_cell_changes(inputs.curated_readings(spark, folder))


def price_history_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly price summaries per series, for long-range trend charts."""
    return trends.price_history(inputs.daily_features(spark, folder))


def nearby_station_prices(spark: SparkSession, folder: str, radius_km: float = 5.0) -> DataFrame:
    """Each station's current price against those of competitors within ``radius_km``."""
    curated = inputs.curated_readings(spark, folder)
    board = reports.latest_station_prices(curated, ["country_code"])
    return proximity.nearby_prices(board.where(reports.coordinate_problem().isNull()), radius_km)


_F = sql_common.feature_ctes()
_C = sql_common.curated_ctes()
_GH = sql_common.geohash_sql()

SERIES_COVERAGE_SQL = f"""WITH {_F},
g AS (SELECT *, date_diff('day', lag(effective_date) OVER (PARTITION BY country_code, fuel_type, brand, geohash
  ORDER BY effective_date), effective_date) - 1 AS gap FROM features)
SELECT country_code, fuel_type, brand, geohash, min(effective_date) AS first_date, max(effective_date) AS last_date,
  CAST(count(*) AS BIGINT) AS observed_days,
  CAST(date_diff('day', min(effective_date), max(effective_date)) + 1 AS INTEGER) AS span_days,
  CAST(date_diff('day', min(effective_date), max(effective_date)) + 1 - count(*) AS INTEGER) AS missing_days,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days,
  CAST(greatest(count(*) - 2, 0) AS BIGINT) AS training_rows
FROM g GROUP BY country_code, fuel_type, brand, geohash"""

_CHANGES = f"""changes AS (SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price, lag_1d_price,
  avg_price - lag_1d_price AS change,
  CASE WHEN lag_1d_price <> 0 THEN (avg_price - lag_1d_price) / lag_1d_price END AS pct_change,
  CAST(gap_days AS INTEGER) AS gap_days
  FROM (SELECT *, date_diff('day', lag(effective_date) OVER (PARTITION BY country_code, fuel_type, brand, geohash
    ORDER BY effective_date), effective_date) AS gap_days FROM features)
  WHERE lag_1d_price IS NOT NULL)"""

DAILY_PRICE_CHANGES_SQL = f"""WITH {_F}, {_CHANGES}
SELECT * FROM changes"""

TOP_MOVERS_LATEST_DAY_SQL = f"""WITH {_F}, {_CHANGES},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code, fuel_type ORDER BY abs(pct_change) DESC,
  brand ASC NULLS FIRST, geohash ASC NULLS FIRST) AS INTEGER) AS rank
  FROM changes WHERE effective_date = (SELECT max(effective_date) FROM features) AND pct_change IS NOT NULL)
SELECT country_code, fuel_type, rank, brand, geohash, avg_price, lag_1d_price, pct_change FROM r WHERE rank <= 10"""

MOST_VOLATILE_CELLS_SQL = f"""WITH {_F},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code, fuel_type ORDER BY volatility_7d DESC NULLS LAST,
  brand ASC NULLS FIRST, geohash ASC NULLS FIRST) AS INTEGER) AS rank
  FROM features WHERE effective_date = (SELECT max(effective_date) FROM features))
SELECT country_code, fuel_type, rank, brand, geohash, volatility_7d, moving_avg_7d FROM r WHERE rank <= 10"""

WEEKEND_PRICE_EFFECT_SQL = f"""WITH {_F}
SELECT country_code, fuel_type,
  CAST(count(*) FILTER (WHERE is_weekend = 1) AS BIGINT) AS weekend_rows,
  CAST(count(*) FILTER (WHERE is_weekend = 0) AS BIGINT) AS weekday_rows,
  avg(avg_price) FILTER (WHERE is_weekend = 1) AS weekend_avg,
  avg(avg_price) FILTER (WHERE is_weekend = 0) AS weekday_avg,
  avg(avg_price) FILTER (WHERE is_weekend = 1) - avg(avg_price) FILTER (WHERE is_weekend = 0) AS difference
FROM features GROUP BY country_code, fuel_type"""

CELL_PRICE_MAP_SQL = f"""WITH {_C},
cells AS (SELECT *, {_GH} AS geohash FROM curated),
d AS (SELECT country_code, fuel_type, geohash, effective_date, avg(price) AS avg_price, min(price) AS min_price,
  max(price) AS max_price, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
  CAST(count(DISTINCT brand) AS BIGINT) AS brands FROM cells GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code, fuel_type, geohash ORDER BY effective_date DESC) AS rn
  FROM d)
SELECT country_code, fuel_type, geohash, effective_date AS last_date, avg_price, min_price, max_price, stations, brands
FROM r WHERE rn = 1"""

CHEAPEST_CELLS_LATEST_DAY_SQL = f"""WITH {_C},
cells AS (SELECT *, {_GH} AS geohash FROM curated WHERE effective_date = (SELECT max(effective_date) FROM curated)),
c AS (SELECT country_code, fuel_type, geohash, avg(price) AS avg_price, CAST(count(*) AS BIGINT) AS readings
  FROM cells GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code, fuel_type ORDER BY avg_price,
  geohash ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT country_code, fuel_type, rank, geohash, avg_price, readings FROM r WHERE rank <= 10"""

COUNTRY_FUEL_DAILY_SUMMARY_SQL = f"""WITH {_C},
cells AS (SELECT *, {_GH} AS geohash FROM curated)
SELECT effective_date, country_code, fuel_type, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(DISTINCT station_id) AS BIGINT) AS stations, CAST(count(DISTINCT geohash) AS BIGINT) AS cells,
  avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM cells GROUP BY effective_date, country_code, fuel_type"""

BRAND_DAILY_PRICES_SQL = f"""WITH {_C},
b AS (SELECT effective_date, country_code, fuel_type, brand, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(DISTINCT station_id) AS BIGINT) AS stations, avg(price) AS avg_price FROM curated GROUP BY ALL),
m AS (SELECT effective_date, country_code, fuel_type, avg(price) AS market_avg_price FROM curated GROUP BY ALL)
SELECT b.effective_date, b.country_code, b.fuel_type, b.brand, b.readings, b.stations, b.avg_price,
  m.market_avg_price, b.avg_price - m.market_avg_price AS premium
FROM b JOIN m USING (effective_date, country_code, fuel_type)"""

READING_PRICE_DEVIATION_SQL = f"""WITH {_F}
SELECT c.event_id, c.station_id, c.effective_date, c.geohash, c.price, f.avg_price, c.price - f.avg_price AS deviation,
  CASE WHEN f.station_price_stddev <> 0 THEN (c.price - f.avg_price) / f.station_price_stddev END AS z_score
FROM cells c JOIN features f ON c.effective_date = f.effective_date AND c.country_code = f.country_code
  AND c.fuel_type = f.fuel_type AND c.geohash = f.geohash AND c.brand IS NOT DISTINCT FROM f.brand"""

LATEST_STATION_PRICES_SQL = f"""WITH {_C},
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY collected_at_ts DESC,
  effective_date DESC, event_id ASC) AS rn FROM curated WHERE station_id IS NOT NULL)
SELECT station_id, fuel_type, event_id, brand, city, price, effective_date, collected_at_ts, latitude, longitude
FROM r WHERE rn = 1"""

STATION_REPORTING_ACTIVITY_SQL = f"""WITH {_C}
SELECT station_id, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT effective_date) AS BIGINT) AS active_days,
  min(effective_date) AS first_date, max(effective_date) AS last_date,
  CAST(count(DISTINCT fuel_type) AS BIGINT) AS fuel_types,
  count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM curated) AS share
FROM curated WHERE station_id IS NOT NULL GROUP BY station_id"""

LATE_READINGS_REPORT_SQL = f"""WITH {_C},
d AS (SELECT effective_date, date_diff('day', effective_date, CAST(collected_at_ts AS DATE)) AS delay FROM curated)
SELECT effective_date, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE delay >= 1) AS BIGINT) AS late_readings,
  CAST(count(*) FILTER (WHERE delay <= -1) AS BIGINT) AS early_readings,
  CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY effective_date"""

INVALID_COORDINATE_READINGS_SQL = f"""WITH {_C}
SELECT event_id, station_id, latitude, longitude,
  CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
       ELSE 'zero_point' END AS problem
FROM curated WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
  OR (latitude = 0 AND longitude = 0)"""

CURRENCY_MISMATCH_READINGS_SQL = f"""WITH {_C}
SELECT event_id, station_id, country_code, currency, price FROM curated
WHERE currency IS NULL OR currency IS DISTINCT FROM
  (CASE WHEN country_code = 'BR' THEN 'BRL' WHEN country_code = 'US' THEN 'USD' END)"""

STATION_CELL_CHANGES_SQL = f"""WITH {_C},
cells AS (SELECT *, {_GH} AS geohash FROM curated WHERE station_id IS NOT NULL),
p AS (SELECT station_id, geohash, CAST(count(*) AS BIGINT) AS readings, min(effective_date) AS first_date,
  max(effective_date) AS last_date FROM cells GROUP BY ALL)
SELECT * FROM p WHERE station_id IN (SELECT station_id FROM p GROUP BY station_id HAVING count(*) >= 2)"""

PRICE_HISTORY_ROLLUP_SQL = f"""WITH {_F},
p AS (SELECT 'week' AS period, CAST(date_trunc('week', effective_date) AS DATE) AS period_start, * FROM features
  UNION ALL SELECT 'month', CAST(date_trunc('month', effective_date) AS DATE), * FROM features)
SELECT period, period_start, country_code, fuel_type, brand, geohash, CAST(count(*) AS BIGINT) AS observed_days,
  avg(avg_price) AS avg_price, min(avg_price) AS min_price, max(avg_price) AS max_price,
  arg_min(avg_price, effective_date) AS first_price, arg_max(avg_price, effective_date) AS last_price
FROM p GROUP BY period, period_start, country_code, fuel_type, brand, geohash"""

NEARBY_STATION_PRICES_SQL = f"""WITH {_C},
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY collected_at_ts DESC,
  effective_date DESC, event_id ASC) AS rn FROM curated WHERE station_id IS NOT NULL),
b AS (SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x, cos(radians(latitude)) * sin(radians(longitude)) AS y,
  sin(radians(latitude)) AS z FROM r WHERE rn = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0))
SELECT a.station_id, a.fuel_type, a.price, CAST(count(c.price) AS BIGINT) AS competitors,
  CAST(count(*) FILTER (WHERE c.price < a.price) AS BIGINT) AS cheaper_competitors,
  min(c.price) AS min_competitor_price, avg(c.price) AS avg_competitor_price
FROM b a LEFT JOIN b c ON a.station_id <> c.station_id AND a.fuel_type = c.fuel_type AND a.country_code = c.country_code
  AND sqrt((a.x - c.x) ^ 2 + (a.y - c.y) ^ 2 + (a.z - c.z) ^ 2) <= 2 * sin(5 / 6371 / 2)
GROUP BY a.station_id, a.fuel_type, a.price"""
