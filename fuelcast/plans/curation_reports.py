"""Reports over raw and curated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.dates import parse_collected_at
from fuelcast.functions.geohash import with_geohash
from fuelcast.operators.curation import CURATED_COLUMNS, curate
from fuelcast.operators.point_in_time import RUN_START_MINUTES
from fuelcast.operators.quality import quality_summary
from fuelcast.plans import inputs, jobs, sql_common
from fuelcast.runtime import new_work_path
from fuelcast.sources.versions import replace_table


def curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw readings into a stored table: typed, normalised, complete, one per report, in band.

    Logs a quality summary and fails, before writing, if no curated row remains.
    """
    stored = jobs.curate_and_store(spark, inputs.raw_readings(spark, folder), inputs.price_bands(spark, folder),
                                   new_work_path(spark, "curated"), ingested_at=inputs.REPORT_LOAD_TIME)
    return stored.select(*CURATED_COLUMNS)


def bronze_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the raw readings, values taken as they are."""
    return quality_summary(inputs.raw_readings(spark, folder))


def geohash_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reported coordinate pair with its five-character geohash."""
    raw = inputs.raw_readings(spark, folder)
    pairs = (raw.select("latitude", "longitude")
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & ~F.isnan("latitude") & ~F.isnan("longitude"))
             .distinct())
    return with_geohash(pairs)


def refresh_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the curated table of the last daily run by the newest one, and list every changed report.

    The last run started at 04:30 UTC on the latest price day and saw what was
    collected until then.
    """
    raw, bands = inputs.raw_readings(spark, folder), inputs.price_bands(spark, folder)
    new = inputs.curated_readings(spark, folder)
    latest = new.agg(F.unix_date(F.max("effective_date"))).first()[0] or 0
    run_start = (latest * 1440 + RUN_START_MINUTES) * 60_000_000
    seen = raw.where(F.unix_micros(parse_collected_at("collected_at")) <= run_start)
    root = new_work_path(spark, "curated-versions")
    replace_table(curate(seen, bands, ingested_at=inputs.REPORT_LOAD_TIME), root)
    return jobs.refresh_curated(new, root)


CURATE_READINGS_SQL = f"""WITH {sql_common.curated_ctes()}
SELECT {sql_common.CURATED_COLUMNS_SQL} FROM curated"""

BRONZE_QUALITY_SUMMARY_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price_rows,
  CAST((SELECT count(*) FROM (SELECT event_id FROM price_readings GROUP BY event_id HAVING count(*) > 1))
    AS BIGINT) AS duplicate_event_ids,
  CAST((SELECT count(*) FROM (SELECT DISTINCT station_id FROM price_readings)) AS BIGINT) AS distinct_stations
FROM price_readings"""

GEOHASH_CELLS_SQL = f"""SELECT latitude, longitude, {sql_common.geohash_sql()} AS geohash
FROM (SELECT DISTINCT latitude, longitude FROM price_readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))"""

_COMPARED = sql_common.CURATED_COLUMNS_SQL.replace(", ingested_at", "")
REFRESH_CHANGE_AUDIT_SQL = f"""WITH new_table AS (WITH {sql_common.curated_ctes()} SELECT {_COMPARED} FROM curated),
seen AS (SELECT * FROM price_readings WHERE {sql_common.collected_at_sql("collected_at")}
  <= (SELECT max(effective_date) FROM new_table) + INTERVAL '4 hours 30 minutes'),
old_table AS (WITH {sql_common.curated_ctes(sql_common.normalized_select("seen"))} SELECT {_COMPARED} FROM curated),
differing AS ((SELECT * FROM new_table EXCEPT SELECT * FROM old_table)
  UNION ALL (SELECT * FROM old_table EXCEPT SELECT * FROM new_table))
SELECT event_id, CASE WHEN o.event_id IS NULL THEN 'added' WHEN n.event_id IS NULL THEN 'removed' ELSE 'changed' END
  AS change, o.price AS old_price, n.price AS new_price
FROM (SELECT DISTINCT event_id FROM differing) LEFT JOIN old_table o USING (event_id)
  LEFT JOIN new_table n USING (event_id)"""
