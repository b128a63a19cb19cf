"""Curation: raw (bronze) readings to curated (silver) readings.

The order of the steps matters and is fixed:

1. normalise codes, city and id; parse the day and the collection time;
2. drop rows lacking a required value (null or NaN);
3. keep only the latest version of each event (latest ``collected_at_ts``;
   exact ties go to the row that is smallest in the curated columns taken in
   order, nulls last);
4. keep the survivor only if its price lies inside the band of its country
   and fuel.

Because the band check comes after deduplication, an event whose newest
version is out of band disappears entirely, while an event whose newest
version lacks a price falls back to its previous complete version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.dates import parse_collected_at, parse_effective_date
from fuelcast.functions.strings import normalize_city, normalize_code, strip_spaces
from fuelcast.runtime import broadcast_if_small

CODE_COLUMNS = ["country_code", "region_code", "station_id", "brand", "fuel_type", "currency", "source_api"]
REQUIRED_COLUMNS = ["event_id", "effective_date", "collected_at_ts", "price", "latitude", "longitude"]
_DOUBLE_REQUIRED = {"price", "latitude", "longitude"}

CURATED_COLUMNS = [
    "event_id", "country_code", "region_code", "city", "station_id", "brand",
    "fuel_type", "currency", "price", "tax_percent", "latitude", "longitude",
    "effective_date", "collected_at_ts", "source_api", "ingested_at",
]
BAND_COLUMNS = ["country_code", "fuel_type", "min_price", "max_price"]


def normalized_columns(raw: DataFrame) -> list[Column]:
    """Typed, normalised curated columns (without ``ingested_at``) of a raw table.

    ``raw`` has the raw columns; ``effective_date`` may be a string (payload
    text) or already a date (taken from a folder name).
    """
    date_type = dict(raw.dtypes)["effective_date"]
    day = F.col("effective_date") if date_type == "date" else parse_effective_date("effective_date")
    return [
        strip_spaces("event_id").alias("event_id"),
        normalize_code("country_code").alias("country_code"),
        normalize_code("region_code").alias("region_code"),
        normalize_city("city").alias("city"),
        *[normalize_code(c).alias(c) for c in ("station_id", "brand", "fuel_type", "currency")],
        F.col("price"), F.col("tax_percent"), F.col("latitude"), F.col("longitude"),
        day.alias("effective_date"),
        parse_collected_at("collected_at").alias("collected_at_ts"),
        normalize_code("source_api").alias("source_api"),
    ]


def normalize_readings(raw: DataFrame) -> DataFrame:
    """Typed, normalised readings in curated column order (no row removed)."""
    return raw.select(*normalized_columns(raw))


def is_complete(prefix: str = "") -> Column:
    """True when every required column holds a value (NaN counts as missing)."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        col = F.col(prefix + c)
        term = col.isNotNull()
        if c in _DOUBLE_REQUIRED:
            term = term & ~F.isnan(col)
        cond = cond & term
    return cond


def version_order() -> list[Column]:
    """Newest first; exact ties by the curated columns ascending, nulls last."""
    tie_break = [F.col(c).asc_nulls_last() for c in CURATED_COLUMNS
                 if c not in ("collected_at_ts", "ingested_at")]
    return [F.col("collected_at_ts").desc_nulls_last(), *tie_break]


def latest_versions(readings: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``: its latest version.

    The rank-equals-one window is planned as a partial top-1 before the
    shuffle, so a heavily repeated id never moves more than one row per map
    task.
    """
    w = Window.partitionBy("event_id").orderBy(*version_order())
    return (readings.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1).drop("__rank"))


def bands_frame(spark: SparkSession, bands: Mapping[tuple[str, str], tuple[float, float]]) -> DataFrame:
    """A band table built from a ``{(country, fuel): (min, max)}`` mapping."""
    if not bands:
        raise ValueError("at least one price band is required")
    rows = [(c, f, float(lo), float(hi)) for (c, f), (lo, hi) in bands.items()]
    return spark.createDataFrame(rows, "country_code string, fuel_type string, min_price double, max_price double")


def clean_bands(bands: DataFrame) -> DataFrame:
    """One band per (country_code, fuel_type); copies of a row collapse."""
    return bands.select(*BAND_COLUMNS).dropDuplicates(["country_code", "fuel_type"])


def attach_bands(rows: DataFrame, bands: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to the band of its (country_code, fuel_type).

    The band table is broadcast only after its row count is checked.
    """
    b = broadcast_if_small(clean_bands(bands))
    return rows.join(b, ["country_code", "fuel_type"], how)


def in_band(price: Column | str = "price") -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return p.between(F.col("min_price"), F.col("max_price"))


def filter_in_band(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Keep rows whose price lies in the band of their pair (inclusive)."""
    cols = rows.columns
    return attach_bands(rows, bands, "inner").filter(in_band()).select(*cols)


def ingestion_time(ingested_at=None) -> Column:
    """The load-time column: a supplied timestamp, or the current time."""
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at
    return F.lit(ingested_at).cast("timestamp")


def curate(raw: DataFrame, bands: DataFrame, ingested_at=None) -> DataFrame:
    """Curated readings: typed, normalised, complete, one per event, in band.

    ``ingested_at`` fixes the load time (a ``datetime``, a timestamp string or
    a Column); by default it is the time of the action.
    """
    normalized = normalize_readings(raw)
    complete = normalized.filter(is_complete())
    latest = latest_versions(complete)
    kept = filter_in_band(latest, bands)
    return kept.withColumn("ingested_at", ingestion_time(ingested_at)).select(*CURATED_COLUMNS)
