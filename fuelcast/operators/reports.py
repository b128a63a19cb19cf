"""Analytics over curated readings and daily features.

Every report is a lazy DataFrame built from grouped aggregates (partial on the
map side) and windows over already-aggregated tables.  Top-k reports rank with
``row_number`` and a rank filter, which Spark plans as a per-task top-k before
the shuffle, so a hot group never ships more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.features import add_cells, daily_aggregates, series_window
from fuelcast.settings import COUNTRY_CURRENCY, DAILY_KEY, SERIES_KEY


def safe_ratio(num, den):
    """num / den, null when den is zero or null."""
    return F.when(den != F.lit(0), num / den)


def utc_day(ts_col: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


# --- series and day-over-day views of the feature table -------------------

def series_coverage(features: DataFrame) -> DataFrame:
    w = series_window()
    gaps = features.select(*SERIES_KEY, "effective_date",
                           (F.datediff("effective_date", F.lag("effective_date").over(w)) - 1).alias("gap"))
    agg = gaps.groupBy(*SERIES_KEY).agg(
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return agg.select(
        *SERIES_KEY, "first_date", "last_date", "observed_days",
        span.alias("span_days"),
        (span - F.col("observed_days")).cast("int").alias("missing_days"),
        "longest_gap_days",
        F.greatest(F.col("observed_days") - 2, F.lit(0)).cast("long").alias("training_rows"),
    )


def daily_price_changes(features: DataFrame) -> DataFrame:
    w = series_window()
    prev_day = F.lag("effective_date").over(w)
    staged = features.select(*DAILY_KEY, "avg_price", "lag_1d_price",
                             F.datediff("effective_date", prev_day).cast("int").alias("gap_days"))
    change = F.col("avg_price") - F.col("lag_1d_price")
    return staged.filter(F.col("lag_1d_price").isNotNull()).select(
        *DAILY_KEY, "avg_price", "lag_1d_price",
        change.alias("change"),
        safe_ratio(change, F.col("lag_1d_price")).alias("pct_change"),
        "gap_days",
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` is an int)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_movers(changes_on_day: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        changes_on_day.filter(F.col("pct_change").isNotNull()),
        ["country_code", "fuel_type"],
        [F.abs("pct_change").desc(), F.col("brand").asc_nulls_first(), F.col("geohash").asc_nulls_first()], k)
    return ranked.select("country_code", "fuel_type", "rank", "brand", "geohash",
                         "avg_price", "lag_1d_price", "pct_change")


def most_volatile(features_on_day: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        features_on_day, ["country_code", "fuel_type"],
        [F.col("volatility_7d").desc_nulls_last(), F.col("brand").asc_nulls_first(),
         F.col("geohash").asc_nulls_first()], k)
    return ranked.select("country_code", "fuel_type", "rank", "brand", "geohash",
                         "volatility_7d", "moving_avg_7d")


def weekend_price_effect(features: DataFrame) -> DataFrame:
    weekend = F.col("is_weekend") == 1
    weekday = F.col("is_weekend") == 0
    agg = features.groupBy("country_code", "fuel_type").agg(
        F.count_if(weekend).alias("weekend_rows"),
        F.count_if(weekday).alias("weekday_rows"),
        F.avg(F.when(weekend, F.col("avg_price"))).alias("weekend_avg"),
        F.avg(F.when(weekday, F.col("avg_price"))).alias("weekday_avg"),
    )
    return agg.withColumn("difference", F.col("weekend_avg") - F.col("weekday_avg"))


# --- curated-reading views ---------------------------------------------------

def cell_price_map(curated: DataFrame) -> DataFrame:
    cells = add_cells(curated.select("effective_date", "country_code", "fuel_type", "brand", "station_id",
                                     "price", "latitude", "longitude"))
    per_day = cells.groupBy("country_code", "fuel_type", "geohash", "effective_date").agg(
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count_distinct("station_id").alias("stations"), F.count_distinct("brand").alias("brands"))
    latest = top_k_per_group(per_day, ["country_code", "fuel_type", "geohash"],
                             [F.col("effective_date").desc()], 1)
    return latest.select("country_code", "fuel_type", "geohash", F.col("effective_date").alias("last_date"),
                         "avg_price", "min_price", "max_price", "stations", "brands")


def cheapest_cells(curated_on_day: DataFrame, k: int = 10) -> DataFrame:
    cells = add_cells(curated_on_day.select("country_code", "fuel_type", "price", "latitude", "longitude"))
    per_cell = cells.groupBy("country_code", "fuel_type", "geohash").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("readings"))
    ranked = top_k_per_group(per_cell, ["country_code", "fuel_type"],
                             [F.col("avg_price").asc(), F.col("geohash").asc_nulls_first()], k)
    return ranked.select("country_code", "fuel_type", "rank", "geohash", "avg_price", "readings")


def country_fuel_daily_summary(curated: DataFrame) -> DataFrame:
    cells = add_cells(curated.select("effective_date", "country_code", "fuel_type", "station_id", "price",
                                     "latitude", "longitude"))
    return cells.groupBy("effective_date", "country_code", "fuel_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("geohash").alias("cells"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def brand_daily_prices(curated: DataFrame) -> DataFrame:
    per_brand = curated.groupBy("effective_date", "country_code", "fuel_type", "brand").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.sum("price").alias("__sum"),
        F.avg("price").alias("avg_price"),
    )
    market = Window.partitionBy("effective_date", "country_code", "fuel_type")
    market_avg = F.sum("__sum").over(market) / F.sum("readings").over(market)
    return per_brand.select(
        "effective_date", "country_code", "fuel_type", "brand", "readings", "stations", "avg_price",
        market_avg.alias("market_avg_price"),
    ).withColumn("premium", F.col("avg_price") - F.col("market_avg_price"))


def reading_price_deviation(curated: DataFrame) -> DataFrame:
    """Each reading against its (day, series) group.

    The group statistics are aggregated first and joined back, rather than
    computed with a window over the group, so a hot group is pre-aggregated
    and its readings are spread by the join's skew handling.
    """
    groups = daily_aggregates(curated).select(*DAILY_KEY, "avg_price", "station_price_stddev")
    rows = add_cells(curated.select("event_id", "station_id", "effective_date", "country_code", "fuel_type",
                                    "brand", "price", "latitude", "longitude"))
    # Null-safe keys: an ordinary equality would make the optimizer infer a
    # not-null filter on geohash and push it, with the whole geohash
    # expression inlined, below the aggregation.
    cond = [rows[c] == groups[c] for c in ("effective_date", "country_code", "fuel_type")]
    cond += [rows[c].eqNullSafe(groups[c]) for c in ("brand", "geohash")]
    joined = rows.join(groups, cond, "inner")
    deviation = rows["price"] - groups["avg_price"]
    return joined.select(
        rows["event_id"], rows["station_id"], rows["effective_date"], rows["geohash"], rows["price"],
        groups["avg_price"], deviation.alias("deviation"),
        safe_ratio(deviation, groups["station_price_stddev"]).alias("z_score"),
    )


LATEST_STATION_COLUMNS = ["station_id", "fuel_type", "event_id", "brand", "city", "price", "effective_date",
                          "collected_at_ts", "latitude", "longitude"]


def latest_station_prices(curated: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Most recently collected reading per (station, fuel), with ``extra_columns`` of that reading.

    The rank-one filter runs as a partial top-1 in every task before the
    shuffle, so the busiest station moves one row per task.
    """
    ranked = top_k_per_group(
        curated.filter(F.col("station_id").isNotNull()), ["station_id", "fuel_type"],
        [F.col("collected_at_ts").desc(), F.col("effective_date").desc(), F.col("event_id").asc()], 1)
    return ranked.select(*LATEST_STATION_COLUMNS, *extra_columns)


def approx_cell_station_counts(curated: DataFrame, rsd: float = 0.025) -> DataFrame:
    cells = add_cells(curated.select("effective_date", "country_code", "fuel_type", "brand", "station_id",
                                     "latitude", "longitude"))
    return cells.groupBy(*DAILY_KEY).agg(F.approx_count_distinct("station_id", rsd).alias("approx_stations"))


def approx_daily_price_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    agg = curated.groupBy("effective_date", "country_code", "fuel_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("__q"))
    return agg.select("effective_date", "country_code", "fuel_type", "readings",
                      F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))


def station_reporting_activity(curated: DataFrame, total_rows: int) -> DataFrame:
    agg = curated.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("effective_date").alias("active_days"),
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
        F.count_distinct("fuel_type").alias("fuel_types"),
    )
    return agg.withColumn("share", F.col("readings") / F.lit(float(total_rows)))


def late_readings_report(curated: DataFrame) -> DataFrame:
    delay = F.datediff(utc_day("collected_at_ts"), F.col("effective_date"))
    return curated.select("effective_date", delay.alias("delay")).groupBy("effective_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("delay") >= 1).alias("late_readings"),
        F.count_if(F.col("delay") <= -1).alias("early_readings"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def coordinate_problem() -> Column:
    """Why a reading's coordinates cannot be a station's position; null if they can."""
    lat, lon = F.col("latitude"), F.col("longitude")
    out_of_range = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    zero = (lat == 0) & (lon == 0)
    return F.when(out_of_range, F.lit("out_of_range")).when(zero, F.lit("zero_point"))


def invalid_coordinate_readings(curated: DataFrame) -> DataFrame:
    return (curated.select("event_id", "station_id", "latitude", "longitude", coordinate_problem().alias("problem"))
            .filter(F.col("problem").isNotNull()))


def currency_mismatch_readings(curated: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    expected = COUNTRY_CURRENCY if expected is None else expected
    want = F.lit(None).cast("string")
    for country, currency in expected.items():
        want = F.when(F.col("country_code") == F.lit(country), F.lit(currency)).otherwise(want)
    mismatch = F.col("currency").isNull() | ~F.col("currency").eqNullSafe(want)
    return curated.filter(mismatch).select("event_id", "station_id", "country_code", "currency", "price")


def station_cell_changes(curated: DataFrame) -> DataFrame:
    cells = add_cells(curated.filter(F.col("station_id").isNotNull())
                      .select("station_id", "effective_date", "latitude", "longitude"))
    per_cell = cells.groupBy("station_id", "geohash").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"))
    n_cells = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_cell.withColumn("__cells", n_cells).filter(F.col("__cells") >= 2).drop("__cells")


def source_reconciliation(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Mean prices of two curated sources where both price a station, fuel and day."""
    key = ["effective_date", "country_code", "station_id", "fuel_type"]

    def per_key(curated: DataFrame, prefix: str) -> DataFrame:
        return curated.where(F.col("station_id").isNotNull()).groupBy(*key).agg(
            F.count(F.lit(1)).alias(f"{prefix}readings"), F.avg("price").alias(f"{prefix}avg_price"))

    both = per_key(readings, "").join(per_key(feed, "feed_"), key)
    return both.select(*key, "readings", "feed_readings", "avg_price", "feed_avg_price",
                       safe_ratio(F.col("feed_avg_price"), F.col("avg_price")).alias("price_ratio"))
