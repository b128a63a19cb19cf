"""Daily features as each day's run saw them, free of later readings and corrections.

The run for day D starts at 04:30 UTC on the day after and sees the readings
collected until then.  A version of a report therefore holds from the first
run that sees it until the run that sees its correction.  Daily prices are
kept with the runs they hold for, and each series replays its own runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.curation import filter_in_band, is_complete, normalize_readings, version_order
from fuelcast.operators.features import FEATURE_COLUMNS, add_cells, daily_aggregates
from fuelcast.settings import DAILY_KEY, LONG_WINDOW_ROWS, SERIES_KEY, SHORT_WINDOW_ROWS

RUN_START_MINUTES = 4 * 60 + 30
_DAY = 86_400_000_000  # microseconds


def first_run(collected_at: str) -> Column:
    """The day whose run is the first to see a reading collected at that time."""
    micros = F.unix_micros(collected_at) - (RUN_START_MINUTES * 60_000_000 + 1)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))


def versions_by_run(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """Curated versions of every report with the runs they hold for: ``first`` up to, not including, ``until``."""
    seen = normalize_readings(raw).where(is_complete()).withColumn("first", first_run("collected_at_ts"))
    newest = Window.partitionBy("event_id", "first").orderBy(*version_order())
    kept = seen.withColumn("rank", F.row_number().over(newest)).where("rank = 1").drop("rank")
    kept = kept.withColumn("until", F.lead("first").over(Window.partitionBy("event_id").orderBy("first")))
    # No run before a reading's own day uses it.
    return (filter_in_band(kept, bands).withColumn("first", F.greatest("first", "effective_date"))
            .where(F.col("until").isNull() | (F.col("until") > F.col("first"))))


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """Rolling features of one series; ``rows`` are its daily prices by run, and the days to report."""
    report = rows[rows["reported"]].sort_values("effective_date")
    changes = rows[~rows["reported"]]
    days, place = np.unique(changes["effective_date"].to_numpy("datetime64[D]"), return_inverse=True)
    total, count = changes["total"].to_numpy(float), changes["readings"].to_numpy(np.int64)
    ends = changes["until"].notna().to_numpy()
    when = np.concatenate([changes["first"].to_numpy("datetime64[D]"),
                           changes["until"][ends].to_numpy("datetime64[D]")])
    place_of = np.concatenate([place, place[ends]])
    total_of, count_of = np.concatenate([total, -total[ends]]), np.concatenate([count, -count[ends]])
    order = np.argsort(when, kind="stable")
    when, place_of, total_of, count_of = when[order], place_of[order], total_of[order], count_of[order]

    final_total, final_count = np.zeros(len(days)), np.zeros(len(days), np.int64)
    np.add.at(final_total, place[~ends], total[~ends])
    np.add.at(final_count, place[~ends], count[~ends])
    lasting = np.flatnonzero(final_count)

    totals, counts, done, out = np.zeros(len(days)), np.zeros(len(days), np.int64), 0, []
    for day in report["effective_date"].to_numpy("datetime64[D]"):
        upto = np.searchsorted(when, day, "right")
        np.add.at(totals, place_of[done:upto], total_of[done:upto])
        np.add.at(counts, place_of[done:upto], count_of[done:upto])
        done = upto
        observed = np.flatnonzero(counts[:np.searchsorted(days, day, "right")])[-LONG_WINDOW_ROWS:]
        prices = totals[observed] / counts[observed]
        later = lasting[np.searchsorted(days[lasting], day, "right"):][:1]
        out.append((prices[-SHORT_WINDOW_ROWS:].mean(), prices.mean(), prices[-SHORT_WINDOW_ROWS:].std(),
                    prices[-2] if len(prices) > 1 else None,
                    final_total[later[0]] / final_count[later[0]] if len(later) else None))
    rolling = pd.DataFrame(out, columns=["moving_avg_7d", "moving_avg_30d", "volatility_7d", "lag_1d_price",
                                         "target_next_day_price"], index=report.index, dtype=float)
    own = report[["effective_date", *SERIES_KEY, "avg_price", "station_price_stddev", "stations_count"]]
    return pd.concat([own, rolling], axis=1)


def point_in_time_features(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """The rows of each day as that day's run saw them; the label alone comes from all readings.

    A series sends one row per day and set of runs to its task, however many
    readings it has.
    """
    versions = versions_by_run(raw, bands)
    on_time = daily_aggregates(versions.where(F.col("first") == F.col("effective_date")))
    by_run = add_cells(versions).groupBy(*DAILY_KEY, "first", "until").agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("readings"))
    rows = (on_time.withColumn("reported", F.lit(True))
            .unionByName(by_run.withColumn("reported", F.lit(False)), allowMissingColumns=True))
    schema = ("effective_date date, country_code string, fuel_type string, brand string, geohash string, "
              "avg_price double, station_price_stddev double, stations_count bigint, moving_avg_7d double, "
              "moving_avg_30d double, volatility_7d double, lag_1d_price double, target_next_day_price double")
    day = F.dayofweek("effective_date")
    return (rows.groupBy(*SERIES_KEY).applyInPandas(_replay, schema)
            .withColumns({"day_of_week": day, "is_weekend": F.when(day.isin(1, 7), 1).otherwise(0)})
            .select(*FEATURE_COLUMNS))
