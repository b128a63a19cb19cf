import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelcast.operators.features import FEATURE_COLUMNS, build_features

SILVER = ("event_id string, country_code string, region_code string, city string, station_id string, brand string, "
          "fuel_type string, currency string, price double, tax_percent double, latitude double, longitude double, "
          "effective_date date, collected_at_ts timestamp, source_api string, ingested_at timestamp")


def silver_rows(spark, prices_by_day, station="US-001"):
    rows = []
    for i, (day, price) in enumerate(prices_by_day):
        at = dt.datetime.combine(day, dt.time(8, 0))
        rows.append((f"evt-{i}", "US", "UT", "Lehi", station, "CHEVRON", "GASOLINE", "USD", price, 9.0,
                     40.391617, -111.850769, day, at, "mock-api", at + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, SILVER)


def test_eight_day_series(spark):
    start = dt.date(2026, 4, 1)
    silver = silver_rows(spark, [(start + dt.timedelta(days=i), 3.0 + 0.1 * i) for i in range(8)])
    out = build_features(silver).orderBy("effective_date").collect()
    assert [r.asDict() for r in out][0].keys() == set(FEATURE_COLUMNS) or list(out[0].asDict()) == FEATURE_COLUMNS
    assert all(r.geohash == "9x0my" and r.stations_count == 1 and r.station_price_stddev == 0 for r in out)
    expect = [  # avg, ma7, ma30, vol, lag, label, dow, weekend
        (3.0, 3.0, 3.0, 0.0, None, 3.1, 4, 0), (3.1, 3.05, 3.05, 0.05, 3.0, 3.2, 5, 0),
        (3.2, 3.1, 3.1, 0.081650, 3.1, 3.3, 6, 0), (3.3, 3.15, 3.15, 0.111803, 3.2, 3.4, 7, 1),
        (3.4, 3.2, 3.2, 0.141421, 3.3, 3.5, 1, 1), (3.5, 3.25, 3.25, 0.170783, 3.4, 3.6, 2, 0),
        (3.6, 3.3, 3.3, 0.2, 3.5, 3.7, 3, 0), (3.7, 3.4, 3.35, 0.2, 3.6, None, 4, 0)]
    for r, e in zip(out, expect):
        got = (r.avg_price, r.moving_avg_7d, r.moving_avg_30d, r.volatility_7d, r.lag_1d_price,
               r.target_next_day_price, r.day_of_week, r.is_weekend)
        for g, x in zip(got, e):
            assert (g is None and x is None) or g == pytest.approx(x, abs=1e-6)


def test_windows_count_rows_not_days(spark):
    silver = silver_rows(spark, [(dt.date(2026, 4, 1), 3.0), (dt.date(2026, 4, 2), 4.0), (dt.date(2026, 4, 10), 8.0)])
    last = build_features(silver).orderBy(F.col("effective_date").desc()).first()
    assert last.moving_avg_7d == pytest.approx(5.0) and last.lag_1d_price == 4.0


def test_daily_mean_weights_observations_and_counts_stations(spark):
    day = dt.date(2026, 4, 1)
    rows = silver_rows(spark, [(day, 3.0), (day, 4.0)], station="S1").unionByName(
        silver_rows(spark, [(day, 8.0)], station="S2").withColumn("event_id", F.lit("other")))
    r = build_features(rows).first()
    assert r.avg_price == pytest.approx(5.0) and r.stations_count == 2
    assert r.station_price_stddev == pytest.approx((((3 - 5) ** 2 + (4 - 5) ** 2 + (8 - 5) ** 2) / 3) ** 0.5)


def test_null_brand_is_its_own_series(spark):
    day = dt.date(2026, 4, 1)
    rows = silver_rows(spark, [(day, 3.0)]).unionByName(
        silver_rows(spark, [(day, 4.0)]).withColumn("brand", F.lit(None).cast("string")))
    assert build_features(rows).count() == 2


def test_feature_plan_has_no_python_and_no_global_window(spark):
    silver = silver_rows(spark, [(dt.date(2026, 4, 1), 3.0)])
    plan = build_features(silver)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "SinglePartition" not in plan
