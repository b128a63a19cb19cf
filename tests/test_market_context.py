"""Worked examples of price history, competitors, drift, quantiles and replaced tables; all rows are made up."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from fuelcast.operators.drift import categorical_drift, numeric_drift
from fuelcast.operators.forecast_eval import forecast_drift
from fuelcast.operators.proximity import nearby_prices
from fuelcast.operators.quantiles import exact_quantiles
from fuelcast.operators.trends import price_history

SERIES = "country_code string, fuel_type string, brand string, geohash string"


def test_price_history_splits_a_week_over_two_months(spark):
    days = [(date(2029, 4, 30), 4.0), (date(2029, 5, 1), 6.0), (date(2029, 5, 6), 5.0), (date(2029, 5, 7), 9.0)]
    features = spark.createDataFrame([(d, "BR", "DIESEL", None, "abcde", p) for d, p in days],
                                     f"effective_date date, {SERIES}, avg_price double")
    rows = {(r.period, r.period_start): (r.observed_days, r.avg_price, r.first_price, r.last_price)
            for r in price_history(features).collect()}
    assert rows == {("week", date(2029, 4, 30)): (3, 5.0, 4.0, 5.0), ("week", date(2029, 5, 7)): (1, 9.0, 9.0, 9.0),
                    ("month", date(2029, 4, 1)): (1, 4.0, 4.0, 4.0),
                    ("month", date(2029, 5, 1)): (3, 20.0 / 3, 6.0, 9.0)}


def test_competitors_across_the_date_line_and_at_the_pole(spark):
    board = spark.createDataFrame([
        ("west", 5.0, 10.0, 179.99), ("east", 4.0, 10.0, -179.99), ("far", 1.0, 10.0, 179.9),
        ("pole-a", 3.0, 89.99, 0.0), ("pole-b", 3.0, 89.99, 180.0), ("alone", 2.0, -30.0, 20.0)],
        "station_id string, price double, latitude double, longitude double").selectExpr(
        "'BR' AS country_code", "'DIESEL' AS fuel_type", "*")
    rows = {r.station_id: (r.competitors, r.cheaper_competitors, r.min_competitor_price) for r in nearby_prices(board).collect()}
    assert rows == {"west": (1, 1, 4.0), "east": (1, 0, 5.0), "far": (0, 0, None), "pole-a": (1, 0, 3.0),
                    "pole-b": (1, 0, 3.0), "alone": (0, 0, None)}
    wider = {r.station_id: r.competitors for r in nearby_prices(board, radius_km=20.0).collect()}
    assert wider["far"] == 2


def test_categorical_drift(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "brand string")
    live = spark.createDataFrame([("a",), ("c",)], "brand string")
    row = categorical_drift(train, live, ["brand"]).first()
    assert (row.train_null_share, row.live_null_share, row.unseen_share) == (0.25, 0.0, 0.5)
    assert row.distance == pytest.approx((2 / 3 - 1 / 2 + 1 / 3 + 1 / 2) / 2)
    empty = categorical_drift(train, live.limit(0), ["brand"]).first()
    assert (empty.live_null_share, empty.unseen_share, empty.distance) == (None, None, None)
    unlearned = categorical_drift(train.limit(0), live, ["brand"]).first()
    assert (unlearned.unseen_share, unlearned.distance) == (None, None)


def test_numeric_drift_is_the_greatest_gap_between_distributions(spark):
    train = spark.range(1000).select(F.col("id").cast("double").alias("avg_price"))
    live = spark.range(250, 1250).select(F.when(F.col("id") < 1240, F.col("id").cast("double")).alias("avg_price"))
    there, back = (numeric_drift(a, b, ["avg_price"]).first() for a, b in ((train, live), (live, train)))
    assert there.live_null_share == 0.01
    assert there.distance == pytest.approx(0.25, abs=0.01) and back.distance == pytest.approx(there.distance)
    assert numeric_drift(train, live.limit(0), ["avg_price"]).first().distance is None


def test_forecast_drift_keeps_days_and_models_without_a_match(spark):
    day, next_day = date(2029, 5, 1), date(2029, 5, 2)
    features = spark.createDataFrame([(day, "BR", "DIESEL", None, "abcde", 5.0)], f"effective_date date, {SERIES}, avg_price double")
    forecasts = spark.createDataFrame(
        [("m1", "BR", "DIESEL", None, "abcde", day, 5.5), ("m1", "BR", "DIESEL", None, "abcde", next_day, 5.5),
         ("m2", "BR", "DIESEL", None, "abcde", day, 5.0)],
        f"model_uri string, {SERIES}, prediction_for_date date, predicted_price_next_day double")
    models = spark.createDataFrame([("m1", 0.25, 0.9), ("m3", 0.1, 0.9)], "model_uri string, rmse double, r2 double")
    rows = {(r.model_uri, r.prediction_for_date): (r.matched_rows, r.live_rmse, r.drift)
            for r in forecast_drift(forecasts, features, models).collect()}
    assert rows == {("m1", day): (1, 0.5, 0.25), ("m1", next_day): (0, None, None), ("m2", day): (1, 0.0, None)}


def test_exact_quantile_is_the_value_at_its_rank(spark):
    values = spark.range(1, 5001).select(F.lit("x").alias("k"), (F.col("id") % 1000).cast("double").alias("value"))
    rank = F.ceil(F.col("n") * 90 / 100)
    assert exact_quantiles(values, ["k"], 0.9, rank, rank, accuracy=1000).first()["quantile"] == 899.0
    assert exact_quantiles(values.limit(0), ["k"], 0.9, rank, rank).count() == 0


CURATED = ("event_id string, country_code string, region_code string, city string, station_id string, brand string, "
           "fuel_type string, currency string, price double, tax_percent double, latitude double, longitude double, "
           "effective_date date, collected_at_ts timestamp, source_api string, ingested_at timestamp")


def _curated(spark, prices):
    blank = [None] * 7
    return spark.createDataFrame([(k, *blank, p, float("nan"), *[None] * 6) for k, p in prices.items()], CURATED)


def test_latest_day_reports_read_that_day_alone(spark, small_tables):
    from fuelcast.plans import feature_reports, market_reports
    for report in (feature_reports.latest_day_trend, market_reports.top_movers_latest_day,
                   market_reports.most_volatile_cells, market_reports.cheapest_cells_latest_day):
        plan = report(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        filters = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert "effective_date" in filters and " = " in filters, (report.__name__, plan)


def test_fingerprint_follows_every_input_file(spark, tmp_path):
    from fuelcast.plans.materialized import fingerprint
    spark.range(4).repartition(2).write.parquet(str(tmp_path / "t" / "part=1"))
    before = fingerprint(spark, [str(tmp_path / "t")])
    assert fingerprint(spark, [str(tmp_path / "t")]) == before
    assert fingerprint(spark, [str(tmp_path / "t")], "other settings") != before
    spark.range(4).write.parquet(str(tmp_path / "t" / "part=2"))
    assert fingerprint(spark, [str(tmp_path / "t")]) != before
