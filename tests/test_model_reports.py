"""Laws of the model and approximate reports, checked on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from fuelcast.plans import market_reports, model_reports
from fuelcast.plans.inputs import curated_readings


@pytest.fixture(scope="module")
def metrics(spark, small_tables):
    return model_reports.train_next_day_model(spark, small_tables).first()


def test_training_metrics(metrics):
    assert metrics.rmse >= 0 and metrics.r2 <= 1
    n = metrics.train_rows + metrics.validation_rows
    assert metrics.train_rows == min(n - 1, max(1, int(n * 0.8)))


def test_holdout_rows_give_the_stored_rmse(spark, small_tables, metrics):
    preds = model_reports.holdout_predictions(spark, small_tables)
    assert preds.count() == metrics.validation_rows
    assert preds.filter(F.col("prediction").isNull()).count() == 0
    rmse = preds.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert rmse == pytest.approx(metrics.rmse, rel=1e-9)


def test_learning_curve_ends_at_model_rmse(spark, small_tables, metrics):
    curve = model_reports.boosting_learning_curve(spark, small_tables).orderBy("trees").collect()
    assert [r.trees for r in curve] == list(range(1, 301))
    assert curve[-1].rmse == pytest.approx(metrics.rmse, rel=1e-6)


def test_history_agrees_with_latest_day_scoring(spark, small_tables):
    latest = model_reports.score_latest_day(spark, small_tables)
    again = model_reports.score_latest_day(spark, small_tables)
    key = ["country_code", "fuel_type", "brand", "geohash"]
    a = {tuple(r[k] for k in key): r.predicted_price_next_day for r in latest.collect()}
    b = {tuple(r[k] for k in key): r.predicted_price_next_day for r in again.collect()}
    assert a == b and a
    day = latest.first().effective_date
    hist = model_reports.score_history(spark, small_tables).filter(F.col("effective_date") == F.lit(day))
    h = {tuple(r[k] for k in key): r.predicted_price_next_day for r in hist.collect()}
    assert h == a
    row = latest.first()
    assert (row.prediction_for_date - row.effective_date).days == 1


def test_baselines_compare_on_the_same_rows(spark, small_tables, metrics):
    cmp = model_reports.model_baseline_comparison(spark, small_tables).first()
    mean = model_reports.mean_forecast_metrics(spark, small_tables).first()
    persist = model_reports.persistence_forecast_metrics(spark, small_tables).first()
    assert cmp.validation_rows == mean.validation_rows == persist.validation_rows == metrics.validation_rows
    assert cmp.mean_rmse == pytest.approx(mean.rmse) and cmp.persistence_rmse == pytest.approx(persist.rmse)
    assert cmp.model_rmse == pytest.approx(metrics.rmse) and cmp.beats_mean == (cmp.model_rmse < cmp.mean_rmse)


def test_saved_feature_lists(spark, small_tables):
    rows = model_reports.saved_model_spec(spark, small_tables).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.list_name, {})[r.position] = r.column_name
    assert len(lists["model_features"]) == 12
    assert [lists["categorical_features"][i] for i in range(1, 5)] == ["country_code", "fuel_type", "brand",
                                                                       "geohash"]


def test_approximate_station_counts_within_bounds(spark, small_tables):
    from fuelcast.plans.inputs import daily_features
    exact = {tuple(r[:5]): r.stations_count for r in daily_features(spark, small_tables)
             .select("effective_date", "country_code", "fuel_type", "brand", "geohash", "stations_count").collect()}
    approx = {tuple(r[:5]): r.approx_stations
              for r in market_reports.approx_cell_station_counts(spark, small_tables).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.1 * v)


def test_approximate_quantiles_within_rank_bounds(spark, small_tables):
    curated = curated_readings(spark, small_tables)
    prices = {}
    for r in curated.select("effective_date", "country_code", "fuel_type", "price").collect():
        prices.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in market_reports.approx_daily_price_quantiles(spark, small_tables).collect():
        vals = sorted(prices[(r.effective_date, r.country_code, r.fuel_type)])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_approximate_medians_within_rank_bounds(spark, small_tables):
    split = model_reports.training_set_split(spark, small_tables).filter(F.col("split") == "train")
    for r in model_reports.approx_numeric_fill_values(spark, small_tables).collect():
        vals = sorted(float(x[0]) for x in split.select(r.column_name).collect() if x[0] is not None)
        n = len(vals)
        ranks = [i + 1 for i, x in enumerate(vals) if x == r.fill_value]
        assert any(abs(rk - n / 2) <= 0.01 * n + 1 for rk in ranks)
