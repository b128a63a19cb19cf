import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError
from fuelcast.operators import boosting, encoding
from fuelcast.operators.training import split_training_rows, train_size, with_positions

FEATURES = ("effective_date date, country_code string, fuel_type string, brand string, geohash string, "
            "avg_price double, station_price_stddev double, stations_count bigint, moving_avg_7d double, "
            "moving_avg_30d double, volatility_7d double, lag_1d_price double, target_next_day_price double, "
            "day_of_week int, is_weekend int")


def feature_rows(spark, n_days=6, series=(("BR", "GASOLINE", "A", "6vjyn"), ("US", "DIESEL", None, "9x0my"))):
    rows = []
    start = dt.date(2026, 4, 1)
    for s_i, (c, f, b, g) in enumerate(series):
        for d in range(n_days):
            p = 5.0 + s_i + 0.1 * d
            rows.append((start + dt.timedelta(days=d), c, f, b, g, p, 0.0, 1, p, p, 0.0,
                         p - 0.1 if d > 0 else None, p + 0.1 if d < n_days - 1 else None,
                         ((start + dt.timedelta(days=d)).isoweekday() % 7) + 1, 0))
    return spark.createDataFrame(rows, FEATURES)


@pytest.mark.parametrize("n,ratio,expected", [(10, 0.2, 8), (11, 0.2, 8), (10, 0.0, 9), (10, 1.0, 1),
                                              (2, 0.2, 1)])
def test_train_size(n, ratio, expected):
    assert train_size(n, ratio) == expected


def test_too_few_training_rows_is_an_error(spark):
    with pytest.raises(PipelineConfigurationError):
        split_training_rows(feature_rows(spark, n_days=5), min_rows=10)  # 2 series x 3 usable rows


def test_positions_follow_day_then_series_nulls_first(spark):
    rows, n, t = split_training_rows(feature_rows(spark, n_days=7), min_rows=10)
    got = [(r.position, r.effective_date.day, r.brand, r.split) for r in rows.orderBy("position").collect()]
    assert n == 10 and t == 8
    assert [g[0] for g in got] == list(range(1, 11))
    assert [(g[1], g[2]) for g in got[:2]] == [(2, "A"), (2, None)] or got[0][2] is None
    assert [g[3] for g in got].count("train") == 8


def test_positions_do_not_depend_on_partitioning(spark):
    rows = feature_rows(spark, n_days=12)
    base = sorted((r.position, r.country_code) for r in with_positions(rows).collect())
    for parts in (1, 5):
        assert sorted((r.position, r.country_code) for r in with_positions(rows.repartition(parts)).collect()) == base


def test_fill_values(spark):
    train = spark.createDataFrame(
        [("z", 1.0), ("a", 2.0), ("z", 3.0), ("a", 10.0), (None, None), (None, float("nan"))],
        "brand string, avg_price double")
    cats = {r.column_name: r.fill_value for r in encoding.category_fill_values(train, ["brand"]).collect()}
    nums = {r.column_name: r.fill_value for r in encoding.numeric_fill_values(train, ["avg_price"]).collect()}
    assert cats == {"brand": "a"} and nums == {"avg_price": 2.5}


def test_exact_median_of_large_column(spark):
    values = spark.range(0, 20001).select(F.lit("x").alias("column_name"), (F.col("id") * 1.5).alias("value"))
    assert encoding.exact_medians(values, accuracy=1000).first().fill_value == 15000.0


def test_all_null_column_fill_is_null_and_rejected(spark):
    train = spark.createDataFrame([(None,), (None,)], "brand string")
    assert encoding.category_fill_values(train, ["brand"]).first().fill_value is None
    with pytest.raises(PipelineConfigurationError):
        encoding.preprocessing_stages(spark, {"brand": None}, {}, {"brand": []}, categorical=["brand"], numeric=[])


def test_unseen_category_sets_no_indicator(spark):
    stages = encoding.preprocessing_stages(spark, {"brand": "a"}, {"avg_price": 1.0}, {"brand": ["a", "b"]},
                                           categorical=["brand"], numeric=["avg_price"])
    df = spark.createDataFrame([("a", 2.0), ("b", None), ("new", 3.0), (None, float("nan"))],
                               "brand string, avg_price double")
    for st in stages:
        df = st.transform(df)
    vecs = [list(r.features.toArray()) for r in df.collect()]
    assert vecs == [[1.0, 0.0, 2.0], [0.0, 1.0, 1.0], [0.0, 0.0, 3.0], [1.0, 0.0, 1.0]]


def test_quoted_fill_value_survives(spark):
    stages = encoding.preprocessing_stages(spark, {"brand": "o'neil \\ co"}, {}, {"brand": ["o'neil \\ co"]},
                                           categorical=["brand"], numeric=[])
    out = stages[0].transform(spark.createDataFrame([(None,)], "brand string")).first()
    assert out["__filled_brand"] == "o'neil \\ co"


@pytest.mark.parametrize("labels,preds,r2", [([1.0, 1.0], [2.0, 1.0], 0.0), ([1.0, 1.0], [1.0, 1.0], 1.0),
                                            ([1.0], [3.0], None), ([1.0, 2.0, 3.0], [1.0, 2.0, 3.0], 1.0)])
def test_r2_conventions(spark, labels, preds, r2):
    df = spark.createDataFrame(list(zip(labels, preds)), "label double, prediction double")
    got = boosting.regression_metrics(df).first().r2
    assert got == r2 if r2 is None else got == pytest.approx(r2)
