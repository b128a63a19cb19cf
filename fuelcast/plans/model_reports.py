"""Training-set, preprocessing, model and forecast reports for a folder of tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError
from fuelcast.operators import boosting, drift, encoding, scoring
from fuelcast.operators.features import build_features, latest_date
from fuelcast.operators.quantiles import exact_quantiles
from fuelcast.operators.training import split_training_rows, training_rows
from fuelcast.plans import inputs, jobs, modeling, serving, sql_common
from fuelcast.plans.materialized import fingerprint
from fuelcast.runtime import new_work_path, shared_work_dir
from fuelcast.settings import LABEL, MODEL_FEATURES, SERIES_KEY, TrainingConfig
from fuelcast.sources import tables


def _split(spark: SparkSession, folder: str, config: TrainingConfig = TrainingConfig()) -> DataFrame:
    rows, _, _ = split_training_rows(inputs.daily_features(spark, folder), config.validation_ratio,
                                     config.min_training_rows)
    return rows.checkpoint(eager=True)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).filter(F.col("split") == "train")


def training_set_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows numbered by time and split chronologically into train and validation."""
    return _split(spark, folder)


def category_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent training value of each categorical input."""
    return encoding.category_fill_values(_train(spark, folder))


def numeric_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact training median of each numeric input."""
    return encoding.numeric_fill_values(_train(spark, folder))


def approx_numeric_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate training median of each numeric input, for very large training sets."""
    return encoding.approx_numeric_fill_values(_train(spark, folder))


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator slots of the one-hot encoding learned from the training split."""
    train = _train(spark, folder)
    fills = {r[0]: r[1] for r in encoding.category_fill_values(train).collect()}
    return encoding.one_hot_vocabulary(train, fills)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric feature vector and label of every training row, with train-learned fills and slots."""
    split = _split(spark, folder)
    cat, num, vocab, _ = boosting.learn_preprocessing(split.filter(F.col("split") == "train"))
    prep = PipelineModel(stages=encoding.preprocessing_stages(spark, cat, num, vocab))
    out = prep.transform(split)
    return out.select("effective_date", *SERIES_KEY, "split",
                      vector_to_array(encoding.FEATURES_COL).alias("features"), F.col(LABEL).alias("label"))


def input_example_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five training rows, inputs before any fill."""
    return _split(spark, folder).filter(F.col("position") <= 5).select("position", *MODEL_FEATURES)


def _baseline_metrics(validation: DataFrame, forecast) -> DataFrame:
    preds = validation.select(F.col(LABEL).alias("label"), forecast.alias("prediction"))
    return boosting.regression_metrics(preds)


def persistence_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of 'tomorrow equals today' on the validation rows."""
    validation = _split(spark, folder).filter(F.col("split") == "validation")
    m = _baseline_metrics(validation, F.col("avg_price"))
    return m.select(F.col("rows").alias("validation_rows"), "rmse", "r2")


def _train_label_mean(split: DataFrame) -> float:
    return split.filter(F.col("split") == "train").agg(F.avg(LABEL)).first()[0]


def mean_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the constant 'mean training label' forecast on the validation rows."""
    split = _split(spark, folder)
    mean = _train_label_mean(split)
    m = _baseline_metrics(split.filter(F.col("split") == "validation"), F.lit(mean))
    return m.select(F.lit(mean).alias("train_label_mean"), F.col("rows").alias("validation_rows"), "rmse", "r2")


def _model(spark: SparkSession, folder: str) -> tuple[str, boosting.FittedModel]:
    root = modeling.ensure_model(spark, folder, inputs.daily_features(spark, folder))
    return root, boosting.load_model(spark, root)


def train_next_day_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or reuse) the stored next-day model; its row counts and holdout error."""
    root = modeling.ensure_model(spark, folder, inputs.daily_features(spark, folder))
    return boosting.stored_metrics(spark, root).select("train_rows", "validation_rows", "rmse", "r2")


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The model's forecast for every validation row."""
    _, model = _model(spark, folder)
    validation = _split(spark, folder).filter(F.col("split") == "validation")
    return model.predict(validation).select("effective_date", *SERIES_KEY, F.col(LABEL).alias("label"),
                                            F.col("prediction").cast("double").alias("prediction"))


def saved_model_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The feature lists stored beside the model, read back."""
    root, _ = _model(spark, folder)
    return boosting.stored_feature_lists(spark, root)


def model_baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The model's holdout rmse against the constant-mean and persistence baselines."""
    root, _ = _model(spark, folder)
    model_rmse = boosting.stored_metrics(spark, root).first()["rmse"]
    split = _split(spark, folder)
    validation = split.filter(F.col("split") == "validation")
    mean = _train_label_mean(split)
    err_mean = F.col(LABEL) - F.lit(mean)
    err_persist = F.col(LABEL) - F.col("avg_price")
    out = validation.agg(
        F.count(F.lit(1)).alias("validation_rows"),
        F.sqrt(F.avg(err_mean * err_mean)).alias("mean_rmse"),
        F.sqrt(F.avg(err_persist * err_persist)).alias("persistence_rmse"))
    return out.select("validation_rows", F.lit(model_rmse).alias("model_rmse"), "mean_rmse", "persistence_rmse",
                      (F.lit(model_rmse) < F.col("mean_rmse")).alias("beats_mean"))


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rmse after each added tree."""
    _, model = _model(spark, folder)
    validation = _split(spark, folder).filter(F.col("split") == "validation")
    return boosting.learning_curve(model, validation)


def score_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Store next-day forecasts for every series observed on the latest feature day."""
    root, model = _model(spark, folder)
    predictions = scoring.score_latest(model, inputs.daily_features(spark, folder), root)
    return jobs.publish(predictions, new_work_path(spark, "predictions"))


def forecast_intervals(spark: SparkSession, folder: str, percent: int = 90) -> DataFrame:
    """Next-day forecasts with a price range that held for ``percent`` of the market's holdout errors."""
    market = ["country_code", "fuel_type"]
    root, model = _model(spark, folder)
    errors = holdout_predictions(spark, folder).select(*market, F.abs(F.col("label") - F.col("prediction")).alias("value"))
    rank = F.ceil(F.col("n") * percent / 100)
    margins = exact_quantiles(errors, market, percent / 100, rank, rank)
    forecasts = scoring.score_latest(model, inputs.daily_features(spark, folder), root)
    price = F.col("predicted_price_next_day")
    return forecasts.join(margins, market, "left").select(
        "effective_date", *SERIES_KEY, "prediction_for_date", price,
        (price - F.col("quantile")).alias("lower_price"), (price + F.col("quantile")).alias("upper_price"))


def model_input_drift(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per model input, how far the last ``days`` days differ from the rows the model was trained on."""
    features = inputs.daily_features(spark, folder)
    live = features.where(F.col("effective_date") > F.date_sub(F.lit(latest_date(features)), days))
    return drift.input_drift(_train(spark, folder), live)


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for every historical feature row, beside the next observed price."""
    _, model = _model(spark, folder)
    return scoring.score_history(model, inputs.daily_features(spark, folder))


def walk_forward_backtest(spark: SparkSession, folder: str, days: int = 7,
                          config: TrainingConfig = TrainingConfig(), concurrent_fits: int = 7) -> DataFrame:
    """For each of the last ``days`` training days: fit on earlier days, score that day.

    The fits are independent, so up to ``concurrent_fits`` of them are
    submitted at once; each is a distributed Spark ML fit, and their many
    small jobs share the cluster instead of running back to back.
    """
    from concurrent.futures import ThreadPoolExecutor

    rows = training_rows(inputs.daily_features(spark, folder)).checkpoint(eager=True)
    last_days = sorted(r[0] for r in rows.select("effective_date").distinct()
                       .orderBy(F.col("effective_date").desc()).limit(days).collect())
    fit_counts = {r[0]: r[1] for r in rows.groupBy("effective_date").count().collect()}
    for day in last_days:
        before = sum(n for d, n in fit_counts.items() if d < day)
        if before < config.min_training_rows:
            raise PipelineConfigurationError(
                f"{day}: need at least {config.min_training_rows} rows before the day, found {before}")

    def evaluate(day):
        history = rows.filter(F.col("effective_date") < F.lit(day))
        model = boosting.fit_model(history, config.boosting)
        scored = model.predict(rows.filter(F.col("effective_date") == F.lit(day)))
        err = F.col(LABEL) - F.col("prediction")
        m = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                       F.avg(F.abs(err)).alias("mae")).first()
        fit_rows = sum(n for d, n in fit_counts.items() if d < day)
        return (day, fit_rows, m["n"], m["rmse"], m["mae"])

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_fits, len(last_days)))) as pool:
        results = list(pool.map(evaluate, last_days))
    return spark.createDataFrame(results, "evaluation_date date, fit_rows bigint, scored_rows bigint, "
                                          "rmse double, mae double")


_F = sql_common.feature_ctes()
_SPLIT = f"""{_F},
tr AS (SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price, moving_avg_7d, moving_avg_30d,
  volatility_7d, lag_1d_price, stations_count, day_of_week, is_weekend, target_next_day_price FROM features
  WHERE target_next_day_price IS NOT NULL AND avg_price IS NOT NULL AND moving_avg_7d IS NOT NULL
  AND moving_avg_30d IS NOT NULL AND lag_1d_price IS NOT NULL),
pos AS (SELECT *, CAST(row_number() OVER (ORDER BY effective_date, country_code NULLS FIRST, fuel_type NULLS FIRST,
  brand NULLS FIRST, geohash NULLS FIRST) AS BIGINT) AS position FROM tr),
cut AS (SELECT least(count(*) - 1, greatest(1, CAST(floor(count(*) * 0.8) AS BIGINT))) AS t FROM tr),
split AS (SELECT pos.*, CASE WHEN position <= t THEN 'train' ELSE 'validation' END AS split FROM pos, cut)"""

TRAINING_SET_SPLIT_SQL = f"""WITH {_SPLIT}
SELECT * FROM split"""

INPUT_EXAMPLE_ROWS_SQL = f"""WITH {_SPLIT}
SELECT position, country_code, fuel_type, brand, geohash, avg_price, moving_avg_7d, moving_avg_30d, volatility_7d,
  lag_1d_price, stations_count, day_of_week, is_weekend FROM split WHERE position <= 5"""

_CATS = ["country_code", "fuel_type", "brand", "geohash"]
_NUMS = ["avg_price", "moving_avg_7d", "moving_avg_30d", "volatility_7d", "lag_1d_price", "stations_count",
         "day_of_week", "is_weekend"]

CATEGORY_FILL_VALUES_SQL = f"""WITH {_SPLIT},
train AS (SELECT * FROM split WHERE split = 'train'),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM train" for c in _CATS)}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, arg_min(value, (value IS NULL, -n, value)) AS fill_value FROM c GROUP BY column_name"""

NUMERIC_FILL_VALUES_SQL = f"""WITH {_SPLIT},
train AS (SELECT * FROM split WHERE split = 'train'),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM train" for c in _NUMS)})
SELECT column_name, median(CASE WHEN isnan(value) THEN NULL ELSE value END) AS fill_value FROM v GROUP BY column_name"""

ONE_HOT_VOCABULARY_SQL = f"""WITH {_SPLIT},
train AS (SELECT * FROM split WHERE split = 'train'),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS ord, {c} AS value FROM train" for i, c in enumerate(_CATS))}),
c AS (SELECT column_name, ord, value, count(*) AS n FROM v GROUP BY ALL),
fill AS (SELECT column_name, arg_min(value, (value IS NULL, -n, value)) AS f FROM c GROUP BY column_name),
d AS (SELECT DISTINCT v.column_name, v.ord, coalesce(v.value, fill.f) AS value FROM v JOIN fill USING (column_name)
  WHERE coalesce(v.value, fill.f) IS NOT NULL),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS slot FROM d),
sz AS (SELECT ord, count(*) AS size FROM d GROUP BY ord),
off AS (SELECT ord, coalesce(sum(size) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM sz)
SELECT column_name, value, slot, CAST(slot + o AS INTEGER) AS vector_index FROM s JOIN off USING (ord)"""

PERSISTENCE_FORECAST_METRICS_SQL = f"""WITH {_SPLIT},
v AS (SELECT target_next_day_price AS y, avg_price AS p FROM split WHERE split = 'validation'),
a AS (SELECT count(*) AS n, sum((y - p) ^ 2) AS sse, sqrt(avg((y - p) ^ 2)) AS rmse,
  sum((y - (SELECT avg(y) FROM v)) ^ 2) AS sst FROM v)
SELECT CAST(n AS BIGINT) AS validation_rows, rmse,
  CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a"""

MEAN_FORECAST_METRICS_SQL = f"""WITH {_SPLIT},
m AS (SELECT avg(target_next_day_price) AS p FROM split WHERE split = 'train'),
v AS (SELECT target_next_day_price AS y, m.p AS p FROM split, m WHERE split = 'validation'),
a AS (SELECT count(*) AS n, sum((y - p) ^ 2) AS sse, sqrt(avg((y - p) ^ 2)) AS rmse,
  sum((y - (SELECT avg(y) FROM v)) ^ 2) AS sst FROM v)
SELECT (SELECT p FROM m) AS train_label_mean, CAST(n AS BIGINT) AS validation_rows, rmse,
  CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a"""

SAVED_MODEL_SPEC_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{ln}', {i + 1}, '{c}')" for ln, cols in
    [("model_features", _CATS + _NUMS), ("categorical_features", _CATS), ("numeric_features", _NUMS)]
    for i, c in enumerate(cols)) + ") AS t(list_name, position, column_name)"


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole daily chain over the folder's raw readings; returns the new predictions."""
    paths = [tables.table_path(folder, name) for name in (tables.PRICE_READINGS, tables.PRICE_BANDS)]
    work = f"{shared_work_dir(spark)}/fuelcast/refresh/{fingerprint(spark, paths)}"
    return jobs.daily_refresh(spark, *paths, work, raw_format="parquet", ingested_at=inputs.REPORT_LOAD_TIME)


def retrain_and_promote(spark: SparkSession, folder: str, days: int = 30, config: TrainingConfig = TrainingConfig()) -> DataFrame:
    """Let a model of all readings replace one that ends ``days`` days earlier, if it forecasts the days since then better."""
    curated, features = inputs.curated_readings(spark, folder), inputs.daily_features(spark, folder)
    cut = F.date_sub(F.lit(latest_date(curated)), days)
    registry = new_work_path(spark, "serving")
    earlier = f"{registry}/models/earlier"
    modeling.train_and_store(build_features(curated.where(F.col("effective_date") <= cut)), earlier, config)
    serving.serve(spark, f"{registry}/served", earlier)
    candidate = modeling.ensure_model(spark, folder, features, config)
    unseen = _split(spark, folder, config).where((F.col("split") == "validation") & (F.col("effective_date") > cut))
    return serving.promote_if_better(spark, f"{registry}/served", candidate, unseen)
