"""Training, storing and reusing the next-day model for a folder of tables.

A fitted model is stored below the shared work folder under a fingerprint of
its input files, its settings and the code that fits it, so
every report over the same tables scores with the same stored model instead
of fitting its own.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import boosting
from fuelcast.operators.training import split_training_rows
from fuelcast.plans.materialized import fingerprint
from fuelcast.runtime import shared_work_dir
from fuelcast.settings import LABEL, MODEL_FEATURES, TrainingConfig
from fuelcast.sources import tables


def train_and_store(features: DataFrame, root: str, config: TrainingConfig = TrainingConfig()) -> dict:
    """Split, fit on the train rows, evaluate on the validation rows and store the model.

    Returns the metrics (train_rows, validation_rows, rmse, r2).
    """
    split, n, t = split_training_rows(features, config.validation_ratio, config.min_training_rows)
    split = split.checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    validation = split.filter(F.col("split") == "validation")
    model = boosting.fit_model(train, config.boosting)
    predictions = model.predict(validation).select(F.col(LABEL).alias("label"), "prediction")
    m = boosting.regression_metrics(predictions).first()
    metrics = {"train_rows": t, "validation_rows": n - t, "rmse": m["rmse"], "r2": m["r2"],
               "config": asdict(config)}
    example = split.filter(F.col("position") <= 5).select("position", *MODEL_FEATURES)
    schema = [(f.name, f.dataType.simpleString()) for f in split.select(*MODEL_FEATURES).schema.fields]
    boosting.save_model(model, root, metrics, example, schema)
    return metrics


def model_root(spark: SparkSession, folder: str, config: TrainingConfig = TrainingConfig()) -> str:
    paths = [tables.table_path(folder, tables.PRICE_READINGS), tables.table_path(folder, tables.PRICE_BANDS)]
    return f"{shared_work_dir(spark)}/fuelcast/models/{fingerprint(spark, paths, repr(config))}"


def ensure_model(spark: SparkSession, folder: str, features: DataFrame,
                 config: TrainingConfig = TrainingConfig()) -> str:
    """Location of the stored model for these tables, fitting it first when absent."""
    root = model_root(spark, folder, config)
    if not boosting.is_complete_model(spark, root):
        train_and_store(features, root, config)
    return root
