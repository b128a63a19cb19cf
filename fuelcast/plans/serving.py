"""Which stored model serves, and when a new one may replace it.

A registry folder has one record for every change of the serving model
(:mod:`fuelcast.sources.records`).  The newest names the model that serves; the
models named before it are its archived versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import boosting
from fuelcast.settings import LABEL
from fuelcast.sources import records


def serving_model(spark: SparkSession, registry: str) -> str | None:
    record = records.newest(spark, registry)[1]
    return record and record["model_uri"]


def archived_models(spark: SparkSession, registry: str) -> list[str]:
    """Models that served before the present one, the latest first."""
    return [record["model_uri"] for record in records.history(spark, registry)[1]][1:]


def serve(spark: SparkSession, registry: str, model_uri: str) -> None:
    """Let a complete stored model serve from now on."""
    if not boosting.is_complete_model(spark, model_uri):
        raise ValueError(f"{model_uri} is not a complete model")
    records.add(spark, registry, records.newest(spark, registry)[0], {"model_uri": model_uri})


def holdout_rmse(spark: SparkSession, model_uri: str, rows: DataFrame) -> float | None:
    """Root mean squared error of a stored model's forecasts; null without rows."""
    scored = boosting.load_model(spark, model_uri).predict(rows).select(F.col(LABEL).alias("label"), "prediction")
    return boosting.regression_metrics(scored).first()["rmse"]


def promote_if_better(spark: SparkSession, registry: str, candidate: str, evaluation: DataFrame) -> DataFrame:
    """Let the candidate serve if it forecasts the evaluation rows better than the serving model.

    On a tie, and without evaluation rows, the serving model stays.  Returns one
    row: evaluation_rows, serving_rmse, candidate_rmse and promoted.
    """
    evaluation = evaluation.checkpoint(eager=True)
    errors = [holdout_rmse(spark, uri, evaluation) for uri in (serving_model(spark, registry), candidate)]
    promoted = None not in errors and errors[1] < errors[0]
    if promoted:
        serve(spark, registry, candidate)
    return spark.createDataFrame([(evaluation.count(), *errors, promoted)],
                                 "evaluation_rows bigint, serving_rmse double, candidate_rmse double, promoted boolean")
