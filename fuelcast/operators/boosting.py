"""Next-day price model: gradient-boosted regression trees.

The fitted model is a Spark ML ``PipelineModel`` and its trees.  The pipeline holds
the fills (a SQL statement with the learned values), one indexer per categorical
input built from the learned vocabulary, a one-hot encoder and a vector assembler.
The trees split on the same indicators and numbers, read from the category codes.
The model is stored with its metrics, feature lists, input schema and the first five
training rows beside it, and reloads to give identical predictions.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import encoding
from fuelcast.operators.trees import Trees, fit_trees
from fuelcast.runtime import shared_work_dir
from fuelcast.settings import (CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES, NUMERIC_FEATURES, BoostingConfig)

log = logging.getLogger(__name__)

PREDICTION_COL = "prediction"


@dataclass
class FittedModel:
    """A fitted model; after fitting also the values it learned, which ``save_model`` lists in tables."""

    preprocessing: PipelineModel
    trees: Trees
    category_fills: dict = field(default_factory=dict)
    numeric_fills: dict = field(default_factory=dict)
    vocabulary: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``prediction`` column (all other columns kept)."""
        trees = self.trees

        def forecast(*inputs: pd.Series) -> pd.Series:
            return pd.Series(trees.predict(np.array(inputs, "float64")))

        forecast.__annotations__ = {"inputs": pd.Series, "return": pd.Series}
        price = F.pandas_udf(forecast, "double")(*encoding.code_columns(), *encoding.number_columns())
        return self.preprocessing.transform(df).select(*df.columns, price.alias(PREDICTION_COL))


def learn_preprocessing(train: DataFrame) -> tuple[dict, dict, dict, DataFrame]:
    """Fill values and vocabulary from training rows; returns them and the vocabulary table."""
    cat_rows = encoding.category_fill_values(train).collect()
    cat_fills = {r["column_name"]: r["fill_value"] for r in cat_rows}
    num_rows = encoding.numeric_fill_values(train).collect()
    num_fills = {r["column_name"]: r["fill_value"] for r in num_rows}
    vocab_df = encoding.one_hot_vocabulary(train, cat_fills)
    vocabulary: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in vocab_df.orderBy("column_name", "slot").collect():
        vocabulary[r["column_name"]].append(r["value"])
    return cat_fills, num_fills, vocabulary, vocab_df


def fit_model(train: DataFrame, config: BoostingConfig = BoostingConfig()) -> FittedModel:
    """Fit fills, encoding and boosted trees on ``train`` (rows with the 12 inputs and the label)."""
    spark = train.sparkSession
    cat_fills, num_fills, vocabulary, _ = learn_preprocessing(train)
    prep = PipelineModel(stages=encoding.preprocessing_stages(spark, cat_fills, num_fills, vocabulary))
    shared_work_dir(spark)  # names the checkpoint folder
    trees = fit_trees(prep.transform(train), encoding.code_columns(), encoding.number_columns(),
                      [len(vocabulary[c]) for c in CATEGORICAL_FEATURES], LABEL, config)
    return FittedModel(prep, trees, cat_fills, num_fills, vocabulary)


def feature_matrix(model: FittedModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features`` (array of doubles) and ``label``."""
    out = model.preprocessing.transform(rows)
    return out.select(*keep, vector_to_array(encoding.FEATURES_COL).alias("features"), F.col(LABEL).alias("label"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse and r2 of ``prediction`` against ``label``.

    r2 = 1 - SSE / SST; with constant labels it is 1.0 for a perfect fit and
    0.0 otherwise; below two rows it is null.
    """
    err = F.col(label) - F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), F.var_pop(label).alias("var"),
                 F.avg(label).alias("mean"))
    sst = F.col("var") * F.col("rows")
    r2 = (F.when(F.col("rows") < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / sst))
    return agg.select(F.col("rows").cast("long").alias("rows"), "rmse", r2.alias("r2"))


def learning_curve(model: FittedModel, validation: DataFrame) -> DataFrame:
    """Validation rmse of the first k trees, for every k, from one pass over the rows."""
    trees = model.trees

    def errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            *inputs, left = rows.to_numpy("float64").T
            left = left - trees.base
            squares = []
            for step in trees.steps(np.array(inputs)):
                left = left - step
                squares.append(left @ left)
            yield pd.DataFrame({"trees": range(1, len(squares) + 1), "squares": squares, "n": len(rows)})

    inputs = model.preprocessing.transform(validation).select(*encoding.code_columns(), *encoding.number_columns(), LABEL)
    sums = inputs.mapInPandas(errors, "trees int, squares double, n long").groupBy("trees")
    return sums.agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))


# --- storage -----------------------------------------------------------------

def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_small(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def feature_list_rows() -> list[tuple]:
    rows = [("model_features", i + 1, c) for i, c in enumerate(MODEL_FEATURES)]
    rows += [("categorical_features", i + 1, c) for i, c in enumerate(CATEGORICAL_FEATURES)]
    rows += [("numeric_features", i + 1, c) for i, c in enumerate(NUMERIC_FEATURES)]
    return rows


def save_model(model: FittedModel, root: str, metrics: dict, input_example: DataFrame,
               input_schema: list[tuple[str, str]]) -> None:
    """Store the pipeline and, beside it, metrics, feature lists, schema, fills and example rows.

    The metrics table is written last and marks a complete model.
    """
    spark = input_example.sparkSession
    model.preprocessing.write().overwrite().save(_path(root, "pipeline"))
    trees = model.trees
    _write_small(spark, [(i, trees.base, *(x[i].tolist() for x in (trees.column, trees.split, trees.value)))
                         for i in range(len(trees.column))],
                 "tree int, base double, column array<int>, split array<double>, value array<double>",
                 _path(root, "trees"))
    _write_small(spark, feature_list_rows(), "list_name string, position int, column_name string",
                 _path(root, "feature_lists"))
    _write_small(spark, input_schema, "column_name string, data_type string", _path(root, "input_schema"))
    _write_small(spark, [(k, v) for k, v in model.category_fills.items()], "column_name string, fill_value string",
                 _path(root, "category_fills"))
    _write_small(spark, [(k, v) for k, v in model.numeric_fills.items()], "column_name string, fill_value double",
                 _path(root, "numeric_fills"))
    _write_small(spark, [(c, v, i) for c, vals in model.vocabulary.items() for i, v in enumerate(vals)],
                 "column_name string, value string, slot int", _path(root, "vocabulary"))
    input_example.coalesce(1).write.mode("overwrite").parquet(_path(root, "input_example"))
    _write_small(spark, [(int(metrics["train_rows"]), int(metrics["validation_rows"]), metrics["rmse"],
                          metrics["r2"], json.dumps(metrics.get("config", {})))],
                 "train_rows bigint, validation_rows bigint, rmse double, r2 double, config string",
                 _path(root, "metrics"))


def load_model(spark: SparkSession, root: str) -> FittedModel:
    """Load a stored model for scoring; the tables of its learned values stay where they are."""
    rows = spark.read.parquet(_path(root, "trees")).orderBy("tree").collect()
    trees = Trees(len(CATEGORICAL_FEATURES), rows[0]["base"],
                  *(np.array([r[c] for r in rows]) for c in ("column", "split", "value")))
    return FittedModel(PipelineModel.load(_path(root, "pipeline")), trees)


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "metrics"))


def stored_feature_lists(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "feature_lists"))


def stored_input_example(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "input_example"))


def is_complete_model(spark: SparkSession, root: str) -> bool:
    """True when a model folder holds a finished model (its metrics were written)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(_path(_path(root, "metrics"), "_SUCCESS"))
    return bool(path.getFileSystem(conf).exists(path))

