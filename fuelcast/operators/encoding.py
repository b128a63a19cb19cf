"""Model preprocessing learned from the training split.

* Categorical inputs: nulls become the column's most frequent training value
  (ties to the smallest value); each value seen in training gets one
  indicator slot, in ascending code-point order; an unseen value sets none.
* Numeric inputs: NaN counts as null; nulls become the column's exact
  training median (mean of the two middle values for an even count).

The fill values and the vocabulary are computed with distributed aggregates;
the resulting Spark ML stages carry them as plain parameters, so a saved
pipeline reproduces them exactly.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError
from fuelcast.operators.quantiles import exact_quantiles
from fuelcast.runtime import broadcast_if_small
from fuelcast.settings import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES_COL = "features"


def _stack(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    """(column_name, value) pairs, one per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def category_fill_values(train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Most frequent non-null training value per categorical column (null if none)."""
    counts = _stack(train, columns, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("value").isNull(), F.negative("n"), F.col("value"))
    return counts.groupBy("column_name").agg(F.min_by("value", order).alias("fill_value"))


def _numeric_values(train: DataFrame, columns: list[str]) -> DataFrame:
    stacked = _stack(train, columns, "double")
    return stacked.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))


def exact_medians(values: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``column_name``; nulls ignored."""
    n = F.col("n")
    medians = exact_quantiles(values, ["column_name"], 0.5, F.floor((n + 1) / 2), F.floor(n / 2) + 1, accuracy)
    return medians.withColumnRenamed("quantile", "fill_value")


def numeric_fill_values(train: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Exact training median per numeric column (NaN as null; null if none)."""
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    medians = exact_medians(_numeric_values(train, columns))
    return names.join(medians, "column_name", "left")


def approx_numeric_fill_values(train: DataFrame, columns: list[str] = NUMERIC_FEATURES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate training median per numeric column (rank error at most n / accuracy)."""
    vals = _numeric_values(train, columns)
    return vals.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("fill_value"))


def fill_categories(df: DataFrame, fills: dict[str, str | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


def one_hot_vocabulary(train: DataFrame, cat_fills: dict[str, str | None],
                       columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(column_name, value, slot, vector_index) for every category value seen in training."""
    filled = fill_categories(train.select(*columns), cat_fills)
    seen = _stack(filled, columns, "string").filter(F.col("value").isNotNull()).distinct()
    slot = (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int")
    vocab = seen.withColumn("slot", slot)
    order = train.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, ord int")
    sizes = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("size")).join(order, "column_name", "right")
    running = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_name", F.coalesce(F.sum(F.coalesce("size", F.lit(0))).over(running),
                                                     F.lit(0)).cast("int").alias("offset"))
    return (vocab.join(broadcast_if_small(offsets), "column_name")
            .select("column_name", "value", "slot", (F.col("slot") + F.col("offset")).cast("int").alias("vector_index")))


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fill_column(name: str) -> str:
    return f"__filled_{name}"


def _code_column(name: str) -> str:
    return f"__index_{name}"


def code_columns(columns: list[str] = CATEGORICAL_FEATURES) -> list[str]:
    """Where the stages put the slot of each category; an unseen value has the first unused slot."""
    return [_code_column(c) for c in columns]


def number_columns(columns: list[str] = NUMERIC_FEATURES) -> list[str]:
    """Where the stages put the filled numbers."""
    return [_fill_column(c) for c in columns]


def preprocessing_stages(spark: SparkSession, cat_fills: dict[str, str | None],
                         num_fills: dict[str, float | None], vocabulary: dict[str, list[str]],
                         categorical: list[str] = CATEGORICAL_FEATURES,
                         numeric: list[str] = NUMERIC_FEATURES) -> list[Transformer]:
    """Spark ML stages that fill, one-hot encode and assemble the model inputs."""
    missing = [c for c in categorical if cat_fills.get(c) is None] + [c for c in numeric if num_fills.get(c) is None]
    if missing:
        raise PipelineConfigurationError(f"training columns without any value: {', '.join(missing)}")
    exprs = [f"coalesce({c}, {sql_string(cat_fills[c])}) AS {_fill_column(c)}" for c in categorical]
    exprs += [f"coalesce(nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE)), CAST({float(num_fills[c])!r} AS DOUBLE))"
              f" AS {_fill_column(c)}" for c in numeric]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    indexers = [StringIndexerModel.from_labels(vocabulary.get(c, []), inputCol=_fill_column(c),
                                               outputCol=_code_column(c), handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=code_columns(categorical),
                            outputCols=[f"__onehot_{c}" for c in categorical], dropLast=True)
    # The encoder only needs the indexers' category counts, which it reads
    # from column metadata; fitting on an empty frame runs no job.
    empty = spark.createDataFrame([], ", ".join([f"{c} string" for c in categorical]
                                                + [f"{c} double" for c in numeric]))
    staged = fill.transform(empty)
    for ix in indexers:
        staged = ix.transform(staged)
    encoder_model = encoder.fit(staged)
    assembler = VectorAssembler(inputCols=[f"__onehot_{c}" for c in categorical] + number_columns(numeric),
                                outputCol=FEATURES_COL)
    return [fill, *indexers, encoder_model, assembler]


def drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__filled_") or c.startswith("__index_")
                     or c.startswith("__onehot_")])
