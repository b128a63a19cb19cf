"""How far the values that a model scores differ from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.settings import CATEGORICAL_FEATURES, NUMERIC_FEATURES

QUANTILES = 500


def _values(train: DataFrame, live: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(input_name, value, in_train, in_live) of every row and column of both sides."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("input_name"), F.col(c).cast(kind).alias("value")) for c in columns]))
    sides = [df.select(pairs).withColumns({"in_train": F.lit(here), "in_live": F.lit(not here)})
             for df, here in ((train, True), (live, False))]
    return sides[0].unionAll(sides[1])


def _null_share(side: str) -> Column:
    missing = F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0))
    return F.try_divide(missing.cast("double"), F.sum(side))


def categorical_drift(train: DataFrame, live: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Null shares, share of unseen live values, and half the summed difference of the values' shares."""
    counts = _values(train, live, columns, "string").groupBy("input_name", "value").agg(
        F.count_if("in_train").alias("in_train"), F.count_if("in_live").alias("in_live"))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("input_name").agg(
        _null_share("in_train").alias("train_null_share"), _null_share("in_live").alias("live_null_share"),
        F.sum(F.when(known, F.col("in_train"))).alias("train_values"),
        F.sum(F.when(known, F.col("in_live"))).alias("live_values"))
    # One row for each column.
    rows = counts.join(F.broadcast(totals), "input_name")
    share = {side: F.try_divide(F.col(f"in_{side}").cast("double"), F.col(f"{side}_values")) for side in ("train", "live")}
    unseen = F.when(F.col("train_values") > 0, F.when(F.col("in_train") == 0, share["live"]).otherwise(share["live"] * 0))
    return rows.groupBy("input_name", "train_null_share", "live_null_share").agg(
        F.sum(F.when(known, unseen)).alias("unseen_share"),
        (F.sum(F.when(known, F.abs(share["train"] - share["live"]))) / 2).alias("distance"))


def _steps(points: str, step: int) -> Column:
    """Where a side's distribution function rises, marked by ``step``."""
    return F.transform(points, lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))


def numeric_drift(train: DataFrame, live: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Null shares, and the greatest difference between the two distribution functions (within 0.003).

    Each side is summed up by 500 evenly spaced quantiles of a mergeable sketch.
    """
    grid = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    rows = _values(train, live, columns, "double")
    sketches = {f"{side}_points": F.percentile_approx(F.when(F.col(f"in_{side}"), F.col("value")), grid, 10_000)
                for side in ("train", "live")}
    sides = rows.groupBy("input_name").agg(
        *[F.try_divide(F.count_if(F.col(f"in_{side}") & F.col("value").isNull()).cast("double"), F.count_if(f"in_{side}"))
          .alias(f"{side}_null_share") for side in ("train", "live")],
        *[sketch.alias(name) for name, sketch in sketches.items()])
    steps = F.concat(_steps("train_points", 1), _steps("live_points", -1))
    shares = ["train_null_share", "live_null_share"]
    apart = F.abs(F.sum("step").over(Window.partitionBy("input_name").orderBy("x"))) / QUANTILES
    return (sides.select("input_name", *shares, F.inline_outer(steps)).withColumn("apart", apart)
            .groupBy("input_name", *shares).agg(F.lit(None).cast("double").alias("unseen_share"),
                                                F.max("apart").alias("distance")))


def input_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """One row per model input.  Measures that need a value on a side without any are null."""
    return categorical_drift(train, live).unionByName(numeric_drift(train, live))
