"""Exact quantiles of few groups, however many values each has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(values: DataFrame, keys: list[str], share: float, low_rank: Column, high_rank: Column,
                    accuracy: int = 100_000) -> DataFrame:
    """(keys, quantile): mean of the values at two exact ranks near ``share`` of each group.

    The ranks are expressions on ``n``, the group's number of non-null values.
    An exact percentile would hold every distinct value of a group in one
    task.  Here an approximate one brackets the ranks, values below the
    bracket are only counted and the few inside it are ranked.  The brackets,
    one row per group, pass through the driver: use it for columns or markets,
    not for groups that grow with the data.  Keys are not null.
    """
    vals = values.where(F.col("value").isNotNull()).select(*keys, "value")
    spread = 5.0 / accuracy  # the approximation is off by at most 1 / accuracy of the ranks
    brackets = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [max(0.0, share - spread), min(1.0, share + spread)], accuracy).alias("b"))
    brackets = brackets.select(*keys, low_rank.cast("bigint").alias("low_rank"), high_rank.cast("bigint").alias("high_rank"),
                               F.col("b")[0].alias("least"), F.col("b")[1].alias("greatest"))
    known = values.sparkSession.createDataFrame(brackets.collect(), brackets.schema)
    inside = F.when(F.col("value") >= F.col("least"), F.col("value"))  # null: below the bracket
    counts = (vals.join(F.broadcast(known), keys).where(F.col("value") <= F.col("greatest"))
              .groupBy(*keys, "low_rank", "high_rank", inside.alias("value")).agg(F.count(F.lit(1)).alias("copies")))
    order = Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first())
    upto = F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto)
    at = lambda rank: F.min(F.when(F.col("upto") >= F.col(rank), F.col("value")))
    return ranked.groupBy(*keys).agg(((at("low_rank") + at("high_rank")) / 2).alias("quantile"))
