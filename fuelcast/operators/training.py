"""Training rows and their chronological split.

Training rows are feature rows with a label and complete history (non-null
``target_next_day_price``, ``avg_price``, both moving averages and the lag),
so each series loses its first and last observed day.  Rows are numbered
1..n by day, then by series key (ascending, nulls first); the first
``t = min(n - 1, max(1, floor(n * (1 - ratio))))`` train and the rest
validate, so one day can fall on both sides.

Numbering never moves all rows, nor all rows of a day, into one task: rows are
dealt by ranges of (day, series), so a position is the number of rows in earlier
ranges plus the place within the range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError
from fuelcast.runtime import broadcast_if_small
from fuelcast.settings import DAILY_KEY, LABEL, MIN_TRAINING_ROWS, MODEL_FEATURES

TRAINING_COLUMNS = ["effective_date", *MODEL_FEATURES, LABEL]
REQUIRED_FOR_TRAINING = [LABEL, "avg_price", "moving_avg_7d", "moving_avg_30d", "lag_1d_price"]
SPLIT_COLUMNS = [*TRAINING_COLUMNS, "position", "split"]


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training, with the 12 inputs, the label and the day."""
    return features.dropna(subset=REQUIRED_FOR_TRAINING).select(*TRAINING_COLUMNS)


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``position`` (1..n) in (effective_date, series key nulls first) order.

    The sorted ranges are checkpointed, since their bounds come from a sample
    and must be the same when rows are counted and when they are numbered.
    """
    order = [F.col(c).asc_nulls_first() for c in DAILY_KEY]
    # The id of a row is its partition's number in the upper bits and its place in the lower 33.
    ranges = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
              .withColumn("__range", F.shiftright("__id", 33)))
    counts = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    place = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return (ranges.join(broadcast_if_small(offsets), "__range")
            .withColumn("position", (F.col("__offset") + place + 1).cast("long")).drop("__range", "__id", "__offset"))


def train_size(n: int, validation_ratio: float) -> int:
    return min(n - 1, max(1, math.floor(n * (1.0 - validation_ratio))))


def split_training_rows(features: DataFrame, validation_ratio: float = 0.2,
                        min_rows: int = MIN_TRAINING_ROWS) -> tuple[DataFrame, int, int]:
    """Training rows with ``position`` and ``split``; returns (rows, n, t).

    Numbering checkpoints the rows, so every later pass over the split reads
    them instead of recomputing the features.  Raises
    :class:`PipelineConfigurationError` below ``min_rows`` rows.
    """
    positioned = with_positions(training_rows(features))
    n = positioned.count()
    if n < min_rows:
        raise PipelineConfigurationError(f"need at least {min_rows} training rows, found {n}")
    t = train_size(n, validation_ratio)
    split = F.when(F.col("position") <= F.lit(t), F.lit("train")).otherwise(F.lit("validation"))
    return positioned.withColumn("split", split).select(*SPLIT_COLUMNS), n, t
