"""Long-range price history of every series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.settings import SERIES_KEY


def price_history(features: DataFrame) -> DataFrame:
    """Weekly and monthly price summary per series, from its daily rows.

    Every observed day weighs the same however many readings it had.  A period
    without observed days has no row; periods that the data cut off stay.
    Weeks start on Monday.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("effective_date", name).alias("period_start"))
                        for name in ("week", "month")])
    rows = features.select("effective_date", *SERIES_KEY, "avg_price", F.inline(periods))
    return rows.groupBy("period", "period_start", *SERIES_KEY).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("avg_price").alias("avg_price"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        F.min_by("avg_price", "effective_date").alias("first_price"),
        F.max_by("avg_price", "effective_date").alias("last_price"))
