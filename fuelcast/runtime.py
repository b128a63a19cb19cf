"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.errors import PipelineConfigurationError

# Dimension tables up to this many rows are broadcast to every task; larger
# ones go through a regular shuffled join instead.
BROADCAST_MAX_ROWS = 200_000


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Models, staged batches and stream progress live below it, so they survive
    the loss of any executor.  A cluster session without the setting cannot
    run the stages that need durable scratch space; only a single-machine
    (``local``) session gets a fresh folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise PipelineConfigurationError(
                "spark.checkpoint.dir is not set; it must name a folder shared by the whole cluster")
        value = tempfile.mkdtemp(prefix="fuelcast-")
        sc.setCheckpointDir(value)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder below the shared work folder."""
    return f"{shared_work_dir(spark)}/fuelcast/{kind}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold few rows.

    ``df`` is counted after a ``limit(max_rows + 1)``, so the check stays cheap
    even when the table turns out to be large; a large table is returned
    unchanged and joins through a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
