"""Intermediate tables kept in the shared work folder, so lost executors cost no more than one stage, and whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.runtime import new_work_path


def staged(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, which cuts its lineage."""
    path = new_work_path(df.sparkSession, f"llm-{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row``, so that working columns never clash with columns of any name."""
    return docs.select(F.struct("*").alias("row"))


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without rows whose ``doc_id`` is among those of ``dropped``; rows without one stay."""
    kept = whole_rows(docs).withColumn("id", F.col("row.doc_id")).join(dropped.select(F.col("doc_id").alias("id")), "id", "left_anti")
    return kept.select("row.*")
