"""Writers: every stage replaces its whole output table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    ``partition_by`` lays the table out in folders (for example by
    ``effective_date``) so that later date filters prune whole folders.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
