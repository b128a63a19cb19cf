"""Derived tables stored once per set of inputs and read by every later report.

Curated readings and daily features are what the daily jobs store; reports
read them instead of re-deriving them from raw readings each time.  A table
is keyed by a fingerprint of its input files (paths, sizes, modification times)
and of the code and settings that derive it, written to a private folder and renamed
into place, so a half-written table is never read and concurrent builders
cannot interleave.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.runtime import shared_work_dir

_PACKAGE = Path(__file__).resolve().parent.parent
# What shapes the stored tables and models.
_SOURCES = ["settings.py", "functions/*.py", "operators/*.py", "sources/*.py", "plans/*.py"]


@cache
def _code_digest() -> str:
    h = hashlib.sha1()
    for path in sorted(path for pattern in _SOURCES for path in _PACKAGE.glob(pattern)):
        h.update(path.read_bytes())
    return h.hexdigest()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_signature(spark: SparkSession, paths: list[str]) -> list:
    """Number and digest of the files below each path; any changed, added or removed file alters it."""
    out = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        out.append([path, *files.agg(F.count(F.lit(1)), digest).first()])
    return out


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    text = json.dumps({"inputs": input_signature(spark, paths), "code": _code_digest(), "extra": extra},
                      sort_keys=True)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def stored(spark: SparkSession, name: str, paths: list[str], build: Callable[[], DataFrame],
           extra: str = "", partition_by: str | None = None) -> DataFrame:
    """The table ``name`` derived from ``paths``, building and storing it on first use.

    With ``partition_by``, filters on that column read only its matching folders.
    """
    root = f"{shared_work_dir(spark)}/fuelcast/tables/{fingerprint(spark, paths, extra)}/{name}"
    final, fs = _fs(spark, root)
    marker, _ = _fs(spark, f"{root}/_SUCCESS")
    if not fs.exists(marker):
        private = f"{root}.building-{uuid.uuid4().hex}"
        table = build()
        if partition_by:  # about one file for each value, more where a value has many rows
            table.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(private)
        else:
            table.write.parquet(private)
        tmp, _ = _fs(spark, private)
        fs.mkdirs(final.getParent())
        if not fs.rename(tmp, final):
            # Another builder finished first; its table is identical.
            fs.delete(tmp, True)
    df = spark.read.parquet(root)
    return df
