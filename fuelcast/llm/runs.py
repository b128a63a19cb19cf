"""Find passages of a text that repeat themselves at once, such as loops of generated text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.automaton import repetitions

WORDS_AT_ONCE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_stretches(words: list[bytes], size: int) -> list[tuple[int, int]]:
    """Stretches (start, end) covered by windows of ``size`` words that occur more than once in the text."""
    if len(words) <= size:
        return []
    hashes, width = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        mixed = hashes * MIX
        hashes = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(32))) + hashes[step:]
        width += step
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    starts = np.flatnonzero(np.isin(hashes, twice))
    breaks = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, -1)] + size).tolist()))


def runs_of(words: list[bytes], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a text.

    All but the last period of a run occurs again one period later, so every
    run lies within one stretch of repeated windows; no other words are looked at.
    """
    size = max(1, least_length * (least_repeats - 1) // least_repeats)
    return [(start + at, length, period) for start, end in repeated_stretches(words, size) if end - start >= least_length
            for at, length, period in repetitions(words[start:end], least_length, least_repeats)]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, without those that follow the first period of a run, joined by spaces."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least_length: int = 24, least_repeats: int = 3) -> DataFrame:
    """Every document's runs, and its text with each run reduced to its first period.

    A run is a stretch of words in which each equals the one a period before,
    as long as it can be, of at least ``least_length`` words and
    ``least_repeats`` periods (two or more).  Returns doc_id, runs (array of
    start, length and smallest period, counted in words) and text (words joined
    by one space).  A null or empty text has no run and gives an empty text.
    Texts of any length are read whole; memory grows with the longest one.
    Rows that repeat are treated one by one, and columns other than doc_id and
    text are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, runs, texts, size = 0, [], [], 0
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                found = runs_of(words, least_length, least_repeats)
                runs.append([dict(zip(("start", "length", "period"), one)) for one in found])
                texts.append(collapsed(words, found).decode())
                size += len(words)
                if size >= WORDS_AT_ONCE or row + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, row + 1 - first), pa.array(runs, run_type), pa.array(texts, pa.string())],
                        ["doc_id", "runs", "text"])
                    first, runs, texts, size = row + 1, [], [], 0

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document, the number of runs, the run with the most periods, and digests of all runs and of the text.

    Equal numbers of periods go to the run that starts first, then to the
    shorter period.  A document without runs has nulls for it.
    """
    def more_periods(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", none, more_periods)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
