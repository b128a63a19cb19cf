"""Remove passages that an earlier document holds, by rolling hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.packed import pack, unpack

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
ANCHOR = 5  # words of the short windows that decide which bucket a window goes to
WINDOWS_AT_ONCE = 1 << 20
CHARS_PER_BUCKET = 15_000_000
BUCKET_SCHEMA = "bucket int, hashes binary, docs binary, places binary, found binary"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2**64."""
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))])
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def rolling_hashes(words: np.ndarray, size: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes, from one running sum."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    up, down = powers
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * down[:len(words)])])
    rolled = (sums[size:] - sums[:-size]) * up[:n]
    rolled ^= rolled >> np.uint64(32)
    return rolled * np.uint64(0xD6E8FEB86659FD93)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, doubling the reach of each pass."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _spans(docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rows (doc, first, last) of neighbouring window places in the same document."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    ends = np.flatnonzero((np.diff(docs) != 0) | (np.diff(places) > 1))
    first, last = np.concatenate([[0], ends + 1]), np.concatenate([ends, [len(docs) - 1]])
    return np.stack([docs[first], places[first], places[last]], axis=1) if len(docs) else np.zeros((0, 3), np.int64)


def _earlier_copy(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.minimum.reduceat(docs[order], starts)
    out = np.empty(len(hashes), bool)
    out[order] = docs[order] > np.repeat(least, np.diff(starts, append=len(hashes)))
    return out


def _bucketed(parts: list[tuple], buckets: int) -> Iterator[dict]:
    """One row for each bucket; windows that repeat among ``parts`` are settled here and not sent on."""
    hashes, anchors, places = (np.concatenate([part[i] for part in parts]) for i in (1, 2, 3))
    docs = np.repeat(np.array([part[0] for part in parts], np.int64), [len(part[1]) for part in parts])
    copies = _earlier_copy(hashes, docs)
    found = _spans(docs[copies], places[copies]).tobytes()
    hashes, docs, places = hashes[~copies], docs[~copies], places[~copies]
    bucket = (anchors[~copies] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    for value, at in zip(present, np.split(order, starts[1:])):
        yield {"bucket": int(value), "hashes": hashes[at].tobytes(), "docs": pack(docs[at]),
               "places": pack(places[at]), "found": found}
        found = b""


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, first, last): first and last start of neighbouring windows that an earlier document holds.

    Every window of every text is hashed.  Windows with the same words share
    their smallest hash of five words, which decides their bucket; so a bucket
    sees all copies of its windows, and neighbours mostly stay together.  A
    window goes to its bucket once for each batch of documents, however many
    of them hold it.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, -(-chars // CHARS_PER_BUCKET))
    anchor = min(ANCHOR, window)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, powers = [], 0, _powers(1 << 12)

        def flush():
            return pa.RecordBatch.from_pylist(list(_bucketed(parts, buckets)), schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = text.as_py().encode().split()
                if len(words) < window:
                    continue
                if len(words) > len(powers[0]):
                    powers = _powers(2 * len(words))
                values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                hashes = rolling_hashes(values, window, powers)
                anchors = sliding_minimum(rolling_hashes(values, anchor, powers), window - anchor + 1)
                parts.append((doc, hashes, anchors, np.arange(len(hashes))))
                waiting += len(hashes)
                if waiting >= WINDOWS_AT_ONCE:
                    yield flush()
                    parts, waiting = [], 0
        if parts:
            yield flush()

    schema = pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in ("hashes", "docs", "places", "found")]])

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in group["hashes"]])
        ids, places = (np.concatenate([unpack(x) for x in group[c]]) for c in ("docs", "places"))
        copies = _earlier_copy(hashes, ids)
        settled = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 3) for x in group["found"]])
        return pd.DataFrame(np.concatenate([settled, _spans(ids[copies], places[copies])]),
                            columns=["doc_id", "first", "last"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return (texts.mapInArrow(hashed, BUCKET_SCHEMA).groupBy("bucket")
            .applyInPandas(settle, "doc_id bigint, first bigint, last bigint"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every row.

    A word goes if it lies in a window of ``window`` words that also starts in
    a document with a smaller ``doc_id``, judged on the texts as given.  Null
    texts have no words.  Rows without a ``doc_id`` keep all words and are no
    one's earlier copy; rows that share one are one document.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, firsts, lasts in zip(*[batch.column(c) for c in ("text", "firsts", "lasts")]):
                words = (text.as_py() or "").encode().split()
                kept = words
                if firsts.is_valid:
                    # Starts and ends of the covered runs, summed up word by word.
                    change = np.zeros(len(words) + 1 + window, np.int64)
                    np.add.at(change, np.array(firsts.as_py(), np.int64), 1)
                    np.add.at(change, np.array(lasts.as_py(), np.int64) + window, -1)
                    covered = np.cumsum(change)[:len(words)]
                    kept = [words[i] for i in np.flatnonzero(covered == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            counts, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text").join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"))
