"""Pack documents into as few fixed-length token sequences as possible.

Pieces are dealt out to partitions, each packed by best fit, longest first.
Partitions then exchange the documents of sequences with room left and pack them
again, until a lower bound from dual feasible functions certifies that no packing
has fewer sequences, or an exchange saves none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.storage import staged
from fuelcast.llm.tokenizing import WordEncoder

PIECES_PER_PARTITION = 50_000


def least_sequences(lengths: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """A number of sequences that no packing can beat; ``times`` says how often each length occurs, if not once.

    For each threshold t up to half the capacity, pieces longer than
    ``capacity - t`` count as a whole sequence, pieces shorter than t as
    nothing and the rest by their length; each of these is a dual feasible
    function, and the largest sum is the bound.
    """
    counts = np.bincount(lengths, times, minlength=capacity + 1).astype(np.int64)
    number = np.concatenate([[0], np.cumsum(counts)])
    total = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    rest = total[capacity - t + 1] - total[t]
    return int((whole + -(-rest // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each where it leaves the least room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = target, capacity - room
        left = room - length
        if left:
            by_room[left].append(target)
            rooms |= 1 << left
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document followed by ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        encoder, width = WordEncoder(tokenizer), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                rows += [(doc, at // width, at // 4, len(ids[at:at + width]) // 4, zlib.crc32(ids[at:at + width]))
                         for at in range(0, len(ids), width)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _pack(pieces: DataFrame, capacity: int, partitions: int, turn: int) -> DataFrame:
    """``pieces`` with sequence_id, offset and whether the sequence is full."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")  # the same after a lost task
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        full = np.bincount(sequence, lengths) == capacity
        part = int(group["part"].iloc[0])
        return group.drop(columns="part").assign(
            sequence_id=((turn << 24 | part) << 28) + sequence, offset=offset, full=full[sequence])

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(partitions)))
    return dealt.groupBy("part").applyInPandas(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
             "sequence_id bigint, offset bigint, full boolean")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut.  One row per piece: doc_id,
    piece, start (tokens of the document before it), length, ids_crc32,
    sequence_id and offset.  A null or empty text is a piece with just the end
    id.  Every row is a document of its own, repeated and null ids included.
    """
    def sequences(packed: DataFrame) -> int:
        return packed.agg(F.count_distinct("sequence_id")).first()[0]

    pieces = staged(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    by_length = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    lengths, times = (np.array([row[k] for row in by_length], np.int64) for k in (0, 1))
    least = least_sequences(lengths, capacity, times)
    packed = staged(_pack(pieces, capacity, -(-int(times.sum()) // per_partition) or 1, 0), "packed")
    placed, n_full = packed.where("full"), sequences(packed.where("full"))
    waiting, n_open = packed.where("NOT full"), sequences(packed.where("NOT full"))
    for turn in count(1):
        if n_full + n_open <= least:
            break
        packed = staged(_pack(waiting.select(*pieces.columns), capacity, -(-waiting.count() // per_partition), turn), "packed")
        n_new = sequences(packed)
        if n_new >= n_open:  # the exchange counts only if it saves sequences
            break
        placed, waiting = placed.unionByName(packed.where("full")), packed.where("NOT full")
        n_open = sequences(waiting)
        n_full += n_new - n_open
    placed = placed.unionByName(waiting)
    return placed.select(*pieces.columns, "sequence_id", "offset")
