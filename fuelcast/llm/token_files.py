"""Store a corpus as compressed token ids, and read it back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.llm.token_codec import decode, encode
from fuelcast.llm.tokenizing import WordEncoder

CHARS_PER_PARTITION = 15_000_000
IDS_PER_ROW = 8_000_000
STORED = "part int, row int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of every text (null: none), each followed by ``end_id``, in ascending ``doc_id`` order.

    The files are Parquet tables whose rows hold whole documents: their ids and
    lengths, and the compressed blocks.  ``part`` and ``row`` give the order;
    rows without a ``doc_id`` come first.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, texts, waiting = [], [], 0

        def flush():
            lengths = [len(text) // 4 for text in texts]
            blocks = encode(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip((part, row, sum(lengths), doc_ids, lengths, blocks), kinds)],
                ["part", "row", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                texts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc)
                waiting += len(texts[-1]) // 4
                if waiting >= IDS_PER_ROW:
                    yield flush()
                    doc_ids, texts, waiting, row = [], [], 0, row + 1
        if texts:
            yield flush()

    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(max(1, -(-chars // CHARS_PER_PARTITION)), "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, STORED).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers.  A damaged block fails the read.
    """
    stored = spark.read.schema(STORED).parquet(path)
    # One row for each few million ids: first within a part, then over the parts.
    sizes = stored.select("part", "row", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "row", (
        F.col("part_start") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("row")) - F.col("n_ids")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at, doc_ids, lengths, blocks = (batch.column(c)[i] for c in ("at", "doc_ids", "lengths", "blocks"))
                data, lengths = decode(blocks.as_py()).tobytes(), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = [data[4 * (end - n):4 * end] for n, end in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(at.as_py() + ends - lengths), pa.array(lengths), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (stored.drop("n_ids").join(starts, ["part", "row"]).select("at", "doc_ids", "lengths", "blocks")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
