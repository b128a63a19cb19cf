"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.components import components
from fuelcast.llm.gray_index import GrayIndex, gray_rank, link_roots
from fuelcast.llm.storage import staged, without_ids

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
PRINTS_PER_PARTITION = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case; 0 if it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both concern ASCII alone
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = [digest(join(part), HASH_SEED) for part in parts]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        some = np.frombuffer(b"".join(hashes[i:i + HASHES_AT_ONCE]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, print, rank) of every row.

    The unsigned fingerprint is stored as a signed long; ``rank`` sorts like its Gray rank.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], np.uint64)
            rank = gray_rank(prints) ^ np.uint64(1 << 63)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64)), pa.array(rank.view(np.int64))],
                ["doc_id", "print", "rank"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, print bigint, rank bigint")


def link_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (``print``, ``rank``) within ``distance`` bits.

    Fingerprints are dealt out by ranges of Gray rank, each range a subtree of
    one index.  The roots of the subtrees, one for each partition, form the
    upper levels: they tell which other ranges a fingerprint must be compared
    with.  Per range, links are reduced to one for each fingerprint, so large
    groups of near copies never expand into pairs.
    """
    n = max(1, -(-prints.count() // PRINTS_PER_PARTITION))
    ranges = staged(prints.repartitionByRange(n, "rank").select("print", F.spark_partition_id().alias("part")),
                    "print-ranges")
    roots = (ranges.groupBy("part").agg(F.bit_and("print").alias("ones"), F.bit_and(F.bitwise_not("print")).alias("zeros"))
             .orderBy("part").toPandas())  # one row for each range
    parts, ones, zeros = (roots[c].to_numpy() for c in ("part", "ones", "zeros"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each range that a batch of fingerprints must meet."""
        upper = GrayIndex(ones.view(np.uint64), zeros.view(np.uint64))
        for batch in batches:
            own, values = batch["part"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            for query, node in upper.search(values, distance):
                later = parts[node] > own[query]  # a pair of ranges meets once, in the later one
                query, node = query[later], node[later]
                order = np.argsort(node, kind="stable")
                present, starts = np.unique(node[order], return_index=True)
                guests = [values[at].tobytes() for at in np.split(query[order], starts[1:])] if len(order) else []
                yield pd.DataFrame({"target": parts[present], "members": b"", "guests": guests})
            order = np.argsort(own, kind="stable")
            present, starts = np.unique(own[order], return_index=True)
            members = [values[at].tobytes() for at in np.split(order, starts[1:])] if len(order) else []
            yield pd.DataFrame({"target": present, "members": members, "guests": b""})

    def match(group: pd.DataFrame) -> pd.DataFrame:
        members, guests = (np.frombuffer(b"".join(group[c]), np.uint64) for c in ("members", "guests"))
        members = members[np.argsort(gray_rank(members))]
        both = np.concatenate([members, guests])
        root = link_roots(len(both), GrayIndex.of_prints(members).search(both, distance))
        linked = root != np.arange(len(both))
        return pd.DataFrame({"a": both[linked].view(np.int64), "b": both[root[linked]].view(np.int64)})

    return (ranges.mapInPandas(route, "target int, members binary, guests binary")
            .groupBy("target").applyInPandas(match, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The group of near copies of every row: doc_id, fingerprint and component_id.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null and empty
    texts have fingerprint zero and are linked like others.  A row without a
    ``doc_id`` belongs to its group but never names it.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("print", "rank").agg(F.min("doc_id").alias("first_doc")), "distinct-prints")
    roots = components(link_prints(distinct.select("print", "rank"), distance))
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_doc", F.coalesce("root", "print").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(grouped.join(named, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each group of near copies.

    Rows without a ``doc_id`` stay; rows that share one are one document and
    stay or go together.  Other columns may have any names.
    """
    groups = near_duplicates(docs, shingle, distance)
    return without_ids(docs, groups.where(F.col("doc_id") != F.col("component_id")))
