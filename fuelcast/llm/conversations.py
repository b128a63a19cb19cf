"""Repair the structure of conversations: blank, repeated and truncated turns, and roles out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.llm import alignment
from fuelcast.llm.storage import staged
from fuelcast.llm.text import has_word

ROWS_AT_ONCE = 4096
CHARS_AT_ONCE = 8_000_000
LEGAL_PAIRS = {"su", "ua", "au"}
# Turns are ordered by number, missing ones first; those with the same number by role and text.
TURN_ORDER = ["turn", "role", "opening", "digest"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _turns(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.left(text, F.lit(64)).alias("opening"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; the last column may hold long texts."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1])
        if len(waiting) >= ROWS_AT_ONCE or size >= CHARS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _by_conversation(ordered: DataFrame, numbers: list[str], texts: list[str],
                     work: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """``work`` makes new rows of each conversation's rows, which lie together in their partition.

    Both are read and written one by one, so a conversation may be of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for head in batches:
            schema = pa.schema([head.schema.field("conv_id"), *[(name, pa.int64()) for name in numbers],
                                *[(name, pa.string()) for name in texts]])
            rows = (row for batch in chain([head], batches) for row in zip(*[column.to_pylist() for column in batch.columns]))
            yield from _batches(((conv_id, *row) for conv_id, group in groupby(rows, key=itemgetter(0))
                                 for row in work(turn[1:] for turn in group)), schema)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, ", ".join([f"conv_id {kind}", *[f"{name} bigint" for name in numbers],
                                              *[f"{name} string" for name in texts]]))


def _examine(turns: Iterator[tuple]) -> tuple:
    """Counts of faults, the cost of the repair and its edits, for the turns of one conversation in order."""
    first = last = None
    numbers = blank = duplicate = truncated = illegal = 0
    before, codes = None, bytearray()
    for turn, role, fault in turns:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        initial = role[:1]
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        blank, duplicate, truncated = blank + (fault == "blank"), duplicate + (fault == "duplicate"), truncated + (fault == "truncated")
        place = alignment.ROLES.find(initial) if initial else 3
        codes.append((place if place >= 0 else 3)
                     + {None: 0, "truncated": alignment.TRUNCATED}.get(fault, alignment.UNWANTED))
    cost, edits = alignment.cheapest_edits(bytes(codes))
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, blank, duplicate, truncated, illegal, cost, edits


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Takes rows of conv_id, turn, role and text; other columns are not read, and
    a null role or text counts as one space.  A turn is blank if it has no
    character but white space, a duplicate if the conversation had its role and
    text before, or else truncated if it doesn't end in a full stop, a question
    mark or an exclamation mark.  Returns per conv_id (null is one too): gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring
    roles out of order), cost and audit, which has a letter for every edit of
    :func:`~fuelcast.llm.alignment.cheapest_edits`.

    One task reads a conversation's rows one by one, whatever their number, and
    keeps a byte for each.
    """
    turns = _turns(conversations)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(~F.col("worded"), "blank").when(F.col("again"), "duplicate").when(~F.col("ended"), "truncated")
    narrow = (turns.select("conv_id", *TURN_ORDER, has_word(F.col("text")).alias("worded"),
                           F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended")).withColumn("again", again))
    ordered = (narrow.repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER, "again")
               .select("conv_id", "turn", "role", fault.alias("fault")))
    return _by_conversation(ordered, COUNTS, ["audit"], lambda turns: [_examine(turns)])


def _mend(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Applies the edits to (role, text) of the turns in order."""
    kept, after_system = 0, 0
    for edit in audit:
        if edit == alignment.INSERT:
            role, text = None, ""
        else:
            role, text = next(turns)
            if edit == alignment.DELETE:
                continue
        if edit != alignment.KEEP:
            role = ("user", "assistant")[(kept - after_system) % 2]
        elif not kept and role[0] == "s":
            after_system = 1
        kept += 1
        yield role, text


def _mended(conversations: DataFrame, audits: DataFrame, numbers: list[str], texts: list[str],
            work: Callable[[Iterator[tuple[str, str]]], Iterable[tuple]]) -> DataFrame:
    """``work`` makes rows of each conversation's turns after the edits of its audit, which comes before them in the stream."""
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *TURN_ORDER)
               .select("conv_id", "role", "text", "audit"))

    def mend(rows: Iterator[tuple[str, str, str | None]]) -> Iterable[tuple]:
        audit = next(rows)[2]
        return work(_mend(audit, ((role, text) for role, text, _ in rows)))

    return _by_conversation(ordered, numbers, texts, mend)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its audit: conv_id, place (from 0), role and text.

    ``audits`` comes from :func:`audit_conversations` for the same rows.  Only
    the turn at hand is kept in memory.  A conversation without turns left is absent.
    """
    return _mended(conversations, audits, ["place"], ["role", "text"],
                   lambda turns: ((place, *turn) for place, turn in enumerate(turns)))


def transcript_digests(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of every repaired conversation; that of an empty text if no turn is left."""
    def digest(turns: Iterator[tuple[str, str]]) -> list[tuple[str]]:
        total = hashlib.sha256()
        for place, (role, text) in enumerate(turns):
            total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return [(total.hexdigest(),)]

    return _mended(conversations, audits, [], ["repaired_sha256"], digest)


def conversation_report(conversations: DataFrame) -> DataFrame:
    """The audit of each conversation and the SHA-256 of its repaired transcript."""
    audits = staged(audit_conversations(conversations), "conversation-audits")
    digests = transcript_digests(conversations, audits).withColumnRenamed("conv_id", "mended")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("mended"))).select("conv_id", *COUNTS, "audit", "repaired_sha256")
