"""Score texts with a word model whose orders are mixed by deleted interpolation.

The probability of a word after another is a mixture of its relative frequency
after that word, its relative frequency anywhere and a uniform share.  The
weights depend on how often the word before was seen.  They are learned by
expectation-maximisation on documents whose counts were left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.packed import pack, unpack
from fuelcast.llm.storage import staged

# The counts of words with at least this share of all tokens are sent to every task, so that
# their many occurrences can be spread; there can be at most 1 / CONTEXT_SHARE of them.
CONTEXT_SHARE = 2e-5
RARE = np.uint64(1 << 16)  # ids from here on are hashes of rare words, those below places of frequent ones
CLASSES = 64  # of contexts, by the binary digits of their counts
TOKENS_AT_ONCE = 1 << 20
CHARS_PER_BUCKET = 8_000_000
KEPT, DELETED, HELD_OUT = range(3)
STEPS = 4  # per doubling, when frequencies are grouped to learn the weights


def token_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z in lower case, and of the end that follows them."""
    words = (text or "").encode().lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, parts and lengths of about a million tokens at a time, and the tokens."""
    docs, parts, tokens, waiting = [], [], [], 0
    for batch in batches:
        for doc, part, text in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), batch.column("text")):
            docs.append(doc)
            parts.append(part)
            tokens.append(token_hashes(text.as_py()))
            waiting += len(tokens[-1])
            if waiting >= TOKENS_AT_ONCE:
                yield np.array(docs), np.array(parts), np.array([len(t) for t in tokens]), np.concatenate(tokens)
                docs, parts, tokens, waiting = [], [], [], 0
    if docs:
        yield np.array(docs), np.array(parts), np.array([len(t) for t in tokens]), np.concatenate(tokens)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n, deleted) of training tokens: all, and those of the deleted part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts, lengths, tokens in _batches(batches):
            words, place = np.unique(tokens, return_inverse=True)
            deleted = np.bincount(place, np.repeat(parts == DELETED, lengths)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(place)), pa.array(deleted)], ["word", "n", "deleted"])
    counted = texts.where(F.col("part") != HELD_OUT).mapInArrow(run, "word bigint, n bigint, deleted bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("deleted").alias("deleted"))


class Frequent:
    """Ids and counts of the frequent words; small enough for every task."""

    def __init__(self, table: pd.DataFrame):
        table = table.sort_values(["n", "word"], ascending=False)  # small numbers for frequent words take less space
        words = table["word"].to_numpy().view(np.uint64)
        self.order = np.argsort(words)
        self.words = words[self.order]
        counts = np.stack([table["n"], table["n"] - table["deleted"]]).astype(np.int64)
        self.counts = np.concatenate([np.zeros((2, 1), np.int64), counts], axis=1)  # place 0 is for rare words

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        rare = np.maximum(tokens, RARE)
        if not len(self.words):
            return rare
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, (self.order[at] + 1).astype(np.uint64), rare)

    def counts_of(self, ids: np.ndarray, rare: np.ndarray, kept: bool) -> np.ndarray:
        """Occurrences of each word, all or those outside the deleted part; ``rare`` has those of the rare words."""
        counts = self.counts[int(kept)][np.where(ids < RARE, ids, 0).astype(np.uint16)]
        counts[ids >= RARE] = rare
        return counts


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(words) + before)


def _pack_counts(counts: np.ndarray) -> bytes:
    """The number of bytes that the largest count needs, then that many byte planes."""
    width = max(1, (int(counts.view(np.uint64).max(initial=0)).bit_length() + 7) // 8)
    return zstandard.compress(bytes([width]) + counts.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def _unpack_counts(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    counts = np.zeros((planes.shape[1], 8), np.uint8)
    counts[:, :data[0]] = planes.T
    return counts.view(np.int64).ravel()


def _joined(*parts: bytes) -> bytes:
    return np.array([len(part) for part in parts], "<i8").tobytes() + b"".join(parts)


def _pack_runs(docs: np.ndarray) -> bytes:
    """Each document and how many tokens in a row belong to it."""
    starts = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))
    return _joined(zstandard.compress(pack(docs[starts]), 1), _pack_counts(np.diff(starts, append=len(docs))))


def _unpack_runs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 16 + int.from_bytes(data[:8], "little")
    return unpack(zstandard.decompress(data[16:end])), _unpack_counts(data[end:])


def _pack_ids(ids: np.ndarray) -> bytes:
    """Small numbers for frequent words; each rare one is listed once and then named by its place in that list."""
    rare = ids >= RARE
    listed, places = np.unique(ids[rare].view(np.int64), return_inverse=True)
    return _joined(_pack_counts(np.where(rare, 0, ids).astype(np.int64)), zstandard.compress(pack(listed), 1), _pack_counts(places))


def _unpack_ids(data: bytes) -> np.ndarray:
    ends = 24 + np.cumsum(np.frombuffer(data, "<i8", 3))
    ids = _unpack_counts(data[24:ends[0]]).view(np.uint64)
    ids[ids == 0] = unpack(zstandard.decompress(data[ends[0]:ends[1]])).view(np.uint64)[_unpack_counts(data[ends[1]:])]
    return ids


NONE = _pack_counts(np.zeros(0, np.int64))
# How each column of a row of many tokens is read; n and kept are the counts of its rare words.
READ = {"words": _unpack_ids, "before": _unpack_ids, "docs": lambda data: np.repeat(*_unpack_runs(data)), "parts": lambda data: _unpack_counts(data).astype(np.uint8),
        "n": _unpack_counts, "kept": _unpack_counts}
DEALT = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in READ]])
DEALT_SQL = "bucket int, " + ", ".join(f"{name} binary" for name in READ)


def _deal(key: np.ndarray, buckets: int, words: np.ndarray, before: np.ndarray, docs: np.ndarray, parts: np.ndarray,
          counts: tuple[np.ndarray, ...] = ()) -> list[dict]:
    """One row for each bucket with the tokens whose keys belong there."""
    bucket = ((_mixed(key) >> np.uint64(16)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    rows = []
    for value, at in enumerate(np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])):
        if len(at):
            n, kept = [_pack_counts(x[at].astype(np.int64)) for x in counts] or (NONE, NONE)
            rows.append({"bucket": value, "words": _pack_ids(words[at]), "before": _pack_ids(before[at]), "docs": _pack_runs(docs[at]),
                         "parts": _pack_counts(parts[at].astype(np.int64)), "n": n, "kept": kept})
    return rows


def _read(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.concatenate([READ[name](x.as_py()) for x in rows.column(name)]) for name in names]


def _context_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keeps all that follows a rare word together; what follows a frequent one is spread by the pair."""
    return np.where(before >= RARE, before, _pair(before, words))


def _tokens(texts: DataFrame, known: Frequent, buckets: int, rare: bool) -> DataFrame:
    """The rare tokens, dealt by word, or the frequent ones, dealt by context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, parts, lengths, tokens in _batches(batches):
            words = known.ids(tokens)
            at = np.flatnonzero((words >= RARE) == rare)
            before = np.roll(words, 1)[at]  # the end of a text stands before the first word of the next
            words = words[at]
            yield pa.RecordBatch.from_pylist(
                _deal(words if rare else _context_key(before, words), buckets, words, before,
                      np.repeat(docs, lengths)[at], np.repeat(parts, lengths)[at]), schema=DEALT)
    return texts.mapInArrow(run, DEALT_SQL)


def _occurrences(place: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each numbered item, how often it occurs in training, and how often outside the deleted part."""
    return tuple(np.bincount(place, chosen).astype(np.int32)[place] for chosen in (parts != HELD_OUT, parts == KEPT))


def _numbered(items: np.ndarray) -> np.ndarray:
    return np.unique(items, return_inverse=True)[1].astype(np.int32)


COUNTED = pa.schema([*[(name, pa.binary()) for name in ("docs", "after", "context", "anywhere")],
                     ("seen", pa.list_(pa.struct([("class", pa.int64()), ("after", pa.float64()), ("anywhere", pa.float64()),
                                                  ("n", pa.int64())])))])
COUNTED_SQL = ("docs binary, after binary, context binary, anywhere binary, "
               "seen array<struct<class: bigint, after: double, anywhere: double, n: bigint>>")


def count_pairs(texts: DataFrame, known: Frequent, total: int, buckets: int) -> DataFrame:
    """Packed tokens with the counts of their pair, their context and their word in training.

    Rare words are first counted in buckets by word and then, like all others,
    in buckets that hold every occurrence of their pair and of a rare context.
    ``seen`` has the deleted tokens for ``learn_weights``; ``total`` is the
    number of training tokens outside the deleted part.
    """
    def with_counts(rows: pa.Table) -> pa.Table:
        words, before, docs, parts = _read(rows, "words", "before", "docs", "parts")
        place = _numbered(words)
        # From here on a number that no other bucket gives stands for the word; it is shorter than the hash.
        words = RARE + place.astype(np.uint64) * np.uint64(buckets) + np.uint64(rows.column("bucket")[0].as_py())
        return pa.Table.from_pylist(
            _deal(_context_key(before, words), buckets, words, before, docs, parts, _occurrences(place, parts)), schema=DEALT)

    def count(rows: pa.Table) -> pa.Table:
        words, before, parts, *rare_words = _read(rows, "words", "before", "parts", "n", "kept")
        deleted = parts == DELETED
        after, kept_after = _occurrences(_numbered(_pair(before, words)), parts)
        rare = before >= RARE
        rare_contexts = _occurrences(_numbered(before[rare]), parts[rare])
        context, anywhere = known.counts_of(before, rare_contexts[0], False), known.counts_of(words, rare_words[0], False)
        kept_context = known.counts_of(before[deleted], rare_contexts[1][deleted[rare]], True)
        kept_anywhere = known.counts_of(words[deleted], rare_words[1][deleted[words >= RARE]], True)
        with np.errstate(divide="ignore", invalid="ignore"):
            rates = [np.round(STEPS * np.log2(x)) for x in (kept_after[deleted] / kept_context, kept_anywhere / total)]
        seen = pd.DataFrame({"class": _classes(kept_context), "after": rates[0], "anywhere": rates[1]})
        # Null stands for a frequency of zero.
        seen = seen.replace([np.inf, -np.inf], np.nan).groupby(["class", "after", "anywhere"], dropna=False).size().reset_index(name="n")
        seen = pa.Table.from_pandas(seen, preserve_index=False).to_pylist()
        ends = np.cumsum([len(READ["parts"](x.as_py())) for x in rows.column("parts")])[:-1]
        counts = [[_pack_counts(x.astype(np.int64)) for x in np.split(column, ends)] for column in (after, context, anywhere)]
        return pa.table([rows.column("docs"), *counts, [seen] + [[]] * len(ends)], schema=COUNTED)

    rare = _tokens(texts, known, buckets, rare=True).groupBy("bucket").applyInArrow(with_counts, DEALT_SQL)
    return rare.unionAll(_tokens(texts, known, buckets, rare=False)).groupBy("bucket").applyInArrow(count, COUNTED_SQL)


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1].astype(np.int64)


def learn_weights(seen: pd.DataFrame, distinct: int, rounds: int = 50) -> np.ndarray:
    """Weights (class x order) that make the deleted tokens most likely.

    ``seen`` counts (n) deleted tokens by the class of their context and by the
    grouped logarithms of their two relative frequencies (null: zero).  A class
    without tokens gets the weights of the next lower one that has some.
    """
    share = np.stack([np.where(seen[c].isna(), 0.0, np.exp2(seen[c].fillna(0) / STEPS)) for c in ("after", "anywhere")]
                     + [np.full(len(seen), 1 / (distinct + 1))], axis=1)
    kind, n = seen["class"].to_numpy(np.int64), seen["n"].to_numpy(np.float64)
    weights = np.full((CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[kind] * share
        part *= (n / part.sum(axis=1))[:, None]
        # A tenth of a token for each order keeps all weights above zero.
        new = 0.1 + np.stack([np.bincount(kind, part[:, k], CLASSES) for k in range(3)], axis=1)
        weights = new / new.sum(axis=1, keepdims=True)
    return weights[np.maximum.accumulate(np.where(np.bincount(kind, n, CLASSES) > 0, np.arange(CLASSES), 0))]


def score_documents(docs: DataFrame, held_out: Column, deleted: Column) -> DataFrame:
    """The log10 probability of every whole text, and that of a plain word-frequency model.

    Counts come from rows that are not ``held_out``; of these, ``deleted`` picks
    the part on which the weights are learned, with its own counts left out.
    Returns doc_id, n_tokens, n_known (seen in training), train_tokens,
    base_score (add-one estimates) and score.  Null texts are empty and consist
    of the end alone.  Rows that share a ``doc_id`` count as one document.
    """
    part = F.when(F.coalesce(held_out, F.lit(False)), HELD_OUT).when(F.coalesce(deleted, F.lit(False)), DELETED).otherwise(KEPT)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**62)).alias("doc_id"), part.alias("part"), "text")
    buckets = max(1, -(-(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_BUCKET))
    words = staged(word_counts(texts), "word-counts")
    total, without, distinct = (x or 0 for x in words.agg(F.sum("n"), F.sum("deleted"), F.count("word")).first())
    known = Frequent(words.where(F.col("n") >= CONTEXT_SHARE * total).toPandas())
    counted = staged(count_pairs(texts, known, total - without, buckets), "pair-counts")
    seen = (counted.select(F.inline("seen")).groupBy("class", "after", "anywhere")
            .agg(F.sum("n").alias("n")).toPandas())  # grouped values: a few thousand rows at any size
    weights = learn_weights(seen, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, *counts in zip(*[batch.column(name).to_pylist() for name in ("docs", "after", "context", "anywhere")]):
                after, context, anywhere = map(_unpack_counts, counts)
                mix = weights[_classes(context)]
                chance = (mix[:, 0] * after / np.maximum(context, 1) + mix[:, 1] * anywhere / max(total, 1)
                          + mix[:, 2] / (distinct + 1))
                runs, lengths = _unpack_runs(docs)
                ids, place = np.unique(runs, return_inverse=True)
                place = np.repeat(place, lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "n_tokens": np.bincount(place), "n_known": np.bincount(place, anywhere > 0).astype(np.int64),
                    "base": np.bincount(place, np.log10((anywhere + 1) / (total + distinct + 1))),
                    "score": np.bincount(place, np.log10(chance))})

    scored = (counted.select("docs", "after", "context", "anywhere")
              .mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double")
              .groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")]))
    return scored.select(F.when(F.col("doc_id") != -2**62, F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")
