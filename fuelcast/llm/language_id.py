"""Predict the language of whole texts with a small recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fuelcast.llm import gru

PIECE = 96  # bytes of each training example
TEXTS_AT_ONCE = 8_000_000  # bytes
UNKNOWN = "und"


def learn_languages(docs: DataFrame, learn_from: Column, per_language: int = 1500) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages and a network fitted on about ``per_language`` labelled rows of each language.

    A row's ``doc_id`` only decides whether it is in that sample, and where in
    its text the example starts.  Texts shorter than an example are said again
    until they fill one, so a language with only short texts is learned too.
    """
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return [], {}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1) + 1
    sample = labelled.where(draw < share[F.col("lang")]).select(
        "doc_id", "lang", F.substring("text", start.cast("int"), F.lit(PIECE)).alias("part"))
    rows = sorted((row["lang"], _filled(row["part"])) for row in sample.collect())
    languages = sorted({lang for lang, _ in rows})
    codes = np.frombuffer(b"".join(part for _, part in rows), np.uint8).reshape(-1, PIECE)
    labels = np.array([languages.index(lang) for lang, _ in rows])
    return languages, gru.train(np.ascontiguousarray(codes.T), labels, len(languages))


def _filled(part: str) -> bytes:
    """The first bytes of a text, repeated with spaces between if it is too short."""
    code = part.encode()
    return code[:PIECE] if len(code) >= PIECE else ((code + b" ") * PIECE)[:PIECE]


def predict_languages(docs: DataFrame, languages: list[str], net: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score added, or replaced; every byte of every text is read.

    The score is the mean probability of the language over the text.  A text
    that is null or has no letter is ``und`` with score 0, as are all texts if no language was learned.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.encode() if text and any(map(str.isalpha, text)) else b"" for text in batch.column("text").to_pylist()]
            best, score, at = [], [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= TEXTS_AT_ONCE):
                    size, end = size + len(texts[end]), end + 1
                chance = gru.pool_texts(net, texts[at:end])
                best += [languages[k] if text else UNKNOWN for k, text in zip(chance.argmax(axis=1), texts[at:end])]
                score += np.clip(chance.max(axis=1), 0, 1).tolist()
                at = end
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], pa.array(best, pa.string()),
                                              pa.array(score, pa.float64())], [*names, "lang_pred", "score"])

    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
