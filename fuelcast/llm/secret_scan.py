"""Find passwords, keys and tokens in texts: by fixed rules, and by a network for what the rules don't know."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm import char_cnn

KINDS = ["assign", "access", "hex", "learned"]
KEYWORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile("[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")  # holds every access and hex key
BEFORE, AFTER = 24, 8  # characters of context

# Keys come in other alphabets than those in the labelled findings.
ALPHABETS = [string.hexdigits[:16], string.hexdigits[:10] + "ABCDEF", string.ascii_letters + string.digits,
             string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "_-"]


def rule_findings(text: str, candidates: list[re.Match]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the rules find; the end is exclusive."""
    found = []
    plain = text.lower()
    if any(word in plain for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    for run in candidates:
        for kind, pattern in ((1, ACCESS_KEY), (2, HEX_KEY)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return sorted(found)


def examine(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """What the rules find, and the other candidates."""
    candidates = list(CANDIDATE.finditer(text))
    found = rule_findings(text, candidates)
    return found, [run.span() for run in candidates if not any(a < run.end() and run.start() < b for a, _, b in found)]


def labelled_findings(docs: DataFrame, documents: int = 20_000, findings: int = 4_000) -> DataFrame:
    """Candidates with their context, labelled by the rules, to train a detector on.

    They come from about ``documents`` documents, chosen by a hash of the id,
    and are at most ``findings`` secrets and as many others.  Returns before,
    value, after and secret.
    """
    share = min(1.0, documents / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found, others = examine(text)
                values = [(*m.span(), True) for a, _, b in found for m in CANDIDATE.finditer(text, a, b)]
                rows += [{"before": text[max(0, a - BEFORE):a], "value": text[a:b], "after": text[b:b + AFTER], "secret": secret}
                         for a, b, secret in {*values, *((a, b, False) for a, b in others)}]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("before", pa.string()), ("value", pa.string()), ("after", pa.string()),
                                                              ("secret", pa.bool_())]))

    labelled = chosen.mapInArrow(run, "before string, value string, after string, secret boolean").dropDuplicates(["value"])
    order = F.xxhash64("value")
    return (labelled.where("secret").orderBy(order).limit(findings)
            .unionAll(labelled.where("not secret").orderBy(order).limit(findings)))


@dataclass
class Detector:
    """A network, its calibration and the probability from which a candidate counts as a secret."""

    net: dict[str, np.ndarray]
    slope: float
    shift: float
    threshold: float

    def chances(self, pieces: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * char_cnn.logits(self.net, pieces) + self.shift, -30, 30)))


def learn_detector(findings: pd.DataFrame, recall: float = 0.98, seed: int = 3) -> Detector | None:
    """Fit a detector on labelled findings (before, value, after, secret); None if a label is missing.

    Secrets are also shown with as many characters of other alphabets and in
    the surroundings of other findings, so that the network learns more than
    the rules behind the labels.  A fifth of the findings, held out, calibrates
    the probabilities and sets the highest threshold that still finds the share
    ``recall`` of their secrets.
    """
    rng = np.random.default_rng(seed)
    rows = findings.sort_values(["value", "before", "after"])[["before", "value", "after", "secret"]].to_numpy(object)
    secrets, others = rows[rows[:, 3].astype(bool)], rows[~rows[:, 3].astype(bool)]
    if len(secrets) < 5 or len(others) < 5:
        return None
    pieces, labels, held = [], [], []
    for i, (before, value, after, _) in enumerate(others):
        pieces.append(char_cnn.encode(before, value, after))
        labels.append(0.0)
        held.append(i % 5 == 0)
    for i in range(max(len(secrets), len(others))):
        at = i % len(secrets)
        before, value, after, _ = secrets[at]
        if i >= len(secrets) or i % 2:
            letters = list(ALPHABETS[rng.integers(len(ALPHABETS))])
            value = "".join(rng.choice(letters, max(16, len(value) + int(rng.integers(-20, 9)))))
        if i % 3:
            before, _, after, _ = others[rng.integers(len(others))]
        pieces.append(char_cnn.encode(before, value, after))
        labels.append(1.0)
        held.append(at % 5 == 0)
    labels, held = np.array(labels, np.float32), np.array(held)
    net = char_cnn.train([pieces[i] for i in np.flatnonzero(~held)], labels[~held])
    raw = char_cnn.logits(net, [pieces[i] for i in np.flatnonzero(held)])
    detector = Detector(net, *char_cnn.calibrate(raw, labels[held]), 0.0)
    chances = np.sort(detector.chances([pieces[i] for i in np.flatnonzero(held & (labels > 0))]))
    detector.threshold = max(0.5, float(chances[int((1 - recall) * len(chances))]))
    return detector


def find_secrets(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """The secrets of every whole text: doc_id and findings, an array of kind, start, end and score.

    ``assign``, ``access`` and ``hex`` are found by rules (score 1), ``learned``
    by the detector among all other candidates: 16 or more characters that keys
    are made of.  Positions count characters from 0, ends are exclusive, and
    findings are sorted by start, then kind in this order.  A null or empty
    text has none.  Repeated rows are treated one by one; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings, places, pieces = [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found, others = examine(text)
                findings.append([(a, k, b, 1.0) for a, k, b in found])
                if detector:
                    places += [(row, a, b) for a, b in others]
                    pieces += [char_cnn.encode(text[max(0, a - BEFORE):a], text[a:b], text[b:b + AFTER]) for a, b in others]
            if pieces:
                for (row, a, b), chance in zip(places, detector.chances(pieces).tolist()):
                    if chance >= detector.threshold:
                        findings[row].append((a, 3, b, chance))
            listed = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in sorted(row)] for row in findings]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(listed, result)], ["doc_id", "findings"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, findings array<struct<kind: string, start: bigint, end: bigint, score: double>>")
