"""Runs, conversations and secrets against brute-force versions; all turns, loops and credentials are made up for these tests."""

import hashlib
import random
import re
import string
from functools import cache

import numpy as np
import pytest

from fuelcast.llm import alignment, char_cnn, conversations, runs, secret_scan


def runs_by_comparison(words, least_length, least_repeats):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            inside = words[start:start + length]
            if length >= max(least_length, least_repeats * period) and not any(inside[q:] == inside[:-q] for q in range(1, period)):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_by_comparison():
    rng, total = random.Random(1), 0
    for _ in range(1500):
        words = [b"%d" % rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3) if words else 0):
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 8))):
                words[i] = words[i - period]
        limits = rng.choice([(24, 3), (6, 2), (10, 4), (1, 3)])
        expected = runs_by_comparison(words, *limits)
        assert runs.runs_of(words, *limits) == expected
        total += len(expected)
    assert total > 1000


def test_collapse_runs_of_odd_texts(spark):
    loop = " ".join(["a b c"] * 10)
    docs = spark.createDataFrame([(1, f"x y {loop} z", "r"), (2, None, "r"), (2, "", None), (None, "é " * 40, "r"), (3, "w " * 50_000, "r")],
                                 "doc_id bigint, text string, runs string")
    rows = {(row["doc_id"], row["text"]): [tuple(run) for run in row["runs"]] for row in runs.collapse_runs(docs).collect()}
    assert rows == {(1, "x y a b c z"): [(2, 30, 3)], (2, ""): [], (None, "é"): [(0, 40, 1)], (3, "w"): [(0, 50_000, 1)]}
    summary = {row["doc_id"]: row for row in runs.summarize_runs(runs.collapse_runs(docs)).collect()}
    assert (summary[1]["n_runs"], summary[1]["start"], summary[1]["exponent_milli"]) == (1, 2, 10_000)
    assert summary[2]["period"] is None and summary[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert runs.collapse_runs(docs.limit(0)).count() == 0


def edits_by_search(codes):
    """Tries every edit at every turn, state by state."""
    @cache
    def best(i, state, inserted):
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        found = [(0, "")] if i == len(codes) and state in ("", "a") else []
        if inserted < 3:
            found.append((3, "I", i, following, inserted + 1))
        if i < len(codes):
            found.append((4, "D", i + 1, state, 0))
            if codes[i] < alignment.UNWANTED:
                more, role = 3 * (codes[i] >= alignment.TRUNCATED), "uas?"[codes[i] & 3]
                found.append((more, "K", i + 1, role, 0) if role == following else (3 + more, "R", i + 1, following, 0))
                if role == "s" and not state:
                    found.append((more, "K", i + 1, "s", 0))
        done = []
        for cost, edits, *rest in found:
            later = best(*rest) if rest else (0, "")
            done.append((cost + later[0], edits + later[1]))
        return min(done, default=(10**9, ""))
    return best(0, "", 0)


@pytest.mark.parametrize("piece", [256, 3, 1])
def test_cheapest_edits_equal_a_full_search(monkeypatch, piece):
    monkeypatch.setattr(alignment, "PIECE", piece)
    alignment.cheapest_edits.cache_clear()
    rng = random.Random(piece)
    for _ in range(1500):
        codes = bytes(rng.choice([0, 0, 0, 1, 1, 1, 2, 3]) + rng.choice([0, 0, 0, 0, 4, 8]) for _ in range(rng.randint(0, 11)))
        assert alignment.cheapest_edits(codes) == edits_by_search(codes)
    alignment.cheapest_edits.cache_clear()


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 2, "assistant", "and then"),
        (None, None, None, None), (4, 5, "assistant", " \n"), (5, 2, "user", "A."), (5, None, "assistant", "B."),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    audits = conversations.audit_conversations(turns)
    report = {row["conv_id"]: tuple(row)[1:] for row in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {1: (1, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 0, 0, 1, 1, 6, "KIKK"), None: (0, 1, 0, 0, 0, 4, "D"),
                      4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 6, "IKKI")}
    mended = conversations.repair_conversations(turns, audits).collect()
    assert [tuple(row)[1:] for row in mended if row["conv_id"] == 1] == [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello!")]
    assert [tuple(row)[1:] for row in mended if row["conv_id"] == 5] == [(0, "user", ""), (1, "assistant", "B."), (2, "user", "A."), (3, "assistant", "")]
    digests = {row["conv_id"]: row["repaired_sha256"] for row in conversations.conversation_report(turns).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert digests[4] == hashlib.sha256(b"").hexdigest() and len(digests) == 5
    assert conversations.conversation_report(turns.limit(0)).count() == 0


def test_long_conversation_is_read_in_pieces(spark):
    turns = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('t', id, '.') AS text")
    report = conversations.conversation_report(turns.unionAll(turns.where("turn % 10000 = 0"))).first()
    assert (report["duplicate"], report["cost"], report["gaps"]) == (3, 12, 0)


def key(rng, alphabet, n):
    return "".join(rng.choice(alphabet) for _ in range(n))


def prose(rng, n):
    """Words of one to nine syllables, card numbers and host names."""
    syllables = "re in ter na tion al ment un cha rac is ti cal ly o ver com pu ness able port".split()
    words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 9]))) for _ in range(n)]
    return " ".join(rng.choice([word, word, word, word + ".", key(rng, string.digits, 16), f"mail{rng.randint(0, 99)}.example.com"]) for word in words)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    pieces = [char_cnn.encode("ab ", "Xy9", " c"), char_cnn.encode("", "é" * 9, "")]
    labels = np.array([1, 0], np.float32)
    net = {"taps": rng.normal(0, 0.3, (char_cnn.WIDTH, 256, char_cnn.FILTERS)), "bias": rng.normal(0, 0.3, char_cnn.FILTERS),
           "out": rng.normal(0, 0.3, 2 * char_cnn.FILTERS + 1)}
    _, grads = char_cnn.gradients(net, pieces, labels)
    for name, place in (("out", (3,)), ("out", (30,)), ("bias", (2,)), ("taps", (2, ord("X") + char_cnn.INSIDE, 1))):
        sides = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in net.items()}
            moved[name][place] += step
            sides.append(char_cnn.gradients(moved, pieces, labels)[0])
        assert grads[name][place] == pytest.approx((sides[0] - sides[1]) / 2e-2, abs=2e-3)


def test_detector_finds_unseen_kinds_of_keys(spark):
    rng = random.Random(5)
    known = [(i, f"{prose(rng, 30)} token = \"{key(rng, '0123456789abcdef', 40)}\" {prose(rng, 20)}") for i in range(150)]
    labelled = secret_scan.labelled_findings(spark.createDataFrame(known, "doc_id bigint, text string")).toPandas()
    assert labelled["secret"].sum() == 150
    detector = secret_scan.learn_detector(labelled)
    keys = [key(rng, string.ascii_letters + string.digits, 36) for _ in range(100)]
    texts = [f"{prose(rng, 60)} {k} {prose(rng, 40)}" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    values = {row["doc_id"]: [texts[row["doc_id"]][f["start"]:f["end"]] for f in row["findings"]]
              for row in secret_scan.find_secrets(docs, detector).collect()}
    assert sum(keys[i] in found for i, found in values.items()) >= 95
    assert sum(value != keys[i] for i, found in values.items() for value in found) <= 5
    assert secret_scan.learn_detector(labelled[~labelled["secret"]]) is None


def test_rules_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["PassWord", "secret", "api_key", "apikey", "token", "=", ":", " ", "\"", "'", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "x.y-z/w+", "é", "ſecret", "\n", "key"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)] + [None, ""]
    patterns = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    total = 0
    for row in secret_scan.find_secrets(docs, None).collect():
        expected = []
        for place, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, texts[row["doc_id"]] or "", re.I | re.A if kind == "assign" else 0):
                if len(m[2] if kind == "assign" else m[0]) >= (8, 16, 32)[place]:
                    expected.append((m.start(), place, m.end()))
        assert [(f["start"], secret_scan.KINDS.index(f["kind"]), f["end"]) for f in row["findings"]] == sorted(expected)
        total += len(expected)
    assert total > 300
