"""Token storage, packing and trained models: round trips, bounds and held-out accuracy."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelcast.llm import gru, language_id, ngram_lm, packing, token_codec, token_files

WORD = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [(3, "Hello, World... it's 42% <|endoftext|> ÉTÉ naïve x"), (1, None), (2, ""), (None, "no id"), (5, "word " * 5000), (5, "twice"), (9, "Ünder\nline")]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def reference_ids(text):
    return Tokenizer.from_file(WORD).encode(text or "", add_special_tokens=False).ids


def test_codec_round_trips_and_notices_damage():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0), np.zeros(8193), rng.integers(0, 2**32, 9000), rng.zipf(1.3, 30000) % 49408):
        ids = ids.astype("<u4")
        blocks = token_codec.encode(ids)
        assert np.array_equal(token_codec.decode(blocks), ids)
    assert np.array_equal(token_codec.decode(blocks[2:3]), ids[16384:24576])
    damaged = bytearray(blocks[0])
    damaged[len(damaged) // 2] ^= 255
    with pytest.raises(ValueError):
        token_codec.decode([bytes(damaged)])


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs(spark, TEXTS), WORD, path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 5, 5, 9]
    at, expected = 0, sorted((i or 0, str(np.array(reference_ids(t) + [2], "<u4").tobytes())) for i, t in TEXTS)
    for r in rows:
        assert r["start"] == at and len(r["ids"]) == 4 * r["n_tokens"]
        at += r["n_tokens"]
    assert sorted((r["doc_id"] or 0, str(bytes(r["ids"]))) for r in rows) == expected


def test_best_fit_is_tight_and_never_below_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 65, rng.integers(1, 300))
        sequence, offset = packing.best_fit(lengths, 64)
        assert packing.least_sequences(lengths, 64) <= sequence.max() + 1 <= 1.25 * packing.least_sequences(lengths, 64) + 1
        for s in range(sequence.max() + 1):
            at = np.flatnonzero(sequence == s)
            at = at[np.argsort(offset[at])]
            assert np.array_equal(offset[at], np.cumsum(lengths[at]) - lengths[at]) and lengths[at].sum() <= 64


def test_packed_documents_are_whole(spark):
    rng = random.Random(3)
    rows = TEXTS + [(100 + i, "the cat sat " * rng.randrange(1, 30)) for i in range(120)]
    packed = packing.pack_documents(docs(spark, rows), WORD, capacity=64, per_partition=40).collect()
    by_doc, sequences = {}, {}
    for r in packed:
        by_doc.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    ids = reference_ids(rows[0][1]) + [0]
    assert [r["ids_crc32"] for r in by_doc[3]] == [zlib.crc32(np.array(ids, "<u4").tobytes())]
    assert sum(r["length"] for r in packed) == sum(len(reference_ids(t)) + 1 for _, t in rows)
    assert packing.pack_documents(docs(spark, []), WORD).count() == 0


def test_word_model_scores(spark):
    rng = random.Random(6)
    phrases = ["red fox runs home", "old man reads books", "rain falls all day"]
    rows = [(i, " ".join(rng.choice(phrases) for _ in range(12))) for i in range(80)] + [(200, None), (201, "ZEBRA fox")]
    held_out, deleted = F.col("doc_id") % 4 == 1, F.col("doc_id") % 4 == 2
    got = {r["doc_id"]: r for r in ngram_lm.score_documents(docs(spark, rows), held_out, deleted).collect()}
    tokens = {i: (t or "").lower().split() + ["</s>"] for i, t in rows}
    training = [t for i in tokens if i % 4 != 1 for t in tokens[i]]
    counts = {t: training.count(t) for t in set(training)}
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 1) / (len(training) + len(counts) + 1)) for t in words)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_tokens"] == len(words)
        assert got[i]["n_known"] == sum(t in counts for t in words) and got[i]["train_tokens"] == len(training)
    unseen = [i for i in range(80) if i % 4 == 1]
    assert sum(got[i]["score"] for i in unseen) > 0.6 * sum(got[i]["base_score"] for i in unseen)


def test_word_model_counts_what_follows_rare_words(spark, monkeypatch):
    rng = random.Random(7)
    follows = {f"a{i}": f"b{i}" for i in range(300)}
    rows = [(i, " ".join(f"{w} {follows[w]}" for w in rng.choices(list(follows), k=40))) for i in range(200)]
    held_out, deleted = F.col("doc_id") % 4 == 1, F.col("doc_id") % 4 == 2

    def scores():
        return {r["doc_id"]: r["score"] for r in ngram_lm.score_documents(docs(spark, rows), held_out, deleted).collect()}
    all_frequent = scores()
    monkeypatch.setattr(ngram_lm, "CHARS_PER_BUCKET", 9000)
    for share in (0.0022, 0.9):  # some words are rare, then all
        monkeypatch.setattr(ngram_lm, "CONTEXT_SHARE", share)
        assert scores() == pytest.approx(all_frequent)


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in gru.new_network(3, rng, hidden=3).items()}
    codes, labels = rng.integers(0, 256, (6, 4)).astype(np.uint8), rng.integers(0, 3, 4)
    grads = gru.gradients(net, codes, labels)[1]
    for name, values in net.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), values.shape)
        values[at] += 1e-4
        above = gru.gradients(net, codes, labels)[0]
        values[at] -= 2e-4
        below = gru.gradients(net, codes, labels)[0]
        values[at] += 1e-4
        assert grads[name][at] == pytest.approx((above - below) / 2e-4, rel=1e-2, abs=1e-5)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["kol", "mak", "tor"], "bb": ["zií", "éfe", "ulu"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)] + [(900, None, "aa"), (901, "12 34", "bb"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    languages, net = language_id.learn_languages(table, learn_from=F.col("doc_id") < 200)
    got = {r["doc_id"]: r for r in language_id.predict_languages(table, languages, net).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(200, 300))
    assert all(got[i]["lang_pred"] == "und" for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_open_sequences_of_all_partitions_are_filled_together(spark):
    n = len(reference_ids("the cat sat")) + 1
    rows = [(i, "the cat sat") for i in range(160)]
    packed = packing.pack_documents(docs(spark, rows), WORD, capacity=16 * n, per_partition=20)
    assert packed.select("sequence_id").distinct().count() == 10


def test_languages_with_only_short_texts_are_learned(spark):
    rng = random.Random(2)
    parts = {"aa": ["kol", "mak", "tor"], "bb": ["zi\u00ed", "\u00e9fe", "ulu"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(3 if lang == "bb" else 30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    languages, net = language_id.learn_languages(table, learn_from=F.col("doc_id") < 200)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(table, languages, net).collect()}
    assert languages == ["aa", "bb"] and all(got[i] == rows[i][2] for i in range(200, 300))


@pytest.mark.parametrize("run", [
    lambda d: language_id.predict_languages(d, *language_id.learn_languages(d.withColumn("lang", F.lit("aa")), F.lit(True))),
    lambda d: ngram_lm.score_documents(d, F.col("doc_id") % 4 == 1, F.col("doc_id") % 4 == 2)])
def test_empty_tables(spark, run):
    assert run(docs(spark, [])).count() == 0


def test_empty_token_files(spark, tmp_path):
    token_files.write_token_files(docs(spark, []), WORD, str(tmp_path / "ids"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
