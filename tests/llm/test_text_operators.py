"""Text operators against brute-force versions, on small invented texts."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from fuelcast.llm import decontaminate, licenses, line_dedup, quality, simhash, substring_dedup
from fuelcast.llm.components import components
from fuelcast.llm.gray_index import GrayIndex, gray_rank

DOCS = "doc_id bigint, text string, lang string, source string, hash string"  # the last name clashes on purpose


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", f"site{(i or 0) % 12}", "x") for i, text in rows], DOCS)


def random_words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [(None, "one two three"), (None, None), (900, None), (901, ""), (902, " \n\t "), (903, "é"), (903, "é"), (904, "a\n" * 3000)]


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits():
    rng = random.Random(1)
    for text in (None, "", "One", "ONE two", "É one Two three", random_words(rng, 300)):
        assert simhash.fingerprint(text, 3) == brute_fingerprint(text)


def test_gray_index_finds_every_near_print():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, prints ^ flips[:, 0], prints ^ flips[:, 0] ^ flips[:, 1], prints ^ flips[:, 2]]))
    prints = prints[np.argsort(gray_rank(prints))]
    found = {(int(a), int(b)) for q, n in GrayIndex.of_prints(prints).search(prints, 2) for a, b in zip(q, n)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PRINTS_PER_PARTITION", 15)  # several ranges even here
    rng = random.Random(5)
    rows = list(ODD)
    for i in range(40):
        words = random_words(rng, 400).split()
        rows.append((i, " ".join(words)))
        words[rng.randrange(400)] = "changed"
        rows += [(100 + i, " ".join(words)), (200 + i, " ".join(words))]
    got = simhash.near_duplicates(frame(spark, rows), 3, 2).collect()
    prints = [(i, brute_fingerprint(text)) for i, text in rows]
    least = {i: i for i, _ in prints if i is not None}
    for _ in range(6):
        for a, x in prints:
            for b, y in prints:
                if a is not None and b is not None and (x ^ y).bit_count() <= 2:
                    least[a] = min(least[a], least[b])
    assert Counter((r["doc_id"], r["fingerprint"]) for r in got) == Counter((i, f"{x:016x}") for i, x in prints)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == least


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 300)
    monkeypatch.setattr(substring_dedup, "CHARS_PER_BUCKET", 4000)
    rng = random.Random(2)
    shared = [random_words(rng, n) for n in (7, 12, 30)]
    rows = [(i, " ".join([random_words(rng, 20), rng.choice(shared), random_words(rng, 9), rng.choice(shared)])) for i in range(60)]
    rows += [*ODD, (950, "same " * 50), (951, "same " * 9), (952, shared[2])]
    first = {}
    windows = lambda text: [tuple((text or "").encode().split()[i:i + 8]) for i in range(len((text or "").encode().split()) - 7)]
    for i, text in rows:
        for w in windows(text):
            if i is not None:
                first[w] = min(first.get(w, i), i)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {at + k for at, w in enumerate(windows(text)) if i is not None and first[w] < i for k in range(8)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), 8).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(random_words(rng, rng.randrange(12), 6) for _ in range(5)) + " $#") for i in range(60)] + ODD
    got = quality.judge_quality(frame(spark, rows), min_documents=5).collect()

    def brute(text):
        words = (text or "").encode().split()
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(again), len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *brute(text)) for i, text in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(9)
    rows = [(i, random_words(rng, 60)) for i in range(300)] + [(999, "$$$ ### " * 3 + random_words(rng, 20))]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(frame(spark, rows)).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_quality_tolerates_one_repeated_line_in_a_short_text(spark):
    rng = random.Random(2)
    rows = [(i, random_words(rng, 60)) for i in range(150)]
    rows += [(998, f"same line\n{random_words(rng, 20)}\nsame line"),
             (999, "\n".join(["same line", random_words(rng, 40)] + ["same line"] * 4))]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(frame(spark, rows)).collect()}
    assert kept[998] and not kept[999]


def test_lines_on_many_sites_stay_once(spark):
    rows = [(i, f"own line {i}\nshared by all\n{'on few sites' if i < 3 else 'x' + str(i)}") for i in range(12)] + ODD
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_spread_lines(frame(spark, rows), min_sites=12).collect()}
    assert got[0] == rows[0][1] and got[2] == "own line 2\non few sites" and got[900] is None and got[902] == " \n\t "
    few = line_dedup.remove_spread_lines(frame(spark, rows), min_sites=3)
    assert few.columns == DOCS.replace(" bigint", "").replace(" string", "").split(", ") and few.count() == len(rows)
    assert {r["text"] for r in few.where("doc_id = 2").collect()} == {"own line 2"}


def test_licence_notices(spark):
    rows = [(1, "some text\nReleased under the MIT license\nmore"), (2, "Released under the old tree"), (3, "licensed under cc by nc 4.0!"),
            (4, "Released under the MIT License.\n" * 2)] + ODD
    got = {(r["doc_id"], r["license_id"]) for r in licenses.find_licenses(frame(spark, rows), licenses.default_templates(spark)).collect()}
    assert got == {(1, "MIT"), (3, "CC-BY-NC-4.0"), (4, "MIT")}


def test_licence_notices_are_found_across_lines_and_inside_them(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:"""
    rows = [(1, f"Some title\n\n{mit}\ncopies"), (2, f"x = 1\n{bsd}\n# 1. Keep this"),
            (3, "Copyright 2020 Example. Released under the MIT License. All else follows. Released under the\nMIT License"),
            (4, "Released under the old tree, the MIT students read the License")]
    got = {tuple(r) for r in licenses.find_licenses(frame(spark, rows), licenses.default_templates(spark)).collect()}
    assert got == {(1, "MIT", 1.0, 1), (2, "BSD-3-Clause", 1.0, 1), (3, "MIT", 1.0, 2)}


def test_reworded_benchmark_questions_are_found(spark):
    question = "A baker named Anna sells 12 loaves and 3 cakes, then Anna buys 12 bags of flour weighing 5 kg in total today"
    other = question.replace("Anna", "Boris").replace("12", "40").replace("3 ", "7 ").replace("5 kg", "9 lb")
    mixed = other.replace("then Boris", "then Clara").replace("buys 40", "buys 41")
    rng = random.Random(8)
    rows = [(1, f"{random_words(rng, 50)} {question}. {random_words(rng, 9)}"), (2, f"Before. {other}"), (3, mixed),
            (4, random_words(rng, 80)), *ODD]
    benchmark = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id bigint, text string")
    got = decontaminate.find_contamination(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 7), (2, 7)}
    assert decontaminate.drop_contaminated(frame(spark, rows), benchmark).count() == len(rows) - 2


def test_benchmark_questions_whose_values_become_equal_are_found(spark):
    question = "A baker sells 12 loaves and 3 cakes on the market, how many pieces does the baker sell there"
    rows = [(1, question.replace("12", "40").replace("3 ", "40 ")), (2, question.replace("12", "7"))]
    benchmark = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    got = decontaminate.find_contamination(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 7), (2, 7)}


def test_long_text_that_repeats_a_benchmark_question_many_times(spark):
    question = "A baker sells 12 loaves and 3 cakes on the market, how many pieces does the baker sell there"
    benchmark = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    got = decontaminate.find_contamination(frame(spark, [(1, f"{question}. " * 3000), (2, "none of them")]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["matched_words"] == r["item_words"]) for r in got] == [(1, 7, True)]


def test_short_benchmark_questions_are_found_by_their_exact_words(spark):
    items = [(1, "Compute 12 + 35 * 7 - 4"), (2, "Who wrote Hamlet?"), (3, "Add 1, 2, 3, 4, 5, 6 and 7")]
    rows = [(1, "Task one. Compute 12 + 35 * 7 - 4 by hand"), (2, "Compute 12 + 35 * 7 - 5"), (3, "They asked Who wrote Hamlet? Nobody knew"),
            (4, "Who wrote Macbeth?"), (5, "Now add 1, 2, 3, 4, 5, 6 and 7."), (6, "Add 2, 3, 4, 5, 6, 7 and 8"), *ODD]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_contamination(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (3, 2), (5, 3)}


@pytest.mark.parametrize("run", [
    lambda d: simhash.near_duplicates(d), lambda d: substring_dedup.remove_repeated_passages(d), lambda d: quality.judge_quality(d),
    lambda d: line_dedup.remove_spread_lines(d), lambda d: licenses.find_licenses(d, licenses.default_templates(d.sparkSession)),
    lambda d: decontaminate.find_contamination(d, d.selectExpr("doc_id AS item_id", "text"))])
def test_empty_tables(spark, run):
    assert run(frame(spark, [])).count() == 0


# Made-up documents that quote the usual notices of public licences.
NOTICES = {
    "GPL-2.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
               "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": "// SPDX-License-Identifier: MIT",
    "BSD-2-Clause": licenses.BSD_CONDITIONS + licenses.BSD_DISCLAIMER,
    "BSD-3-Clause": licenses.BSD_CONDITIONS + licenses.BSD_THIRD_CONDITION + licenses.BSD_DISCLAIMER,
}


def test_versions_of_licences_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(i, f"{random_words(rng, 20)}\n{text}\n{random_words(rng, 20)}") for i, text in enumerate(NOTICES.values())]
    rows.append((99, "\n\n".join(f"{text} {random_words(rng, 9)}" for text in NOTICES.values())))
    got = {(r["doc_id"], r["license_id"], r["n_notices"]) for r in
           licenses.find_licenses(frame(spark, rows), licenses.default_templates(spark)).collect()}
    assert got == {(i, name, 1) for i, name in enumerate(NOTICES)} | {(99, name, 1) for name in NOTICES}


def test_quality_limits_differ_between_groups(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):  # texts of the second source are full of symbols
        marks = random_words(rng, 40).replace("w", "$") if i % 2 else random_words(rng, 40)
        rows.append((i, f"{random_words(rng, 60)} {marks}", "en", f"site{i % 2}", "x"))
    odd = f"{random_words(rng, 60)} {random_words(rng, 40).replace('w', '$')}"
    rows += [(900, odd, "en", "site0", "x"), (901, odd, "en", "site1", "x")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept.pop(900) and all(kept.values())
