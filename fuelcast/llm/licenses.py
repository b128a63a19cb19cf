"""Find licence notices by comparing normalised text with licence templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.text import window_hashes
from fuelcast.runtime import broadcast_if_small

# Usual wordings of public licence notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
]
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
BSD_THIRD_CONDITION = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_DISCLAIMER = " This software is provided by the copyright holders and contributors \"as is\""
GNU_LICENSES = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
CC_TERMS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
CC_VERSIONS = [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]


def notices() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of all notices known, each family in all its versions."""
    known = [*NOTICES, ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
             ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER)]
    for name, kind, version in GNU_LICENSES:
        title = f"GNU {kind} Public License"
        known += [(name, f"This work is licensed under the {title}, version {version}."),
                  (name, f"under the terms of the {title} version {version} as published by the Free Software Foundation."),
                  (name, f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
                         f"Software Foundation, either version {version} of the License, or (at your option) any later version.")]
    for code, terms in CC_TERMS:
        for version, area in CC_VERSIONS:
            name = f"CC-{code}-{version}"
            known += [(name, f"Licensed under CC {code} {version}."),
                      (name, f"This work is licensed under a Creative Commons {terms} {version} {area} License.")]
    return known + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(notices(), "license_id string, text string")


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _pairs(text: Column) -> Column:
    """Hash and number of characters of every two words that follow each other."""
    tokens = _tokens(text)
    return F.transform(window_hashes(tokens, 2), lambda h, i: F.struct(
        h.alias("hash"), (F.length(F.get(tokens, i)) + F.length(F.get(tokens, i + 1))).alias("chars")))


def find_licenses(docs: DataFrame, templates: DataFrame, min_dice: float = 0.8) -> DataFrame:
    """One row per document and licence whose notice it holds.

    A notice is a run of words anywhere in a text, across line breaks, that is
    like a template (``license_id``, ``text``): the Dice coefficient of their
    word pairs reaches ``min_dice``.  Pairs of the template count once in a
    run, all others each time.  Runs begin and end with a pair of the template;
    as the coefficient is at most ``2 * min / (a + b)`` for ``a`` and ``b``
    pairs, only runs of a similar size are compared.  Where runs overlap, the
    one that shares most pairs with its template names the licence, so versions
    of a licence are told apart.  ``dice`` is the best value and ``n_notices``
    the number of notices.  Null and empty texts hold no notice, texts of any
    length are read whole, other columns are ignored, and rows that share a
    ``doc_id`` count as one document.
    """
    ratio = min_dice / (2 - min_dice)
    known = (templates.select("license_id", F.xxhash64("text").alias("template"), _pairs(F.col("text")).alias("pairs"))
             .withColumn("distinct", F.array_distinct("pairs.hash"))
             .select("license_id", "template", F.size("distinct").alias("template_size"),
                     F.ceil(F.size("distinct") * ratio - 1e-9).cast("int").alias("least"),
                     F.floor(F.size("pairs") / F.lit(ratio) + 1e-9).cast("int").alias("longest"), "pairs"))
    # A notice shares at least ``least`` pairs, so one of any ``template_size - least + 1`` is among them.
    # The longest pairs serve, as they are rare in other texts.
    longest_first = F.array_sort(F.array_distinct(F.transform("pairs", lambda p: F.struct((-p["chars"]).alias("chars"), p["hash"].alias("hash")))))
    telling = F.slice(longest_first, 1, F.col("template_size") - F.col("least") + 1)
    marks = (known.select(F.explode("pairs.hash").alias("pair"), telling["hash"].alias("telling"))
             .groupBy("pair").agg(F.max(F.array_contains("telling", F.col("pair"))).alias("tells")))
    # The outer form keeps the optimizer from computing the pairs twice to drop empty texts early.
    pairs = (docs.select("doc_id", F.xxhash64("text").alias("text_id"), _tokens(F.col("text")).alias("tokens"))
             .withColumn("pairs", window_hashes(F.col("tokens"), 2))
             .select("doc_id", "text_id", F.posexplode_outer("pairs").alias("at", "pair")))
    likely = (pairs.join(broadcast_if_small(marks), "pair").groupBy("doc_id", "text_id")
              .agg(F.max("tells").alias("tells"), F.collect_set(F.struct("at", "pair")).alias("found")).where("tells"))
    each = known.select("license_id", "template", "template_size", "least", "longest", F.explode(F.array_distinct("pairs.hash")).alias("pair"))
    hits = (likely.select("doc_id", "text_id", F.inline("found")).join(broadcast_if_small(each), "pair")
            .groupBy("doc_id", "text_id", "license_id", "template", "template_size", "least", "longest")
            .agg(F.array_sort(F.collect_list(F.struct("at", "pair"))).alias("hits")))
    first_hits = F.filter(F.sequence(F.lit(0), F.size("hits") - F.col("least")), lambda i: (
        F.get("hits", i + F.col("least") - 1)["at"] - F.get("hits", i)["at"] < F.col("longest")))
    near = (hits.where(F.size("hits") >= F.col("least")).withColumn("starts", first_hits).where(F.size("starts") > 0)
            .withColumn("hits", F.transform("hits", _with_last)))
    # Each template first settles on its most similar runs, so that none reaches from one notice into the next.
    alike = F.filter(F.transform("starts", _best_run), lambda run: run["dice"] >= min_dice)
    runs = (near.select("doc_id", "text_id", "license_id", alike.alias("runs"))
            .select("doc_id", "text_id", "license_id", F.explode(_apart(F.col("runs"), "dice", "best")).alias("run")))
    by_text = (runs.groupBy("doc_id", "text_id")
               .agg(F.array_sort(F.collect_set(F.struct("run.start", "run.end", "run.best", "run.dice", "license_id"))).alias("runs")))
    return (by_text.select("doc_id", F.explode(_apart(F.col("runs"), "best", "dice")).alias("run")).groupBy("doc_id", "run.license_id")
            .agg(F.max("run.dice").alias("dice"), F.count(F.lit(1)).alias("n_notices")))


def _with_last(hit: Column, i: Column) -> Column:
    """The place of a hit, and the last place before it, within reach, that has the same pair (or -1)."""
    reach = F.least(i, F.col("longest"))
    same = F.filter(F.slice("hits", i - reach + 1, reach), lambda other: other["pair"] == hit["pair"])
    return F.struct(hit["at"].alias("at"), F.coalesce(F.get(same, F.size(same) - 1)["at"], F.lit(-1)).alias("last"))


def _best_run(i: Column) -> Column:
    """The run from hit ``i`` on that is most like the template; the shortest of equals."""
    start = F.get("hits", i)["at"]

    def longer(run: Column, hit: Column) -> Column:
        shared = run["shared"] + F.when(hit["last"] < start, 1).otherwise(0)
        n_hits = run["n_hits"] + 1
        others = hit["at"] - start + 1 - n_hits
        dice = F.lit(2.0) * shared / (shared + others + F.col("template_size"))
        better = (hit["at"] - start < F.col("longest")) & (dice > run["dice"])
        return F.struct(shared.alias("shared"), n_hits.alias("n_hits"), F.when(better, dice).otherwise(run["dice"]).alias("dice"),
                        start.alias("start"), F.when(better, hit["at"]).otherwise(run["end"]).alias("end"),
                        F.when(better, shared).otherwise(run["best"]).alias("best"))

    none = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("n_hits"), F.lit(0.0).alias("dice"), start.alias("start"), start.alias("end"),
                    F.lit(0).alias("best"))
    return F.aggregate(F.slice("hits", i + 1, F.col("longest")), none, longer)


def _apart(runs: Column, *by: str) -> Column:
    """Runs that don't overlap, from the left: of two that do, the one with the greater values of ``by``."""
    def choose(chosen: Column, run: Column) -> Column:
        last = F.get(chosen, F.size(chosen) - 1)
        better = F.struct(*[run[name] for name in by]) > F.struct(*[last[name] for name in by])
        return (F.when((F.size(chosen) == 0) | (run["start"] > last["end"]), F.concat(chosen, F.array(run)))
                .when(better, F.concat(F.slice(chosen, 1, F.size(chosen) - 1), F.array(run))).otherwise(chosen))
    return F.aggregate(runs, F.slice(runs, 1, 0), choose)
