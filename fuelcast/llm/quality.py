"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Each document is measured once.  Mergeable quantile sketches of the measures
are kept per language and source; levels far outside the middle half of a
group's documents are derived from them and joined back to judge each document,
which may depart from them by as much as chance explains in a text of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.storage import staged
from fuelcast.llm.text import covered, has_word, lines, window_hashes, words

REPEAT_WINDOW = 5
# Measure -> the count, and the total that it is taken of.
MEASURES = {"mean_word_chars": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
            "dup_line_share": ("n_dup_lines", "n_lines")}


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text (null: no words).

    Keeps ``doc_id``, ``lang`` and ``source`` and no other column of ``docs``.
    """
    split = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                        words(F.col("text")).alias("words"),
                        F.filter(lines(F.col("text")), has_word).alias("lines"))
    hashed = split.select(
        "doc_id", "lang", "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        window_hashes(F.col("words"), REPEAT_WINDOW).alias("hashes"))
    # Sorting the windows is worth its price only for texts in which one repeats.
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = ordered.withColumn("starts", F.array_sort(F.transform(F.filter("ordered", lambda x, i: (
        F.coalesce(F.get("ordered", i + 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get("ordered", i - 1)["hash"] == x["hash"], F.lit(False)))), lambda x: x["at"])))
    return repeated.withColumn(
        "n_repeat_words", F.coalesce(covered(F.col("starts"), REPEAT_WINDOW), F.lit(0)).cast("bigint")
    ).drop("hashes", "ordered", "starts")


def _usual(name: str, limit: Column, chance: float) -> Column:
    """Whether a document's count lies between the limits, give or take ``chance`` standard errors.

    The square root of a count (plus 3/8) has a standard error of about 1/2, whatever its mean.
    """
    count, total = (F.col(c) for c in MEASURES[name])

    def root(level: Column) -> Column:
        return F.sqrt(F.greatest(level, F.lit(0.0)) * total + 0.375)
    own = F.sqrt(count + 0.375)
    return (own >= root(limit["low"]) - chance / 2) & (own <= root(limit["high"]) + chance / 2)


def limits(measured: DataFrame, width: float, min_documents: int) -> DataFrame:
    """Lower and upper limit of each measure per language and source.

    A group of fewer than ``min_documents`` takes the limits of its language,
    and a small language those of the corpus; both come from merged sketches.
    """
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in MEASURES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in MEASURES]]
    by_lang, overall = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)

    def fences(df: DataFrame, prefix: str) -> DataFrame:
        out = [F.col("n").alias(f"{prefix}_n")]
        for name in MEASURES:
            low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
            reach = width * (high - low)
            out.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{prefix}_{name}"))
        return df.select(*[c for c in ("lang", "source") if c in df.columns], *out)

    own, lang, corpus = fences(sketches, "own"), fences(by_lang, "lang"), fences(overall, "all")
    joined = (own.alias("o").join(lang.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang")))
              .join(F.broadcast(corpus)))  # one row
    return joined.select(
        F.col("o.lang").alias("group_lang"), F.col("o.source").alias("group_source"),
        *[F.when(F.col("own_n") >= min_documents, F.col(f"own_{c}"))
          .when(F.col("lang_n") >= min_documents, F.col(f"lang_{c}"))
          .otherwise(F.col(f"all_{c}")).alias(f"limit_{c}") for c in MEASURES])


def judge_quality(docs: DataFrame, width: float = 3.0, min_documents: int = 100, chance: float = 2.5) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``base_failed`` marks texts of fewer than 10 words and texts of which over
    20% of the words lie in repeated five-word windows.  Of the others, a
    document is dropped if a measure lies more than ``width`` interquartile
    ranges outside the middle half of its language and source, and by more than
    ``chance`` standard errors, so short texts may depart further than long ones.
    Null languages and sources form groups of their own; repeated rows are
    judged one by one, and texts of any length are measured whole.
    """
    measured = measure(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    measured = staged(measured.withColumns(
        {name: F.col(count) / F.nullif(total, F.lit(0)) for name, (count, total) in MEASURES.items()}), "quality")
    fenced = limits(measured, width, min_documents)
    joined = measured.join(fenced, F.col("lang").eqNullSafe(F.col("group_lang"))
                           & F.col("source").eqNullSafe(F.col("group_source")), "left")
    within = F.lit(True)
    for name in MEASURES:
        within &= F.coalesce(_usual(name, F.col(f"limit_{name}"), chance), F.lit(True))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & within).alias("kept"), *MEASURES)
