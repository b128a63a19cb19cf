"""Find benchmark items in documents, even with other numbers, names or units.

Numbers, names and units become typed placeholders.  Windows of the resulting
template are matched by hash, and equal values in the item must have become
equal values in the document.  Items too short or too full of placeholders for
that are matched by their exact words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.storage import without_ids
from fuelcast.llm.text import covered, window_hashes
from fuelcast.runtime import broadcast_if_small

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm|cm|dm|m|km|inches|inch|feet|foot|ft|yards|yard|miles|mile|mg|g|kg|grams|gram|tons|ton|lb|lbs|pounds|pound|"
         "ounces|ounce|oz|ml|cl|l|litres|litre|liters|liter|gallons|gallon|seconds|second|minutes|minute|hours|hour|"
         "days|day|weeks|week|months|month|years|year|dollars|dollar|cents|cent|euros|euro|degrees|degree|percent|"
         "kmh|mph|kw|kwh|w|v|hz|gb|mb|kb")
MIN_LITERALS = 3


def typed_tokens(text: Column) -> Column:
    """Lower-case words without punctuation; a first character marks names, numbers and units.

    A name is a capitalised word inside a sentence, a unit a unit's name after a number.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x01-\x03]", " ")
    marked = F.regexp_replace(marked, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    marked = F.regexp_replace(marked, r"(?<=\p{N})[.,](?=\p{N})", "")
    marked = F.regexp_replace(F.lower(marked), rf"(?<=\p{{N}}) ?(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", f" {UNIT}")
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}])(?=\p{N})", NUMBER)
    return F.array_remove(F.split(marked, r"[^\p{L}\p{N}\x01-\x03]+"), "")


def _template(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.when(t < "\x04", F.substring(t, 1, 1)).otherwise(t))


def _windows(texts: DataFrame, key: str, window: int) -> DataFrame:
    """(key, at, hash, words) of every template window; a text without any has one row of nulls.

    A window carries its own words only, as a text may hold very many windows that match.
    The outer form keeps the optimizer from computing the windows twice to drop empty texts early.
    """
    tokens = texts.select(key, typed_tokens(F.col("text")).alias("tokens"))
    templates = tokens.withColumn("template", _template(F.col("tokens")))
    windows = F.transform(window_hashes(F.col("template"), window), lambda h, i: F.struct(
        i.alias("at"), h.alias("hash"), F.array(*[F.get("tokens", i + k) for k in range(window)]).alias("words")))
    return templates.select(key, windows.alias("windows")).select(key, F.inline_outer("windows"))


def _slots(words: Column) -> Column:
    return F.filter(words, lambda t: t < "\x04")


def _exact_windows(texts: DataFrame, size: int, *keys: str) -> DataFrame:
    """(keys, at, hash) of every ``size`` words, values included; a text without any has one row of nulls."""
    words = F.transform(typed_tokens(F.col("text")), lambda t: F.translate(t, NAME + NUMBER + UNIT, ""))
    return (texts.select(*keys, words.alias("words")).select(*keys, window_hashes(F.col("words"), size).alias("hashes"))
            .select(*keys, F.posexplode_outer("hashes").alias("at", "hash")))


def _find_exactly(docs: DataFrame, items: DataFrame, size: int, min_share: float) -> DataFrame:
    """Items (``item_id``, ``text``, ``item_words``) of which windows of ``size`` exact words cover ``min_share``."""
    known = _exact_windows(items, size, "item_id", "item_words").withColumnRenamed("at", "item_at")
    return (_exact_windows(docs, size, "doc_id").join(broadcast_if_small(known), "hash")
            .groupBy("doc_id", "item_id", "item_words").agg(F.array_sort(F.collect_set("item_at")).alias("starts"))
            .select("doc_id", "item_id", covered(F.col("starts"), size).alias("matched_words"), "item_words")
            .where(F.col("matched_words") >= min_share * F.col("item_words")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) found in it.

    An item is found if windows of ``window`` template words that match, with
    equal slots of the item equal in the document, cover ``min_share`` of its
    words.  Different values may become equal.  Windows with fewer than three
    ordinary words say too little and are left out on both sides of the share.
    An item without any other window, or shorter than one, is found by its
    exact words, numbers and names included.  Null texts hold no item.  Rows
    that share a ``doc_id`` count as one document.
    """
    items = _windows(benchmark.select("item_id", "text"), "item_id", window).withColumn(
        "item_slots", _slots(F.col("words"))).where(F.size("item_slots") <= window - MIN_LITERALS)
    items = items.select("item_id", F.col("at").alias("item_at"), "hash", "item_slots")
    sizes = (items.groupBy("item_id").agg(F.array_sort(F.collect_set("item_at")).alias("starts"))
             .select("item_id", covered(F.col("starts"), window).alias("item_words")))
    found = _windows(docs.select("doc_id", "text"), "doc_id", window).join(broadcast_if_small(items), "hash").select(
        "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.arrays_zip("item_slots", _slots(F.col("words")).alias("doc_slots")).alias("pairs"))
    # An item is at most as many windows long as it has words, which bounds these sets.
    aligned = found.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set("item_at").alias("starts"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    consistent = F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")
    matched = (aligned.where(consistent).groupBy("doc_id", "item_id")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("starts")))).alias("starts"))
               .select("doc_id", "item_id", covered(F.col("starts"), window).alias("matched_words")))
    found = (matched.join(broadcast_if_small(sizes), "item_id")
             .where(F.col("matched_words") >= min_share * F.col("item_words"))
             .select("doc_id", "item_id", "matched_words", "item_words"))
    others = (benchmark.select("item_id", "text", F.size(typed_tokens(F.col("text"))).cast("bigint").alias("item_words"))
              .where(F.col("item_words") > 0).join(sizes.select("item_id"), "item_id", "left_anti"))
    size = F.least("item_words", F.lit(window))
    for row in others.select(size.alias("size")).distinct().collect():  # at most ``window`` sizes
        found = found.unionAll(_find_exactly(docs, others.where(size == row["size"]), row["size"], min_share))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a ``doc_id`` stay.

    Other columns may have any names.
    """
    return without_ids(docs, find_contamination(docs, benchmark, window, min_share).select("doc_id").distinct())
