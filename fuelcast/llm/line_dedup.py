"""Remove boilerplate: lines that appear on many distinct sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.storage import staged, whole_rows
from fuelcast.llm.text import has_word, lines

SKETCH_BITS = 12  # 4096 registers: a standard error of 1.04 / 64, or 1.6%
MARGIN = 0.08  # five standard errors


def spread_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, with the first document of each.

    ``occurrences`` holds (doc_id, site, line).  Sketches of the sites are
    merged per line; only lines whose estimate is within the sketch's error of
    ``min_sites`` get an exact count.  A null site counts as no site.
    """
    # A line on m sites occurs m times at least, so rarer lines need no sketch.
    frequent = (occurrences.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
                .where(F.col("n") >= min_sites))
    candidates = occurrences.join(frequent.select("line"), "line", "left_semi")
    estimates = staged(
        candidates.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .join(frequent.select("line", "first_doc"), "line"), "line-sites")
    near = F.abs(F.col("sites") - min_sites) <= F.greatest(F.lit(1.0), F.lit(MARGIN * min_sites))
    exact = (occurrences.join(estimates.where(near).select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.lit(1).alias("one"))  # one row for each site before the count
             .groupBy("line").agg(F.count("site").alias("exact_sites")).where(F.col("exact_sites") >= min_sites))
    return (estimates.where(~near & (F.col("sites") > min_sites)).select("line", "first_doc")
            .unionByName(estimates.join(exact, "line", "left_semi").select("line", "first_doc")))


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with lines that many sites share removed from all documents but the first.

    The document with the smallest ``doc_id`` keeps a shared line, so each
    passage stays in the corpus once.  Lines without a word are never removed.
    Columns of any names, row count and null texts stay as they are; a text may
    become empty.  Rows without a ``doc_id`` keep their whole text, and rows that
    share one are treated as one document.
    """
    occurrences = staged(
        docs.select("doc_id", F.col(site).cast("string").alias("site"),
                    F.explode_outer(F.array_distinct(lines(F.col("text")))).alias("line"))
        .where(has_word(F.col("line"))).select("doc_id", "site", F.xxhash64("line").alias("line")), "lines")
    removed = (occurrences.join(spread_lines(occurrences, min_sites), "line")
               .where(F.col("doc_id") != F.col("first_doc"))
               .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone")))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("gone", F.xxhash64(x))), "\n")
    joined = whole_rows(docs).join(removed, F.col("row.doc_id") == F.col("id"), "left")
    return joined.select(F.col("row").withField("text", F.when(F.col("gone").isNull(), text).otherwise(kept)).alias("row")).select("row.*")
