"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import decontaminate, language_id, line_dedup, packing, simhash
from fuelcast.llm.queries import word_tokenizer
from fuelcast.llm.storage import staged
from fuelcast.sources.tables import load

# Below this mean probability a text is in none of the languages learned.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts in no language that the labelled documents have."""
    languages, net = language_id.learn_languages(docs, learn_from=F.lit(True))
    rows = docs.select(F.struct("*").alias("row"), "text")
    predicted = language_id.predict_languages(rows, languages, net)
    return predicted.where((F.col("lang_pred") != language_id.UNKNOWN)
                           & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sites share from all documents but the first."""
    return line_dedup.remove_spread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, load(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, word_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
