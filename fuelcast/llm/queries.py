"""The operators applied to whole tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import decontaminate, language_id, licenses, line_dedup, ngram_lm, packing, quality, secret_scan, simhash, substring_dedup, token_files
from fuelcast.runtime import new_work_path
from fuelcast.sources.tables import load


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.find_contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(load(spark, folder, "documents"), shingle=3, distance=2)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.remove_spread_lines(load(spark, folder, "documents")).select("doc_id", "source", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_quality(load(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.find_licenses(load(spark, folder, "documents"), licenses.default_templates(spark))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    kept = substring_dedup.remove_repeated_passages(load(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(load(spark, folder, "documents"), word_tokenizer(), capacity=2048, end_id=0)


def _remainder(parts: int):
    """A stable part number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_path(spark, "token-files")
    token_files.write_token_files(load(spark, folder, "documents"), word_tokenizer(), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    scored = ngram_lm.score_documents(load(spark, folder, "documents"), held_out=_remainder(7) == 2, deleted=_remainder(7) == 5)
    return scored.select("doc_id", F.coalesce(_remainder(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    languages, net = language_id.learn_languages(docs, learn_from=~held_out)
    predicted = language_id.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), languages, net)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents")
    detector = secret_scan.learn_detector(secret_scan.labelled_findings(docs).toPandas())
    found = secret_scan.find_secrets(docs, detector)

    def count(kind: str):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint")

    def listed(findings):
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    by_rules = F.filter("findings", lambda x: x["kind"] != "learned")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(by_rules), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
