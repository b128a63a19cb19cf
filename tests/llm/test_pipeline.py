"""The stages of the corpus pipeline on small invented tables with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

CLASHING = ["score", "lang_pred", "has_letter", "row", "id", "gone", "root", "print", "line", "found_id", "dropped_id", "words"]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
QUESTION = "Which of the two old bridges over the river was closed to heavy carts after the long flood in spring"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", f"site{(i or 0) % 12}", len(text or ""), *CLASHING) for i, text in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)
    texts = [" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.randrange(900)}" for _ in range(60)) for _ in range(40)]
    rows = [(i, f"{text}\nSubscribe to our letter") for i, text in enumerate(texts)]
    rows += [(100, texts[5] + "\nSubscribe to our letter"), (101, f"{texts[6][::-1]} {QUESTION}"), (102, None), (103, ""), (104, "12 34"),
             (None, "a row without an id"), (105, "the same row twice"), (105, "the same row twice")]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert len(rows) > 40 and all(r[c] == c for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_of_all_stages_take_effect(spark, folder):
    placed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(40)) <= placed and not placed & {100, 101, 102, 103, 104}
