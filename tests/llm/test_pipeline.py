"""The corpus pipeline, stage by stage, on a small table with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

PARTS = {"one": ["ka", "lo", "mi", "ne", "su"], "two": ["shr", "unt", "wick", "ost", "arf"]}


def speak(lang: str, seed: int, count: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(PARTS[lang]) for _ in range(3)) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two made-up languages, with copies, near copies, a leak and rows that hold nothing."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, speak("one" if k % 2 else "two", k), "one" if k % 2 else "two") for k in range(40)]
    near = rows[3][1].split()
    near[-1] = "kalomi"
    item = speak("one", 900, 30)
    rows += [
        (100, rows[1][1], None), (101, rows[1][1] + "\n\n", "one"), (102, " ".join(near), "one"), (103, speak("one", 901) + " " + item + " " + speak("one", 902), None),
        (104, None, "one"), (105, "", None), (106, "12 + 34", None), (5, rows[5][1], "one"), (None, speak("two", 903), None), (107, speak("two", 904, 6_000), "two"),
    ]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, id int, text_key string")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_only_what_it_looks_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # One of the rows that repeat id and text goes with the first stage.
    gone = {"language": [104, 105, 106], "exact copies": [1, 100], "near copies": [102], "benchmark passages": [103]}
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(spark, docs, tables), docs.columns
        assert docs.columns == columns
        left -= set(gone[name])
        assert Counter(r.doc_id for r in docs.collect()) == Counter(left), name


def test_the_whole_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in pieces} == {*range(40), 101, 107, None} - {1}
    assert len([r for r in pieces if r.doc_id == 107]) > 1


def test_stages_accept_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < -5")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
