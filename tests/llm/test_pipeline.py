"""Stages of the corpus pipeline over small and odd documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns of a user's own whose names the stages use inside.
CLASHING = ("row", "size", "doc", "shard", "draws", "position", "kept", "cluster", "n_removed", "token_ids", "component_id", "n_words")


@pytest.fixture
def documents(spark, made_up_documents):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", 0) for i, t in made_up_documents]
    rows += [(None, "a row without an id", None, None, None), rows[3], rows[3], (906, "long " * 60_000, "en", "web", 1)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("own") for name in CLASHING})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_documents_and_empty_tables(spark, documents, name, stage):
    out = stage(spark, documents, "")
    if name != "encoding":
        assert out.columns == documents.columns
        assert out.select(*CLASHING).distinct().count() == 1
    assert 0 < out.count() <= 2 * documents.count()
    assert stage(spark, documents.limit(0), "").count() == 0


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text, "en", "web", 0) for i in range(5)] + [(9, text[::-1], "en", "web", 0)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 9]


def test_cut_characters_go_whole(spark):
    passage = "é" * 60  # 120 bytes
    docs = spark.createDataFrame([(1, "x" + passage, "en", "web", 0), (2, "yy" + passage + "z", "en", "web", 0)], SCHEMA)
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left[1][1] == len(left[1][0]) and left[2][0].startswith("yy") and left[2][0].endswith("z") and len(left[2][0]) < 10


def test_report_counts_what_each_stage_keeps(spark, tmp_path):
    clean = [" ".join(f"{w}{i}" for w in "some clean words of a text".split() for i in range(k, k + 20)) for k in range(40)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(clean)] + [(90, clean[0], "en", "book", 9), (91, "too short", None, "web", 9)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {}
    for r in corpus_pipeline.report(spark, str(tmp_path)).collect():
        found.setdefault(r.stage, []).append(r)
    assert list(found) == ["documents", *(name for name, _ in corpus_pipeline.STAGES)]
    documents = {stage: sum(r.documents for r in rows) for stage, rows in found.items()}
    assert documents["documents"] == 42 > documents["quality rules"] > documents["near duplicates"] == documents["repeated passages"]
    assert documents["mix"] == documents["encoding"] and all(r.words is None and r.token_ids > 0 for r in found["encoding"])
    assert sum(r.words for r in found["documents"]) == sum(len(t.split()) for _, t, *_ in rows)
