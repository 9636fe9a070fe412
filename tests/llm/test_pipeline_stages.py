"""The stages of the corpus pipeline on small tables with NULLs, copies and no further columns."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

import corpus_pipeline as pipeline
from recurio.llm import corpus

PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "", "a b c d e f", "a b c d e f", f"left {PASSAGE} two", f"three {PASSAGE} four", "é" * 80]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3, 0), (5, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("further", [False, True])
def test_stages_keep_columns_and_clean_documents(spark, tables, further):
    rows = [(i, text, len(text or ""), *["x"] * further) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long" + ", carried string" * further)
    kept = {}
    for name, stage in pipeline.STAGES[:4]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in out.collect()}
        assert stage(spark, docs.limit(0), tables).count() == 0
    assert kept["toxicity"] == dict(enumerate(TEXTS))
    assert set(kept["exact dedup"]) == {2, 4, 5, 6, 7}          # of equal texts, the largest id
    assert {3, 5, 7} <= set(kept["near dedup"]) and not {1, 2, 4} & set(kept["near dedup"])
    assert kept["repeated passages"][5] == TEXTS[5] and kept["repeated passages"][6] == "threefour"


def test_near_copies_of_many_documents_need_no_large_broadcast(spark, tables):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('some words before ', sha2(string(id), 256)) AS text")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        assert pipeline.drop_near_copies(spark, docs.union(docs.selectExpr("doc_id + 20000", "text")), tables).count() == 20_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_packing_stage_places_every_token(spark, tables):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = pipeline.pack_sequences(spark, docs, tables).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(len(TEXTS)))
    assert len({p.sequence_id for p in pieces}) == 1
    at = 0
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == at
        at += p.length


def test_workers_return_the_memory_of_their_batches(monkeypatch):
    class Table:
        sparkSession = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="none"))

        def mapInArrow(self, function, columns):
            return function

    released = []
    monkeypatch.setattr(corpus, "_ship_library", lambda application_id: None)
    monkeypatch.setattr(corpus.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    task = corpus.in_python(Table(), lambda batches: (2 * b for b in batches), "n long")(iter([1, 2]))
    assert next(task) == 2 and not released
    assert list(task) == [4] and released == [True]
