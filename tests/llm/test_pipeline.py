"""The corpus pipeline keeps clean documents and drops the rest."""

from __future__ import annotations

import corpus_pipeline
from meteoflow.llm import jobs
from meteoflow.llm.work import stored


def test_every_stage_takes_what_the_one_before_kept(spark, data_root):
    folder = str(data_root / "odd")
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test-stage")
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() < docs.count() + (name == "language"), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_with_repeated_and_missing_ids(spark, data_root):
    folder = str(data_root / "sf0.001")
    good = jobs.read_table(spark, folder, "documents").where("length(text) between 500 and 2000 and lang = 'en'")
    good = good.orderBy("doc_id").limit(40)
    text, junk = good.first()["text"], "12 34 !! " * 50
    # Made-up rows: copies that share an id or have none, and junk with the id of a good text.
    odd = [(5, text), (5, text), (None, text), (5, junk), (None, junk), (None, None)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    docs = stored(good.limit(0).unionByName(rows, allowMissingColumns=True), "test-rows")
    for stage in (corpus_pipeline.keep_one_of_equal, corpus_pipeline.keep_one_of_similar):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.where(kept.text == text).count() == 1 and kept.where(kept.text == junk).count() == 1
    more = stored(good.unionByName(docs), "test-rows")
    known = corpus_pipeline.keep_known_languages(spark, more, folder)
    assert known.where(known.text == junk).count() == 0
    assert known.where(known.text == text).count() == more.where(more.text == text).count()


def test_stages_without_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    nothing = stored(jobs.read_table(spark, folder, "documents").limit(0), "test-nothing")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name
