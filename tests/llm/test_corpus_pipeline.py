"""Stages of the corpus pipeline on small invented rows."""

import random

import numpy as np

import corpus_pipeline
from rxclaims.llm import language_id


def test_copies_are_dropped_by_row(spark):
    r = random.Random(9)
    a, b, c, d = (" ".join(f"w{r.randrange(1000)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b + " more"), (3, c), (None, d), (None, d), (None, a), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    left = corpus_pipeline.without_copies(spark, docs, "")
    assert left.columns == docs.columns
    expected = [(1, a), (2, b), (3, c), (None, d), (5, None), (5, None)]
    assert sorted((x.doc_id, x.text) for x in left.collect() if x.doc_id and x.text) == sorted(x for x in expected if None not in x)
    assert sorted(str((x.doc_id, x.text)) for x in left.collect()) == sorted(map(str, expected))


def test_texts_stay_where_no_language_is_known(spark):
    texts = ["some words", "日本語", "12 %", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(x.doc_id for x in corpus_pipeline.with_language(spark, docs, "").collect()) == [0, 1]


def test_texts_that_fit_several_languages_alike_are_dropped(spark):
    model = language_id.LanguageModel.of(["x", "y", "z"], ["▁", "a", "b"], np.array([[0.1] * 3, [0.1] * 3, [0.9, 0.01, 0.01]]))
    docs = spark.createDataFrame([(0, "aaa"), (1, "bbb"), (2, "7")], "doc_id long, text string")
    assert [x.doc_id for x in language_id.keep_identified(docs, model).collect()] == [1]
