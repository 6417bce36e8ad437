"""Language prediction on held-out texts, and its odd cases."""

from __future__ import annotations

import numpy as np
import pytest

from logweave.llm import language


def test_held_out_languages_are_told(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    scored = language.predict_languages(docs).join(docs, "doc_id").collect()
    judged = [r for r in scored if r.held_out and r.lang is not None and r.lang_pred != "und" and len(r.text) > 100]
    assert len(scored) == docs.count() and len(judged) > 50
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.9


def test_odd_texts(spark):
    # Made-up texts; the column named ``found`` must not clash.
    rows = [(i, "the cat sat on the mat" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(80)]
    odd = [(100, None, "en"), (101, "", None), (102, "123 --- 🎉", "de"), (103, "the mat " * 50_000, None), (None, "die katze", None), (103, "é", "en")]
    docs = spark.createDataFrame([r + ("x",) for r in rows + odd], "doc_id long, text string, lang string, found string")
    got = language.predict_languages(docs).collect()
    assert len(got) == 86 and all(0 <= r.score <= 1 for r in got)
    assert {(r.doc_id, r.lang_pred, r.score) for r in got if r.doc_id in (100, 101, 102)} == {(100, "und", 0.0), (101, "und", 0.0), (102, "und", 0.0)}
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in got if r.doc_id is not None and r.doc_id < 80)
    assert "en" in {r.lang_pred for r in got if r.doc_id == 103}


def test_without_labels_nothing_is_told(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language.predict_languages(docs).collect()] == [("und", 0.0)]
    assert language.predict_languages(docs.where("false")).count() == 0


def test_fast_answers_equal_the_filters():
    draw = np.random.default_rng(2)
    model = language.fit([bytes(draw.integers(1, 256, 90).tolist()) for _ in range(40)], ["a", "b"] * 20, epochs=1)
    rows = draw.integers(0, 256, (5, 30)).astype(np.uint8)
    padded = np.concatenate((rows, np.zeros((5, 3), np.uint8)), axis=1)
    plain = [[max(0, max(sum(model.filters[k, row[i + k], f] for k in range(4)) for i in range(30)) + model.bias[f]) for f in range(len(model.bias))] for row in padded]
    assert model.answers(rows) == pytest.approx(np.array(plain), abs=1e-4)
