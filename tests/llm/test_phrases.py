"""Collocations against counts of every phrase."""

from __future__ import annotations

import collections
import random
import re

import pytest

from logweave.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [n for p, n in f.items() if n >= least and len(p) > len(phrase) and phrase in (p[:-1], p[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Made-up texts of few words, so that phrases repeat, with all kinds of gaps and breaks.
    draw = random.Random(4)
    words = ["New", "york", "é", "İ", "city\xa0hall", "x", "the", "of", "日本"]
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for _ in range(draw.randint(0, 60)))
        rows.append((text, draw.choice(["en", "de", "", None])))
    return rows + [(None, "en"), ("", None), ("...,", "fr"), ("a b " * 3000, "long")] + rows[:5]


@pytest.mark.parametrize("shards, bits", [(1, 28), (4, 28), (3, 13)])
def test_phrases_equal_a_full_count(spark, rows, shards, bits):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    got = phrases.collocations(docs, least=5, top=20, shards=shards, bits=bits).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5, 20)


def test_long_texts_are_cut_between_phrases_only(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 200)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=50).collect())) == expected(rows, 5, 50)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
