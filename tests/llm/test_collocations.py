"""Collocations against counting every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sluice.llm import collocations


def expected(rows: list[tuple], least: int, best: int) -> set[tuple]:
    found = set()
    by_language: dict = {}
    for text, lang in rows:
        by_language.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang, texts in by_language.items():
        counts: Counter = Counter()
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", "\n".join(texts)):
            words = re.findall("[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            for size in range(1, 6):
                counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        total = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            if any(b >= a and len(q) > len(phrase) and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * total // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        found |= {(lang, rank, phrase.decode(), -a, l, r, total, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1)}
    return found


@pytest.mark.parametrize("least, best, filter_bits", [(20, 2000, 20), (4, 30, 15)])
def test_collocations_match_counting_in_memory(spark, monkeypatch, least, best, filter_bits):
    monkeypatch.setattr(collocations, "HELD", 500)
    pick = random.Random(3)
    words = ["the", "Cat", "sat", "on", "é", "Ä\xa0b", "new york", "x", "of the", "a\tb", "É"]
    rows = [(pick.choice([" ", "  ", ",", " ", "! ", "\n"]).join(pick.choices(words, k=pick.randint(0, 14))), pick.choice(["en", "de", None, "fr"]))
            for _ in range(900)] + [(None, "en"), ("", None), ("only", ""), ("z " * 500, "xx"), (None, "none")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    assert {tuple(r) for r in collocations.collocations(docs, least, best, filter_bits=filter_bits).collect()} == expected(rows, least, best)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000_001
    rows = [("en", None, 7 * big), ("en", "a", big), ("en", "b", big + 2), ("en", "a b", big - 1)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, n bigint"))
    found = collocations.collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert found.score == 1000 * (big - 1) * 7 * big // (big * (big + 2))
