"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from sluice.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def variants(occurrences: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_comparing_all_words(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abé😀", k=pick.randint(4, 8))) for _ in range(500)]
    words += ["a" * n for n in (5, 6, 7, 28, 29)] + ["", "abcdefgh", "bbcdefgh", "abcdefgi", "abcdefg", "bcdefgh"]
    occurrences = [w for w in words for _ in range(pick.choice((1, 2, 3, 5, 9, 40, 90)))]
    rows = [(w, "x") for w in occurrences] + [(None, None)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n string").repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(variants(occurrences), key=str)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
