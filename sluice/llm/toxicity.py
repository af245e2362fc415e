"""Toxicity of documents and of their sentences, learnt from document labels only.

A label says that a document is toxic, not where.  Each sentence gets a score
from its words, and a noisy-or joins them: a document is clean only if every
sentence is.  Fitting the document labels through that rule moves the weight
to the words that toxic documents have in common, so the same weights also
point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import annotated, sampled

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEMS = range(3, 8)  # a word's first letters count as features of their own, in these lengths
BASE = -10.0  # log-odds of a sentence before its words count
PRIOR = float(1 / (1 + np.exp(-BASE)))  # chance of a document without any evidence


@dataclass
class Model:
    """Weights of whole words and of word starts."""

    words: dict[str, float]
    stems: dict[str, float]

    def starts(self, words: set[str]) -> set[str]:
        """Word starts in ``words`` that have a weight."""
        return {s for n in {len(s) for s in self.stems} for s in {w[:n] for w in words if len(w) > n} & self.stems.keys()}

    def sentence(self, text: str) -> float:
        found = set(WORD.findall(text.lower()))
        odds = BASE + sum(self.words.get(w, 0.0) for w in found) + sum(map(self.stems.get, self.starts(found)))
        return 1 / (1 + np.exp(-odds))

    def document(self, text: str | None, report: float = 0.5) -> tuple[float, list[dict]]:
        """The document's score and the spans of sentences that score at least ``report``."""
        text = text or ""
        found = set(WORD.findall(text.lower()))
        if found.isdisjoint(self.words) and not self.starts(found):
            return PRIOR, []
        clean, spans = 1 - PRIOR, []
        for m in SENTENCE.finditer(text):
            if (score := self.sentence(m[0])) <= PRIOR:
                continue
            clean *= 1 - score
            if score >= report:
                spans.append({"start": m.start(), "stop": m.end(), "score": float(score)})
        return float(1 - clean), spans


def _features(sentence: str) -> set[tuple[str, bool]]:
    words = set(WORD.findall(sentence.lower()))
    return {(w, False) for w in words} | {(w[:n], True) for w in words for n in STEMS if len(w) > n}


def fit(texts: list[str], labels: list[int], rounds: int = 100, rate: float = 0.3, penalty: float = 5e-6) -> Model:
    """Fit the noisy-or of sentence scores to document labels by gradient descent."""
    labels = np.array(labels, float)
    toxic = Counter(f for t, y in zip(texts, labels) if y for f in _features(t))
    seen = {f: [n, 0] for f, n in toxic.items() if n >= 3}
    for text, label in zip(texts, labels):
        if not label:
            for f in _features(text) & seen.keys():
                seen[f][1] += 1
    share = max(1.0, labels.sum()) / max(1.0, len(labels) - labels.sum())
    # Only what toxic documents have clearly more often can raise a sentence.
    names = sorted(f for f, (n, clean) in seen.items() if n > 25 * share * clean)
    if not names:
        return Model({}, {})
    index = {f: i for i, f in enumerate(names)}
    cells, sentence, doc = [], [], []
    for d, text in enumerate(texts):
        for part in SENTENCE.findall(text):
            if hits := [index[f] for f in _features(part) if f in index]:
                cells += hits
                sentence += [len(doc)] * len(hits)
                doc.append(d)
    cells, sentence, doc = np.array(cells), np.array(sentence), np.array(doc)
    # Words that many toxic and hardly any clean documents hold start with full weight, as the
    # noisy-or alone would rest on one of several words that mostly come together.
    weights = np.array([9.0 * (seen[f][0] >= 10 and seen[f][0] > 50 * share * seen[f][1]) for f in names])
    squares = np.full(len(names), 1e-8)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-BASE - np.bincount(sentence, weights[cells], len(doc))))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(score, 1 - 1e-9)), len(texts)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = np.bincount(cells, (pull[doc] * score)[sentence], len(names)) / len(texts)
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
        weights = np.maximum(weights - rate * penalty / np.sqrt(squares), 0)  # what others explain fades
    kept = {names[i]: float(weights[i]) for i in np.flatnonzero(weights > 0.5)}
    return Model({w: x for (w, stem), x in kept.items() if not stem}, {w: x for (w, stem), x in kept.items() if stem})


def without_copies(texts: list[str], labels: list[int]) -> list[int]:
    """Places of the texts that aren't near copies of earlier ones with the same label.

    Copies would lend weight to whatever words they share.  Texts count as
    copies if they have the same two least-hashed long words under one of three hashes;
    those with fewer long words only if all their words are the same.
    """
    seen: set[tuple] = set()
    kept = []
    for i, (text, label) in enumerate(zip(texts, labels)):
        found = WORD.findall(text.lower())
        words = [w.encode() for w in set(found) if len(w) > 6]
        if len(words) < 2:
            keys = {(label, *found)}
        else:
            keys = {(label, salt, *nsmallest(2, (crc32(w, salt) for w in words))) for salt in (1, 2, 3)}
        if seen.isdisjoint(keys):
            kept.append(i)
        seen |= keys
    return kept


def train(docs: DataFrame, labels: DataFrame, at_most: int = 8_000) -> Model:
    """Fit on about ``at_most`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Rows without a label or
    id are left out; of several labels for one id the highest counts.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sampled(known, "doc_id", at_most))  # never more than the sample
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    texts = [t or "" for t in rows["text"].to_pylist()]
    toxic = rows["toxic"].to_pylist()
    unique = without_copies(texts, toxic)
    return fit([texts[i] for i in unique], [toxic[i] for i in unique])


def score(docs: DataFrame, model: Model, report: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``score`` and ``offending``, the character spans of its toxic sentences.

    ``keep`` names the columns to carry along (all).  Null and empty texts
    score as a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = [shared.value.document(t, report) for t in texts]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        return [pa.array([s for s, _ in found], pa.float64()), pa.array([o for _, o in found], spans)]

    return annotated(docs, ["text"], compute,
                     "score double, offending array<struct<start:bigint,stop:bigint,score:double>>", keep)
