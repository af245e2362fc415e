"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts (up to ``ORDER`` bytes back, starting
afresh at each word) with the counts of the bytes that followed.  A byte seen
after the longest known context costs its share of that context; an unseen one
costs an escape and is looked up after the next shorter context, down to an
even chance for every byte.  With the counts frozen after training, the code
length of a text is a sum over its words, and the language that codes the
letters of a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sluice.llm.common import annotated, sampled

WORD = regex.compile(r"\p{L}+")
ORDER = 4
ALL = -1  # in a context's counts: all bytes that followed
UNKNOWN = "und"  # no letters
UNLEARNT = "mis"  # letters, but no language was learnt to compare them with
REMEMBERED = 300_000  # words whose code lengths a worker keeps


class Grams(dict):
    """Rows of ``costs`` by context and byte: the bits for that byte in each language."""

    def __init__(self, counts: list[dict[bytes, dict[int, int]]]):
        super().__init__()
        self.counts, self.costs = counts, []

    def __missing__(self, key: bytes) -> int:
        context, symbol, bits = key[:-1], key[-1], np.zeros(len(self.counts))
        for i, tree in enumerate(self.counts):
            for start in range(len(context) + 1):
                if (after := tree.get(context[start:])) is None:
                    continue
                total = after[ALL] + len(after) - 1
                if symbol in after:
                    bits[i] -= np.log2(after[symbol] / total)
                    break
                bits[i] -= np.log2((len(after) - 1) / total)
            else:
                bits[i] += 8
        self.costs.append(bits)
        self[key] = len(self.costs) - 1
        return self[key]


@dataclass
class Model:
    languages: list[str]
    counts: list[dict[bytes, dict[int, int]]]

    def __post_init__(self):
        self.forget()

    def __reduce__(self):
        return Model, (self.languages, self.counts)

    def forget(self) -> None:
        self.grams, self.rows, self.bits = Grams(self.counts), {}, np.zeros((0, len(self.languages)))
        self.costs = self.bits

    def learn(self, words: list[str]) -> None:
        """Add the code lengths of new words."""
        places, starts = [], []
        for n, word in enumerate(words, len(self.rows)):
            data = b" " + word.encode() + b" "
            starts.append(len(places))
            places += [self.grams[data[max(0, i - ORDER):i + 1]] for i in range(1, len(data))]
            self.rows[word] = n
        if words:
            if new := self.grams.costs[len(self.costs):]:
                self.costs = np.concatenate([self.costs, new])
            self.bits = np.concatenate([self.bits, np.add.reduceat(self.costs[places], starts)])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        if len(self.rows) > REMEMBERED:
            self.forget()
        self.learn(list(set().union(*words).difference(self.rows)))
        out = []
        for found in words:
            if not found or not self.languages:
                out.append((UNLEARNT if found else UNKNOWN, 0.0))
                continue
            bits = self.bits[list(map(self.rows.__getitem__, found))].sum(0)
            best = int(bits.argmin())
            out.append((self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return out


def fit(texts: list[str], languages: list[str]) -> Model:
    """Count what follows each context, language by language."""
    words: dict[str, Counter] = defaultdict(Counter)
    for text, language in zip(texts, languages):
        words[language].update(WORD.findall(text.lower()))
    names = sorted(words)
    trees = []
    for name in names:
        tree: dict[bytes, dict[int, int]] = defaultdict(lambda: {ALL: 0})
        for word, n in words[name].items():
            data = b" " + word.encode() + b" "
            for i in range(1, len(data)):
                for start in range(max(0, i - ORDER), i + 1):
                    after = tree[data[start:i]]
                    after[data[i]] = after.get(data[i], 0) + n
                    after[ALL] += n
        trees.append(dict(tree))
    return Model(names, trees)


def train(docs: DataFrame, at_most: int = 4_000) -> Model:
    """Fit on about ``at_most`` rows of ``docs`` that have a ``text`` and a ``lang``."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = sampled(known, "doc_id", at_most).select("text", "lang").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the chance of the named language if all learnt ones are as
    likely beforehand.  A text that is null or has no letter is ``und``, with
    score 0; of equal code lengths the first language in the alphabet wins.  If
    the model learnt no language, a text with letters is ``mis``, with score 0.
    ``keep`` names the columns to carry along (all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = shared.value.predict(texts)
        return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

    return annotated(docs, ["text"], compute, "lang_pred string, score double", keep)
