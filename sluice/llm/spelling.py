"""Grouping the spelling variants of a corpus' words through a trie held as a table.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  The trie of all words is a distributed table of edges
``(node, character, child)``.  A frontier of states ``(word, position, node,
edits)`` is joined with it level by level: a state without an edit may take one
on any edge, and one with an edit has to follow the word's own characters.  A state that
reaches the end of another word makes the two neighbours.

Three things keep the frontier small:

* A word's path without edits is known, so its states for all levels enter at once.
* Near words share their first or their second half.  Each half is searched in a trie of its own,
  the second one in a trie of the reversed words, so edits only start where few words are left.
* Every edge knows which endings lie below it (a 64-bit filter), or the one ending if there is only one.

Every node has at most one edge for each character, so a state never meets more
edges than there are characters, however many words share a node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import written


def _bit(ending: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(ending, F.lit(64)).cast("int"))


def _from(start: Column, length: int | None = None) -> Column:
    """Characters of ``text`` from the 0-based ``start`` on."""
    return F.substring("text", start + 1, F.lit(length if length else 1 << 30))


def _tries(words: DataFrame) -> DataFrame:
    """Each word as it is and reversed, with the level from which it may differ from a near word."""
    sides = [words.select("id", F.lit(s).alias("side"), text.alias("text")) for s, text in ((0, F.col("word")), (1, F.reverse("word")))]
    return sides[0].unionByName(sides[1]).withColumn("half", F.floor(F.length("text") / 2).cast("int"))


def _node(level: Column) -> Column:
    return F.xxhash64("side", F.substring("text", F.lit(1), level))


def _edges(texts: DataFrame) -> DataFrame:
    """Edges of both tries; the one that ends a word has no character."""
    level = F.col("level")
    steps = texts.withColumn("level", F.explode(F.sequence("half", F.length("text"))))
    ending = F.xxhash64(_from(level + 1))
    return (steps.select("id", _node(level).alias("node"), _from(level, 1).alias("char"), _node(level + 1).alias("child"), ending.alias("ending"))
            .groupBy("node", "char", "child")
            .agg(F.count("*").alias("below"), F.min("id").alias("near"), F.min("ending").alias("only"), F.bit_or(_bit(F.col("ending"))).alias("endings")))


def _possible(ending: Column) -> Column:
    """Whether the edge leads to a word with this ending: surely if there is one word, else perhaps."""
    return F.when(F.col("below") == 1, F.col("only") == ending).otherwise(F.col("endings").bitwiseAND(_bit(ending)) != 0)


def _moved(joined: DataFrame, at: Column) -> DataFrame:
    """States after an edge; ``near`` is set where it led to a single word."""
    return joined.select("id", "text", at.alias("at"), F.col("child").alias("node"), F.when(F.col("below") == 1, F.col("near")).alias("near"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(id, near)`` of words (``id, word``) that are one edit apart, each pair once in either direction."""
    texts = _tries(words)
    edges = written(_edges(texts), "trie-edges")
    at = F.col("at")
    # The longer word gives up a character, or the one with the lesser character takes the greater one.
    fresh = texts.withColumn("at", F.explode(F.sequence(F.col("half"), F.length("text") - 1))).withColumn("node", _node(at))
    replaced = (F.col("char") > _from(at, 1)) & _possible(F.xxhash64(_from(at + 1)))
    deleted = ((F.col("char") == _from(at + 1, 1)) & (_from(at, 1) != _from(at + 1, 1)) & _possible(F.xxhash64(_from(at + 2))))
    steps = F.array_compact(F.array(F.when(replaced, at + 1), F.when(deleted, at + 2)))
    frontier = written(_moved(fresh.join(edges, "node").where(replaced | deleted).withColumn("to", F.explode(steps)), F.col("to")), "trie-states")
    found = frontier.where("near is not null").select("id", "near")
    while not (frontier := frontier.where("near is null").drop("near")).isEmpty():
        states = frontier.withColumn("char", _from(at, 1))
        frontier = written(_moved(states.join(edges, ["node", "char"]).where(_possible(F.xxhash64(_from(at + 1)))), at + 1), "trie-states")
        found = found.unionByName(frontier.where("near is not null").select("id", "near"))
    return found.distinct()


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Last word of each chain of forms; every join doubles how far a word looks ahead.

    Counts at least double with each form, so chains are no longer than the
    number of binary digits of the largest count.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, most.bit_length())))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def variants(occurrences: DataFrame, column: str = "word", least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word with the more frequent near word it is probably a variant of.

    ``occurrences`` has a row for each time a word is there (nulls count for
    nothing).  Words shorter than ``least_length`` characters or rarer than
    ``least_count`` are left out.  A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least ``ratio`` (2 or more) times as
    frequent; ``root`` is where following the forms ends.  ``n``, ``n_near`` and ``form_n`` count
    the word, its near words and its form.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    counts = occurrences.select(F.col(column).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counts.where(F.col("n") >= least_count).withColumn("id", F.monotonically_increasing_id()), "counted-words")
    ends = [words.select(F.col("id").alias(i), F.struct("word", "n").alias(w)) for i, w in (("id", "a"), ("near", "b"))]
    pairs = near_words(words).join(ends[0], "id").join(ends[1], "near").where(F.levenshtein("a.word", "b.word") == 1)
    near = pairs.select(F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b").alias("other")),
                                          F.struct(F.col("b.word").alias("word"), F.col("a").alias("other")))).alias("p"))
    best = near.groupBy("p.word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("p.other.n"), F.col("p.other.word"))).alias("best"))
    joined = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    is_form = F.col("form_n") >= F.lit(ratio) * F.col("n")
    linked = written(joined.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n",
                                   F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    most = linked.agg(F.max("n")).first()[0] or 1
    roots = _roots(linked.where("form is not null"), most)
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
