"""Packing in random groups: every token once, little padding, ids of the known tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from sluice.llm import first_fit

DOCS = "doc_id bigint, text string"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("long_space", [5000, 4])
def test_ids_equal_the_known_tokenizer(monkeypatch, long_space):
    from tokenizers import Tokenizer

    monkeypatch.setattr(first_fit, "LONG_SPACE", long_space)
    own, known = first_fit.load_tokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    known.encode_special_tokens = True
    pick = random.Random(1)
    texts = ["".join(pick.choices("ab    \n\t'sté1²Ⅷ\x1c\x85　中.-!", k=pick.randint(0, 40))) for _ in range(800)]
    for text in [*texts, "<|endoftext|>", " " * 20_000 + "x"]:
        assert list(own.encode(text)) == known.encode(text, add_special_tokens=False).ids


def test_each_piece_goes_to_the_first_sequence_with_room():
    pick = np.random.default_rng(2)
    for count in (0, 1, 7, 300):
        lengths = -np.sort(-pick.integers(1, 101, count))
        room, expected = [100] * count, []
        for n in lengths.tolist():
            expected.append(next(i for i, r in enumerate(room) if r >= n))
            room[expected[-1]] -= n
        assert first_fit.first_fit(lengths, 100).tolist() == expected


def test_every_token_has_one_place(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(["one", "two", "Three", "é"], k=pick.randint(0, 400)))) for i in range(400)]
    rows += [(None, "no id"), (900, None), (901, ""), (902, "long " * 5000), (903, "twice"), (903, "twice")]
    tokenizer, size = first_fit.load_tokenizer(tokenizer_file()), 256
    found = first_fit.pack(spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", draw int").repartition(3), tokenizer, size,
                           group_pieces=150, keep_ids=True).collect()
    texts: dict = {}
    for r in sorted(found, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(texts[i] == [*tokenizer.encode(t or ""), 1] for i, t in rows if i != 903)
    assert sorted(texts[903]) == sorted([*tokenizer.encode("twice"), 1] * 2)
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / size + 4
    assert first_fit.pack(spark.createDataFrame([], DOCS), tokenizer).count() == 0
