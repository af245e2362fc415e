"""Public tokenizer files and the texts they split.

A tokenizer cuts a text at places that depend on a few characters around them.
Splitting at single spaces between two other characters never changes the
result, so operators encode each distinct part once and remember it.
"""

from __future__ import annotations

import base64
import re

#: Where a space stands between two characters that aren't white space.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 200_000  # parts that a worker collects before it forgets those it didn't meet again


class Memory(dict):
    """Results by part, computed when first asked for.

    There are two generations.  When the newer one is full, the older one goes,
    so that frequent parts stay however many rare ones come by.  ``share`` is how
    many times ``REMEMBERED`` it may hold, for an operator that has no other memory.
    """

    def __init__(self, compute, share: int = 1):
        super().__init__()
        self.compute, self.older, self.share = compute, {}, share

    def __missing__(self, part):
        older = self.older
        self[part] = result = older[part] if part in older else self.compute(part)
        return result

    def trim(self) -> None:
        if len(self) > self.share * REMEMBERED:
            self.older = dict(self)
            self.clear()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


#: The published split pattern of the lower-case word vocabulary; what it doesn't match is dropped.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
