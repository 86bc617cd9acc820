"""Batches of texts as flat numpy arrays.

The text operators cut texts into words and word shingles inside Spark tasks.
Doing that word by word in Python would dominate their cost, so the helpers
here work on the UTF-8 bytes of many texts at once. A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return.

Hashes are 64 bits wide and depend on the bytes only, never on the process, the
position or the batch, so values made in different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SHINGLE_BASE = np.uint64(0xA0761D6478BD642F)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def chunks(sizes: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of items holding about ``limit`` bytes each. One item
    above the limit makes a slice of its own."""
    start, total, at = 0, 0, 0
    for at, size in enumerate(sizes, 1):
        if total and total + size > limit:
            yield slice(start, at - 1)
            start, total = at - 1, 0
        total += size
    if at > start:
        yield slice(start, at)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the word base and of its inverse mod 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _WORD_BASE), ("down", pow(_WORD_BASE, -1, 2**64))):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            _powers[name] = np.multiply.accumulate(out)
    return _powers["up"][:n], _powers["down"][:n]


class ByteHashes:
    """Prefix hashes of some bytes, from which any substring's hash follows."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, np.uint8)
        up, self.down = powers(len(self.data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64),
                                    np.cumsum(_BYTE_VALUES[self.data] * up[:-1], dtype=np.uint64)))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of the substring of each start and length."""
        return (self.sums[start + length] - self.sums[start]) * self.down[start]


class Words:
    """The words of a chunk of texts: ``start`` and ``end`` byte positions in
    ``data``, a 64-bit ``value`` each, and ``first[i]:first[i + 1]`` as the words
    of text ``i``."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join([*texts, b""]) or b"\n"
        hashes = ByteHashes(joined)
        self.data = hashes.data
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
        self.blank = blank = _IS_BLANK[self.data]
        edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.value = mix(hashes.of(self.start, self.end - self.start))

    def windows(self, n: int) -> np.ndarray:
        """A value for each run of ``n`` words that starts at a word, across
        text borders too; there are ``n - 1`` fewer than words."""
        total = max(0, len(self.value) - n + 1)
        out = np.full(total, n, np.uint64)
        for i in range(n):
            out = out * _SHINGLE_BASE + self.value[i:i + total]
        return mix(out)


def shingle_sets(texts: list[bytes], n: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text, A-Z lower-cased. A
    shorter text has its whole word sequence as the only shingle; a text with
    no word has an empty set."""
    for part in chunks(map(len, texts)):
        words = Words([t.lower() for t in texts[part]])
        runs = words.windows(n)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= n:
                found = np.sort(runs[a:b - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                value = np.full(1, b - a, np.uint64)
                for word in words.value[a:b]:
                    value = value * _SHINGLE_BASE + word
                yield mix(value)
            else:
                yield np.empty(0, np.uint64)
