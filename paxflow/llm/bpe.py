"""Byte-pair encoding of whole texts by guessing and checking.

Merging a word pair by pair is slow. Here the longest vocabulary entries are
taken greedily from the left, and one vectorised test then looks at every
adjacent pair of the guessed tokens of a whole batch: a guess is the true
encoding exactly when no merge would ever have joined its neighbours. Only the
words that fail the test are merged step by step.

The vocabulary file is a ``tokenizers`` JSON of a lower-casing, byte-level BPE
model with word ends, whose added tokens are recognised inside texts.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paxflow.llm.batches import keyed_texts, map_texts
from paxflow.llm.text_arrays import chunks

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NEVER = 2**62
MEMO_ENTRIES = 120_000
LONG_WORD = 60
END = "\x00"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Memo:
    """A bounded memory of two generations: when the newer one is full it becomes
    the older one, and entries still in use move on."""

    def __init__(self, limit: int):
        self.limit = limit
        self.new: dict = {}
        self.old: dict = {}

    def missing(self, keys: set) -> set:
        """Bring all known keys into the newer generation; return the others."""
        if len(self.new) > self.limit:
            self.old, self.new = self.new, {}
        unseen = keys - self.new.keys()
        known = unseen & self.old.keys()
        self.new.update((k, self.old[k]) for k in known)
        return unseen - known


class WordBpe:
    """A vocabulary with its merge order. Inside, tokens are numbered by the time
    at which they come to exist: single symbols first, then one per merge."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.letters = byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        symbols = self.letters + [c + self.suffix for c in self.letters]
        self.single = len(symbols)
        self.names = symbols + [a + b for a, b in merges]
        self.number = {name: i for i, name in enumerate(self.names)}
        self.ids = np.array([model["vocab"][name] for name in self.names], np.int32)
        self.left = np.arange(len(self.names))
        self.right = np.arange(len(self.names))
        self.left[self.single:] = [self.number[a] for a, _ in merges]
        self.right[self.single:] = [self.number[b] for _, b in merges]
        pairs = self.left[self.single:] * len(self.names) + self.right[self.single:]
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.made = pairs[order], order + self.single
        made = np.arange(self.single, len(self.names))
        self.width = len(self.names)
        if not self.apart(self.left[made], self.right[made], made).all():
            raise ValueError("the vocabulary holds entries that its merges never make")
        self.longest = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            word = name.removesuffix(self.suffix)
            self.longest.add_word(word + END * (word != name), (i, len(word) + (word != name)))
        self.longest.make_automaton()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {name: np.int32(len(self.names) + i).tobytes() for i, name in enumerate(special)}
        self.added_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.ids = np.concatenate((self.ids, np.array([*special.values()], np.int32)))
        self.names += special
        self.letter_of = dict(enumerate(self.letters))
        self.pieces, self.words = Memo(MEMO_ENTRIES), Memo(MEMO_ENTRIES)

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that neighbours ``a[i]``, ``b[i]`` merge into, or NEVER."""
        key = a * self.width + b
        spot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[spot] == key, self.made[spot], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, end: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours ``a[i]``, ``b[i]`` are never joined by a merge made
        before ``end[i]``.

        Walks back in time: the younger of the two tokens is taken apart, and
        the pieces that then touch must not have a merge that comes before the
        one just undone. Equal merges happen from left to right.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        end = np.full(len(a), NEVER) if end is None else end.astype(np.int64)
        while len(at):
            joined = self.merge_of(a, b) < end
            good[at[joined]] = False
            more = ~joined & (np.maximum(a, b) >= self.single)
            at, a, b = at[more], a[more], b[more]
            first = a > b
            end = np.where(first, a, b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedy longest matches of all words: the tokens in one array, where
        each word's tokens begin, and which words the guess does not fit."""
        found = list(self.longest.iter_long(END.join([*words, ""])))
        last = np.fromiter((f[0] for f in found), np.int64, len(found)) + 1
        token = np.fromiter((f[1][0] for f in found), np.int64, len(found))
        size = np.fromiter((f[1][1] for f in found), np.int64, len(found))
        border = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        first = np.concatenate(([0], np.searchsorted(last, border, "right")))
        # A gap before a token, or a word whose end no token covers.
        gaps = last - size != np.concatenate(([0], last[:-1]))
        wrong = np.zeros(len(words), bool)
        wrong[np.searchsorted(border, last[gaps], "left")] = True
        wrong |= ~np.isin(border, last)
        owner = np.searchsorted(border, last, "left")
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong[owner[inside[~self.apart(token[inside], token[inside + 1])]]] = True
        return token, first, np.flatnonzero(wrong)

    def symbols(self, word: str) -> list[int]:
        return [self.number[c] for c in word[:-1]] + [self.number[word[-1] + self.suffix]]

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The exact encoding of words of similar length: always apply the
        earliest merge, leftmost first, to all words at once."""
        rows = [self.symbols(w) for w in words]
        size = np.array([len(r) for r in rows])
        token = np.zeros((len(rows), size.max() + 1), np.int64)
        inside = np.arange(token.shape[1]) < size[:, None]
        token[inside] = np.concatenate(rows)
        made = np.where(inside[:, 1:], self.merge_of(token[:, :-1], token[:, 1:]), NEVER)
        column = np.arange(token.shape[1])
        live = np.arange(len(rows))
        while len(live):
            at = made[live].argmin(1)
            best = made[live, at]
            more = best != NEVER
            live, at, best = live[more], at[more], best[more]
            step = column + (column > at[:, None])
            part = np.take_along_axis(token[live], np.minimum(step, column[-1]), 1)
            ranks = np.take_along_axis(made[live], np.minimum(step[:, :-1], column[-2]), 1)
            ranks[:, -1] = NEVER
            i = np.arange(len(live))
            part[i, at] = best
            size[live] -= 1
            after = at + 1 < size[live]
            ranks[i, at] = np.where(after, self.merge_of(best, part[i, np.minimum(at + 1, column[-1])]), NEVER)
            before = at > 0
            ranks[i[before], at[before] - 1] = self.merge_of(part[i[before], at[before] - 1], best[before])
            token[live], made[live] = part, ranks
        return [row[:n] for row, n in zip(token, size, strict=True)]

    def merge_long(self, word: str) -> np.ndarray:
        """As :meth:`merge`, with a queue of merges, for one word of any length."""
        token = self.symbols(word)
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        merge_of = self.merge_table()

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(token):
                made = merge_of.get(token[i] * self.width + token[after[i]])
                if made is not None:
                    heapq.heappush(queue, (made, i, token[i], token[after[i]]))

        queue: list[tuple[int, int, int, int]] = []
        for i in range(len(token) - 1):
            offer(i)
        while queue:
            made, i, a, b = heapq.heappop(queue)
            j = after[i]
            if token[i] != a or j >= len(token) or token[j] != b:
                continue
            token[i], token[j], after[i] = made, -1, after[j]
            if after[j] < len(token):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([t for t in token if t >= 0])

    @lru_cache(maxsize=1)
    def merge_table(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.made.tolist(), strict=True))

    def learn_words(self, words: list[str]) -> None:
        """Encode words by guessing, testing, and merging where the test fails."""
        letters = [w if w.isascii() and w.isprintable() else
                   w.encode("utf-8", "replace").decode("latin-1").translate(self.letter_of) for w in words]
        token, first, wrong = self.guess(letters)
        flat, bounds = token.astype(np.int32).tobytes(), (4 * first).tolist()
        self.words.new.update(zip(words, [flat[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        wrong = sorted(wrong.tolist(), key=lambda i: len(letters[i]))
        short = [i for i in wrong if len(letters[i]) <= LONG_WORD]
        exact = [self.merge_long(letters[i]) for i in wrong[len(short):]]
        merged = [t for at in range(0, len(short), 4096)
                  for t in self.merge([letters[i] for i in short[at:at + 4096]])]
        for i, tokens in zip(wrong, merged + exact, strict=True):
            self.words.new[words[i]] = tokens.astype(np.int32).tobytes()

    def cut(self, pieces: list[bytes]) -> list[list[str]]:
        """The words of blank-free pieces of text, normalised."""
        # Lower-casing is per letter: a final sigma is no special case.
        plain = unicodedata.normalize("NFC", b"\n".join(pieces).decode("utf-8", "replace"))
        return [[p] if p.isalpha() else WORD.findall(p)
                for p in plain.replace("Σ", "σ").lower().split("\n")]

    def learn(self, pieces: list[bytes]) -> None:
        """Encode unseen pieces of text in one go and remember them."""
        special = [p for p in pieces if b"<|" in p and self.added_split.search(p.decode("utf-8", "replace"))]
        parts = {p: [x for x in self.added_split.split(p.decode("utf-8", "replace")) if x] for p in special}
        inner = sorted({x.encode() for found in parts.values() for x in found if x not in self.added})
        plain = sorted(set(pieces) - parts.keys()) + inner
        cut = dict(zip(plain, self.cut(plain), strict=True)) if plain else {}
        fresh = self.words.missing({w for words in cut.values() for w in words})
        if fresh:
            self.learn_words(sorted(fresh))
        known = self.words.new
        self.pieces.new.update((piece, b"".join([known[w] for w in words])) for piece, words in cut.items())
        for piece, found in parts.items():
            self.pieces.new[piece] = b"".join([
                self.added[x] if x in self.added else self.pieces.new[x.encode()] for x in found])

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, str]]:
        """Per text: its token ids, and the decoded text."""
        cut = [t.split() for t in texts]
        unseen = self.pieces.missing(set().union(*cut))
        if unseen:
            self.learn(list(unseen))
        known, names, out = self.pieces.new, self.names, []
        for pieces in cut:
            token = np.frombuffer(b"".join([known[p] for p in pieces]), np.int32)
            out.append((self.ids[token], " ".join([names[t] for t in token.tolist()])))
        return out


@lru_cache(maxsize=2)
def load(definition: str) -> WordBpe:
    """One vocabulary per worker process."""
    return WordBpe(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default ``word_bpe_49k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``, one row per row of
    ``docs``. Null and empty texts have no tokens and decode to empty text. Other
    columns of ``docs`` are ignored; repeated rows give repeated results. The
    vocabulary (a few megabytes) is read once by the driver program and broadcast.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def make():
        bpe = load(definition.value)

        def work(doc_ids, texts):
            found = [x for part in chunks(map(len, texts)) for x in bpe.encode(texts[part])]
            borders = np.cumsum([0, *(len(ids) for ids, _ in found)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in found)])
            return doc_ids, pa.ListArray.from_arrays(borders, flat), [text for _, text in found]
        return work

    return map_texts(keyed_texts(docs), "doc_id long, ids array<int>, decoded string", make)
