"""Document quality by plain counts and by likeness to trusted text.

Words and word pairs of a document are hashed into a fixed number of bins. One
multinomial over the bins is estimated from trusted documents, another from the
whole corpus. The mean log-likelihood ratio per n-gram says how much more a
document looks like the trusted text than like the corpus at large. A fixed
threshold turns it into a verdict, so the same text always fares the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.batches import map_texts, text_function
from paxflow.llm.text_arrays import BLANKS, Words, chunks

BINS = 1 << 16
THRESHOLD = -0.12
TRUSTED = 50_000         # documents that stand for trusted text, at most
CHUNK_BYTES = 1 << 18    # texts handled at a time; temporary arrays take some hundred bytes for each
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def ngram_bins(words: Words, i: int) -> np.ndarray:
    """The bins of the words and word pairs of text ``i``, words first."""
    own = words.value[words.first[i]:words.first[i + 1]]
    pairs = own[1:] * np.uint64(0xA0761D6478BD642F) + own[:-1]
    return np.concatenate((own >> np.uint64(48), (pairs ^ (pairs >> np.uint64(29))) >> np.uint64(48))).astype(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(bin, n)``: n-gram counts of all texts, added up in each task first."""
    def make():
        total = np.zeros(BINS, np.int64)

        def work(texts):
            for part in chunks(map(len, texts), CHUNK_BYTES):
                words = Words(texts[part])
                for i in range(len(words.first) - 1):
                    np.add.at(total, ngram_bins(words, i), 1)

        def finish():
            bins = np.flatnonzero(total)
            return bins, total[bins]
        work.finish = finish
        return work
    parts = map_texts(docs.select(F.col("text").cast("string").alias("text")), "bin int, n long", make)
    return parts.groupBy("bin").agg(F.sum("n").alias("n"))


def log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bin, trusted against corpus, each smoothed by one.

    At most ``BINS`` counts per side come to the driver program, at any input size.
    """
    sides = []
    for docs in (trusted, corpus):
        count = np.ones(BINS)
        for row in count_ngrams(docs).collect():
            count[row["bin"]] += row["n"]
        sides.append(np.log(count / count.sum()))
    return sides[0] - sides[1]


def repeat_marks(values: np.ndarray, n: int = 8) -> int:
    """How many words lie in windows of ``n`` words found twice or more."""
    _, back, count = np.unique(values, return_inverse=True, return_counts=True)
    twice = count[back] > 1
    edge = np.zeros(len(values) + n, np.int64)
    edge[:len(values)] += twice
    edge[n:] -= twice
    return int((np.cumsum(edge)[:-1] > 0).sum())


def measure_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts and a verdict.

    ``trusted`` holds texts of known good quality. The fields are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in eight-word windows that recur),
    ``likeness`` (mean log-likelihood ratio), ``base_failed`` (under 20 words, or
    over 30% repeated words) and ``kept`` (not failed, and a likeness of at least
    ``threshold``). Null, empty and blank texts have no words and fail. Without
    trusted words the ratio only favours words that are rare in the corpus.
    An existing column ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(trusted, docs))

    def measure(words: Words, runs: np.ndarray, letters: np.ndarray, symbols: np.ndarray, i: int, text: bytes):
        a, b = words.first[i], words.first[i + 1]
        start, end = words.offsets[i], words.offsets[i + 1]
        lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
        bins = ngram_bins(words, i)
        n_words, repeated = int(b - a), repeat_marks(runs[a:b - 7]) if b - a > 7 else 0
        likeness = float(shared.value[bins].mean()) if len(bins) else 0.0
        failed = n_words < 20 or 100 * repeated > 30 * n_words
        return (n_words, int(letters[end] - letters[start]), int(symbols[end] - symbols[start]),
                len(lines) - len(set(lines)), repeated, likeness, failed, not failed and likeness >= threshold)

    def work(texts):
        out = []
        for part in chunks(map(len, texts), CHUNK_BYTES):
            words = Words(texts[part])
            runs = words.windows(8)
            lead = (words.data & 0xC0) != 0x80
            letters = np.concatenate(([0], np.cumsum(lead & ~words.blank)))
            symbols = np.concatenate(([0], np.cumsum(_SYMBOL[words.data])))
            out += [measure(words, runs, letters, symbols, i, t) for i, t in enumerate(texts[part])]
        return out

    quality = text_function(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "likeness double, base_failed boolean, kept boolean", lambda: work)
    return docs.withColumn("quality", quality(F.col("text")))


def trusted_documents(docs: DataFrame, labels: DataFrame, n_trusted: int = TRUSTED) -> DataFrame:
    """Up to ``n_trusted`` documents that are labelled good and nowhere labelled bad.

    They are chosen by the hash of their id from ``labels`` alone, so the join broadcasts that many
    ids at most and moves no texts.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("least")).where("least = 1 and doc_id is not null")
    chosen = good.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_trusted)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def keep_good(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``."""
    judged = measure_quality(docs.withColumn("whole_row", F.struct("*")), trusted, threshold)
    return judged.where("quality.kept").select("whole_row.*")
