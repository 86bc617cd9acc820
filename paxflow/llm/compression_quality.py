"""A quality score from compression.

Two compression dictionaries are built, one from good and one from bad example
texts. Text that resembles the good examples becomes smaller with the first.
The difference of the two compressed sizes, divided by their sum, and the
compressed share of the text are calibrated to a probability on examples that
the dictionaries have not seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.batches import text_function
from paxflow.llm.text_arrays import encode

WINDOW = 300              # bytes compressed at a time; the whole text is covered
DICTIONARY_BYTES = 1 << 16
EXAMPLES = 1500           # labelled texts of each kind to learn from, at most
EXAMPLE_BYTES = 1 << 15   # longer texts are no examples


class Sizes:
    """Compressed sizes of texts under a good and a bad dictionary."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compress = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
            write_checksum=False, write_dict_id=False).compress for d in dictionaries]

    def features(self, text: bytes) -> tuple[float, float, float]:
        good = bad = 0
        for at in range(0, len(text), WINDOW):
            part = text[at:at + WINDOW]
            good += len(self.compress[0](part))
            bad += len(self.compress[1](part))
        return (1.0, 10 * (bad - good) / max(1, good + bad), 5 * (good + bad) / max(1, 2 * len(text)))


@dataclass
class CompressionModel:
    """Two dictionaries and the weights that turn sizes into a probability."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float]


def calibrate(features: np.ndarray, good: np.ndarray) -> list[float]:
    """Logistic regression with a slight pull towards zero, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (good - p) - 0.1 * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights.tolist()


def choose_examples(docs: DataFrame, labels: DataFrame, n_examples: int = EXAMPLES) -> DataFrame:
    """``text`` and ``quality`` of up to ``n_examples`` labelled documents of each kind.

    They are chosen by the hash of their id from ``labels`` alone, so the join broadcasts
    twice that many ids at most and moves no other texts.
    """
    kinds = [labels.where(F.col("quality") == quality).select("doc_id", "quality").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_examples) for quality in (1, 0)]
    return docs.select("doc_id", "text").join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id").drop("doc_id")


def fit_model(examples: DataFrame, n_examples: int = EXAMPLES) -> CompressionModel:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad).

    Takes up to ``n_examples`` texts of each kind, chosen by the hash of their text
    and none above ``EXAMPLE_BYTES``, so the driver program holds a bounded sample.
    Every second one serves for calibration. With fewer than two examples of a kind,
    nothing can be learned, and the model gives every text the even score 0.5.
    """
    kinds = []
    for quality in (1, 0):
        rows = (examples.where((F.col("quality") == quality) & (F.octet_length("text") <= EXAMPLE_BYTES))
                .orderBy(F.xxhash64("text"), "text").select("text").limit(n_examples).collect())
        kinds.append([encode(r["text"]) for r in rows])
    if min(map(len, kinds)) < 2:
        return CompressionModel((b"", b""), [0.0, 0.0, 0.0])
    dictionaries = []
    for texts in kinds:
        parts = [t[at:at + WINDOW] for t in texts[::2] for at in range(0, len(t), WINDOW)]
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, parts)) // 4))
        try:
            dictionaries.append(zstandard.train_dictionary(size, parts).as_bytes())
        except zstandard.ZstdError:  # too few examples to train on: use them as they are
            dictionaries.append(b"".join(parts)[-DICTIONARY_BYTES:])
    sizes = Sizes((dictionaries[0], dictionaries[1]))
    rest = [t for texts in kinds for t in texts[1::2]]
    good = np.repeat([1.0, 0.0], [len(texts[1::2]) for texts in kinds])
    return CompressionModel((dictionaries[0], dictionaries[1]),
                            calibrate(np.array([sizes.features(t) for t in rest]), good))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is a good one, 0 to 1.

    Only the text counts. Null and empty texts get the score of no evidence.
    Repeated rows score alike. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        sizes = Sizes(shared.value.dictionaries)

        def score(text: bytes) -> float:
            total = sum(w * x for w, x in zip(shared.value.weights, sizes.features(text), strict=True))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))
        return lambda texts: [(score(t),) for t in texts]

    return docs.withColumn("score", text_function("score double", make)(F.col("text"))["score"])
