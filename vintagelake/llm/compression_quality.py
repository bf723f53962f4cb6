"""Text quality from compression: does a text resemble good or bad examples?

Two zstandard dictionaries are built from labelled texts, one from good and
one from bad ones.  A text that compresses better with the good dictionary
resembles the good examples.  The difference of the two compressed sizes is
normalised twice: by their sum, and, since text that repeats itself shrinks to
little with either dictionary, by the length of the text.  A logistic curve
fitted on labelled texts that the dictionaries have not seen turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.tables import labelled_sample, map_batches, schema_text, training_fold

BLOCK = 512  # bytes compressed at a time, so that the dictionary matters throughout a long text
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass
class CompressionModel:
    """Dictionary contents and the curve from compressed sizes to probability."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def sizes(self, texts: Iterable[bytes]) -> np.ndarray:
        """Columns of the logistic curve for each text: how much smaller it gets
        with the good dictionary than with the bad one (from -1 to 1), the
        logarithm of what the good dictionary leaves of its length, that
        squared, and 1.  An empty text has 0, 0, 0, 1."""
        packers = [zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                   for d in (self.good, self.bad)]
        rows = []
        for text in texts:
            good, bad = (sum(len(p.compress(text[k:k + BLOCK])) for k in range(0, len(text), BLOCK)) for p in packers)
            left = np.log(good / len(text)) if text else 0.0
            rows.append(((bad - good) / max(1, good + bad), left, left * left, 1.0))
        return np.array(rows, float).reshape(-1, 4)

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.sizes(texts) @ self.curve, -500, 500)))


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[k:k + BLOCK] for t in texts for k in range(0, len(t), BLOCK)]
    if len(pieces) >= 100:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def fit(good: list[bytes], bad: list[bytes], good_share: float) -> CompressionModel:
    """Dictionaries from the first half of each list, the curve from the other
    half, weighted as if ``good_share`` of all texts were good.

    Without texts of one class every score is ``good_share``."""
    half = lambda texts, k: texts[:(len(texts) + 1) // 2] if k == 0 else texts[len(texts) // 2:]
    if not any(good) or not any(bad):
        share = min(max(good_share, 1e-9), 1 - 1e-9)
        return CompressionModel(b" " * 8, b" " * 8, np.array([0, 0, 0, np.log(share / (1 - share))]))
    model = CompressionModel(_dictionary(half(good, 0)), _dictionary(half(bad, 0)), np.zeros(4))
    x = [model.sizes(half(t, 1)) for t in (good, bad)]
    weight = np.repeat([good_share / len(x[0]), (1 - good_share) / len(x[1])], [len(x[0]), len(x[1])])
    model.curve = _logistic_curve(np.concatenate(x), np.repeat([1.0, 0.0], [len(x[0]), len(x[1])]), weight)
    return model


def _logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of the weighted logistic regression of ``y`` on the columns
    of ``x``, by Newton's method with a little shrinkage."""
    spread = np.maximum(np.abs(x).max(axis=0), 1e-6)
    rows, at, shrink = x / spread, np.zeros(x.shape[1]), 1e-5
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        curvature = (rows * (weight * p * (1 - p))[:, None]).T @ rows + shrink * np.eye(len(at))
        step = np.linalg.solve(curvature, rows.T @ (weight * (p - y)) + shrink * at)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return at / spread


def train(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> CompressionModel:
    """Fit on at most ``rows`` good and ``rows`` bad documents of the training
    fold of ``labels.quality``; ``docs`` holds their texts."""
    texts = {}
    for value in (1, 0):
        found = labelled_sample(docs, labels, "quality", value, rows).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts[value] = [(t or "").encode() for t in found.column("text").to_pylist()]
    share = labels.where(training_fold("doc_id")).agg(F.avg("quality")).first()[0]
    return fit(texts[1], texts[0], 0.5 if share is None else share)


def score_quality(docs: DataFrame, model: CompressionModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the probability that the whole text is good.
    NULL and empty texts get the score of a text that neither dictionary
    helps; an existing column of that name is replaced."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts), pa.float64())], names=[*batch.schema.names, column])

    rest = docs.drop(column)
    return map_batches(rest, scored, f"{schema_text(rest)}, `{column}` double")
