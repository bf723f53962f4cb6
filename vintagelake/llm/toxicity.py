"""Toxicity from confirmed toxic examples and unlabelled text.

Labels name some toxic documents, while the rest of the corpus is a mixture of
clean and unreported ones.  The classifier therefore minimises the
non-negative positive-unlabelled risk: the loss of calling unlabelled text
toxic is corrected by the share of it that really is, the class prior, and the
corrected part is kept from falling below zero, where a model would begin to
memorise.  The model is linear in the distinct words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.tables import labelled_sample, map_batches, schema_text, training_fold
from vintagelake.llm.text_arrays import LETTERS, slices, span_hashes, text_bytes, word_spans

MOST_WORDS = 4000  # words that the model weighs, the most telling ones
LEAST_TEXTS = 4  # texts that a weighed word occurs in
STEPS, RATE, DECAY = 400, 0.1, 1e-5


def distinct_words(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word hash) of every distinct word of each text: runs of
    letters, A-Z as lower case.  With ``known`` (sorted hashes), only words
    among them, and their positions there instead of the hashes."""
    data, offsets = text_bytes(column)
    rows, words = [], []
    if known is not None:
        hint = np.zeros(1 << 16, bool)
        hint[known & np.uint64(0xFFFF)] = True
    for i, j in slices(offsets):
        part = data[offsets[i]:offsets[j]]
        starts, ends, bounds = word_spans(part, offsets[i:j + 1] - offsets[i], LETTERS)
        found, row = span_hashes(part, starts, ends, fold_case=True), np.repeat(np.arange(i, j, dtype=np.int32), np.diff(bounds))
        if known is not None:
            near = hint[found & np.uint64(0xFFFF)]
            found, row = found[near], row[near]
            place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            same = known[place] == found if len(known) else np.zeros(0, bool)
            found, row = place[same].astype(np.uint64), row[same]
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        rows.append(row[new])
        words.append(found[new])
    return (np.concatenate(rows), np.concatenate(words)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


@dataclass
class WordModel:
    """Weights of known words (by sorted hash) and the level of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    level: float

    def scores(self, column: pa.Array) -> np.ndarray:
        row, word = distinct_words(column, self.words)
        total = self.level + np.bincount(row, self.weights[word.astype(np.int64)], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float) -> WordModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    ``prior`` is the share of toxic texts among the unlabelled ones.  Without
    examples every score is the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    level = float(np.log(prior / (1 - prior)))
    n, m = len(toxic), len(unlabelled)
    if not n or not m:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), level)
    (row_p, word_p), (row_u, word_u) = distinct_words(toxic), distinct_words(unlabelled)
    # most words are too rare to tell anything; drop them before sorting, by counts of the hashes' last bits
    last = [(w & np.uint64((1 << 22) - 1)).astype(np.int32) for w in (word_p, word_u)]
    often = sum(np.bincount(part, minlength=1 << 22) for part in last) >= LEAST_TEXTS
    (row_p, word_p), (row_u, word_u) = ((row[often[part]], word[often[part]]) for row, word, part in ((row_p, word_p, last[0]), (row_u, word_u, last[1])))
    del last, often
    known_all, place = np.unique(np.concatenate([word_p, word_u]), return_inverse=True)
    in_p, in_u = (np.bincount(place[part], minlength=len(known_all)) for part in (slice(len(word_p)), slice(len(word_p), None)))
    # how unlikely a word's split between the two samples would be by chance (twice the log-likelihood ratio)
    expected = (in_p + in_u) * (n / (n + m))
    telling = 2 * (in_p * np.log(np.maximum(in_p, 1) / expected) + in_u * np.log(np.maximum(in_u, 1) / (in_p + in_u - expected)))
    telling[in_p + in_u < LEAST_TEXTS] = 0
    chosen = np.sort(np.argsort(-telling, kind="stable")[:MOST_WORDS])
    chosen = chosen[telling[chosen] > 16]
    column = np.full(len(known_all), -1, np.int32)
    known = known_all[chosen]
    column[chosen] = np.arange(len(chosen))
    row, at = np.concatenate([row_p, row_u + np.int32(n)]), column[place]
    row, at = row[at >= 0], at[at >= 0]
    del row_p, row_u, word_p, word_u, known_all, place

    weights, first, second = np.zeros(len(chosen) + 1), 0.0, 0.0
    weights[-1] = level
    for step in range(1, STEPS + 1):
        z = weights[-1] + np.bincount(row, weights[at], n + m)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        negative = np.logaddexp(0, z)  # loss of each text if it is clean
        corrected = negative[n:].mean() - prior * negative[:n].mean()
        pull = np.concatenate([np.full(n, -prior / n) * p[:n], np.full(m, 1 / m) * p[n:]])
        if corrected >= 0:
            pull[:n] += prior / n * (p[:n] - 1)
        else:  # step back from the negative part only
            pull = -pull
        slope = np.append(np.bincount(at, pull[row], len(chosen)), pull.sum())
        slope[:-1] += DECAY * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return WordModel(known, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3000, unlabelled_rows: int = 9000) -> WordModel:
    """Fit on at most ``toxic_rows`` confirmed toxic documents of the training
    fold and ``unlabelled_rows`` documents of any kind from the same fold,
    both chosen by a hash of the id.  The class prior is the toxic share of
    the fold's labels."""
    toxic = labelled_sample(docs, labels, "toxic", 1, toxic_rows).select("text", F.lit(True).alias("toxic"))
    ids = (docs.where(training_fold("doc_id")).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(unlabelled_rows))
    mixed = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text", F.lit(False).alias("toxic"))
    prior = labels.where(training_fold("doc_id")).agg(F.avg("toxic")).first()[0] or 0.0

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        texts = [table.filter(m).column("text").combine_chunks() for m in (table.column("toxic"), pc.invert(table.column("toxic")))]
        model = fit(*(t.chunk(0) if isinstance(t, pa.ChunkedArray) else t for t in texts), prior)
        yield pa.RecordBatch.from_pylist([{"words": model.words.tobytes(), "weights": model.weights.tobytes(), "level": model.level}])

    # the sample is bounded, so one task holds it; the driver receives the model alone
    found = map_batches(toxic.unionByName(mixed).repartition(1), fitted, "words binary, weights binary, level double").first()
    if found is None:
        return fit(pa.array([], pa.string()), pa.array([], pa.string()), prior)
    return WordModel(np.frombuffer(found["words"], np.uint64), np.frombuffer(found["weights"]), found["level"])


def score_toxicity(docs: DataFrame, model: WordModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the probability that the whole text is toxic.
    NULL and empty texts get the score of a text without telling words; an
    existing column of that name is replaced."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text")))], names=[*batch.schema.names, column])

    rest = docs.drop(column)
    return map_batches(rest, scored, f"{schema_text(rest)}, `{column}` double")
