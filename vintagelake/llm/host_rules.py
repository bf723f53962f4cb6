"""Quality rules per document, and a verdict per host.

A document that breaks a rule is dropped.  Hosts of which most documents break
rules are dropped whole.  A host's failure rate is shrunk towards the corpus by
a beta prior fitted to all hosts, so that a host is not condemned for one bad
page out of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.tables import map_batches, sized, stored
from vintagelake.llm.text_arrays import WHITE, mix, slices, span_hashes, text_bytes, window_hashes, word_spans

LEAST_WORDS, REPEATED_PERCENT, WINDOW = 50, 50, 3
SYMBOLS_PER_WORD, WORD_CHARS = 0.1, (3, 10)  # most symbols; least and most characters of the average word
MOST_FAILURES = 0.5
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def measure(column: pa.Array) -> np.ndarray:
    """A row of MEASURES for each text."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), len(MEASURES)), np.int64)
    for i, j in slices(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if not len(part):
            continue
        within = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
        starts, ends, bounds = word_spans(part, at)
        out[i:j, 0] = np.diff(bounds)
        out[i:j, 1] = within(~WHITE[part] & ((part & 0xC0) != 0x80))
        out[i:j, 2] = within(_SYMBOL[part])

        line_start, line_end, line_bounds = word_spans(part, at, np.arange(256) != 10)
        text = np.repeat(np.arange(j - i), np.diff(line_bounds))
        wordy = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
        lines = _keyed(span_hashes(part, line_start, line_end), text)[wordy]
        _, first = np.unique(lines, return_index=True)
        out[i:j, 5] = np.bincount(text[wordy], minlength=j - i)
        out[i:j, 3] = out[i:j, 5] - np.bincount(text[wordy][first], minlength=j - i)

        text = np.repeat(np.arange(j - i), np.diff(bounds))
        runs = window_hashes(span_hashes(part, starts, ends), WINDOW)
        inside = text[:len(runs)] == text[WINDOW - 1:]
        _, which, count = np.unique(_keyed(runs, text[:len(runs)]), return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(inside & (count[which] > 1))
        words = np.zeros(len(text), bool)
        for k in range(WINDOW):
            words[repeated + k] = True
        out[i:j, 4] = np.bincount(text[words], minlength=j - i)
    return out


def measure_documents(docs: DataFrame, host: Column) -> DataFrame:
    """doc_id, host, MEASURES, base_failed and rule_failed for each row of
    ``docs``.

    The base rules are too few words, or too many of them in repeated runs.
    The others are too many symbols for the words, more repeated lines than
    others, and an average word that is too short or too long."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *(pa.array(c) for c in found.T)],
                                             names=["doc_id", "host", *MEASURES])

    found = map_batches(docs.select("doc_id", host.cast("string").alias("host"), "text"), measured,
                        f"doc_id long, host string, {', '.join(f'{m} long' for m in MEASURES)}")
    words, least, most = F.col("n_words"), *WORD_CHARS
    others = ((F.col("n_symbols") > words * SYMBOLS_PER_WORD) | (F.col("n_dup_lines") * 2 > F.col("n_lines"))
              | (F.col("word_chars") < words * least) | (F.col("word_chars") > words * most))
    return (found.withColumn("base_failed", (words < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > words * REPEATED_PERCENT))
            .withColumn("rule_failed", F.col("base_failed") | others))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """host, n_documents, n_failed, failure_rate (shrunk) and host_failed.

    The beta prior has the corpus' mean failure rate, and as much weight as
    the spread of the hosts' own rates suggests: little if hosts differ, much
    if they are alike."""
    hosts = stored(measured.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed")), "hosts")
    n, failed, squares, groups = hosts.agg(F.sum("n_documents"), F.sum("n_failed"), F.sum(F.col("n_documents").cast("double") ** 2), F.count("*")).first()
    mean = (failed + 0.5) / (n + 1) if n else 0.5
    spread = hosts.agg(F.sum(F.col("n_documents") * (F.col("n_failed") / F.col("n_documents") - mean) ** 2)).first()[0] or 0.0
    room = n - squares / n - (groups - 1) if n else 0.0
    alike = (spread / (mean * (1 - mean)) - (groups - 1)) / room if room > 0 else 0.5  # correlation within a host
    weight = 1 / min(max(alike, 1e-6), 0.99) - 1
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_documents") + weight)
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", F.col("failure_rate") > MOST_FAILURES)


def apply_host_rules(docs: DataFrame, host: Column) -> DataFrame:
    """Rules and host verdicts for each row of ``docs`` (doc_id, text).

    Returns the columns of :func:`measure_documents`, the host's failure_rate
    and ``kept``: false if the document breaks a rule or its host fails.  NULL and empty
    texts have no words and fail.  Documents without a host are judged alone.
    """
    measured = stored(measure_documents(docs, host), "measured")
    verdicts = sized(stored(host_verdicts(measured).select("host", "failure_rate", "host_failed"), "host-verdicts"))
    return (measured.join(verdicts, "host", "left")
            .withColumn("kept", ~F.col("rule_failed") & ~F.coalesce("host_failed", F.lit(False))).drop("host_failed"))
