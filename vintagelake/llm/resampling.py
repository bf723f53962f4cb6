"""Draw the documents that resemble a target most, by the importance of their
word n-grams.

Words and runs of two and three words are hashed into buckets.  A bucket gains
by how much more frequent it is in the target than in the documents, and a
document weighs the sum over its features.  Seeded noise turns the highest
scores into a sample without replacement, in proportion to the weights.

Arrow kernels split the texts and give each distinct word a number; numbers of
neighbours form pairs, and each distinct pair is hashed once, from the
checksums of its two parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.rows import global_positions
from vintagelake.llm.tables import map_batches, schema_text, stored
from vintagelake.llm.text_arrays import slices, text_bytes

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # words are digits, small letters and all that is not ASCII
POLYNOMIAL = 0xEDB88320  # of the CRC-32 checksum, bits reversed


def _zero_tables(steps: int = 32) -> list[np.ndarray]:
    """For each k, what 2^k zero bytes make of a checksum, as four tables by
    byte of the checksum."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(POLYNOMIAL), value >> 1).astype(np.uint32)
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([value, byte, byte << 8, byte << 16])]
    while len(tables) < steps:
        tables.append(np.stack([_through(tables[-1], t) for t in tables[-1]]))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from the checksums of both parts and the
    ``length`` in bytes of the second."""
    moved, k = first.copy(), 0
    while (length >> k).any():
        odd = np.flatnonzero(length >> k & 1)
        moved[odd] = _through(_ZEROS[k], moved[odd])
        k += 1
    return moved ^ second


def _distinct(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and the bucket of each run of one to three words of ``texts``,
    repeats included, and the number of words in each row."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    words, row = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    word, dictionary = _distinct(words.filter(filled))
    row = row.filter(filled).to_numpy()
    spelled = [w.encode() for w in dictionary.to_pylist()]
    after = np.array([zlib.crc32(w, zlib.crc32(b" ")) for w in spelled], np.uint32)  # the word behind a space
    length = np.array([len(w) + 1 for w in spelled], np.int64)
    crc, run = np.array([zlib.crc32(w) for w in spelled], np.uint32), word
    rows, buckets = [row], [crc[run] % BUCKETS]
    for size in (2, 3):
        # a run of words and the word behind it are a pair of numbers again
        within = row[size - 1:] == row[:len(row) - size + 1] if len(row) >= size else np.zeros(0, bool)
        pair = run[:len(within)].astype(np.int64) << 32 | word[size - 1:]
        run, pairs = _distinct(pa.array(pair))
        first, second = pairs.to_numpy() >> 32, pairs.to_numpy() & 0xFFFFFFFF
        crc = joined_crc(crc[first], after[second], length[second])
        rows.append(row[:len(within)][within])
        buckets.append(crc[run][within] % BUCKETS)
    return np.concatenate(rows), np.concatenate(buckets), np.bincount(row, minlength=len(texts))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for i, j in slices(text_bytes(batch.column("text"))[1]):
        yield batch.slice(i, j - i)


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket.
    Each task counts on its own; one row per bucket comes to the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _parts(batch):
                total += np.bincount(ngram_buckets(part.column("text"))[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in map_batches(texts.select("text"), counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the logarithm
    of how much more frequent it is in the target, each bucket counting one
    more than found."""
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """The columns of ``docs`` but for the text, with n_words, n_features and
    weight (columns of these names are replaced)."""
    measured = ["n_words", "n_features", "weight"]
    others = [c for c in docs.columns if c != "text" and c not in measured]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                row, bucket, words = ngram_buckets(part.column("text"))
                weight = np.bincount(row, gains[bucket], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(words), pa.array(np.bincount(row, minlength=part.num_rows)), pa.array(weight)],
                                                 names=[*others, *measured])

    rest = docs.select(*[F.col(f"`{c}`") for c in others])
    return map_batches(docs.select(*rest.columns, "text"), weighed, ", ".join(filter(None, [schema_text(rest), "n_words long, n_features long, weight long"])))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the documents drawn to match the texts of ``target``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn (rounded down): those with the highest score, ties to
    the smaller doc_id.  The score adds noise of the seed and the doc_id to the
    weight, so a draw can be repeated, and is one without replacement.

    Returns every row of ``docs`` without its text, with n_words, n_features,
    weight, score and rank (1 for the highest score, NULL if not drawn).  NULL
    and wordless texts weigh 0.  Rows without doc_id have no score and are not
    drawn.  Repeated rows score the same and are drawn one by one.  An empty
    target weighs all by rarity; an empty table gives no rows.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / 4294967296)))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "scores")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    ranked = global_positions(scored.where(eligible).drop("rank"), [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))))
