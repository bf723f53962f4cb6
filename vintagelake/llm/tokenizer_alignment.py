"""Which tokens of one tokenizer stand where those of another do.

Both tokenizers cut the same bytes.  Wherever a token of A and one of B share a
byte they are linked, and the links of the whole corpus tell which token of A
matches a token of B best.

1. Tasks tokenise chunks of documents.  A chunk lists its distinct pairs of
   ids with their number of links, and for its documents one compressed run of
   pair numbers.
2. Spark deals the pairs by id, sorts and merges them: this counts each pair.
   Ordered by the side of B, the counts of one id of B lie together, and the
   highest is known at their end.
3. The counts stream back to the chunks that hold the pair, where they are
   summed by document.

A pair is sent once per chunk, however many documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.byte_bpe import ByteBPE, read_tokenizer
from vintagelake.llm.tables import map_batches, stored
from vintagelake.llm.text_arrays import slices, text_bytes

CHUNK_BYTES = 8 << 20
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_CHUNK = ("chunk long, doc_ids array<long>, " + ", ".join(f"{m} array<long>" for m in _MEASURES)
          + ", hashes array<string>, links binary, b array<int>, a array<int>, n array<long>")


class Vocabulary:
    """The bytes of each token, and its id as text for digests."""

    def __init__(self, tokens: list[bytes], last: str):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.written = np.array([f"{k}{end}".encode() for k in range(len(tokens)) for end in ("," + last)], object)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids`` one after another."""
        size = self.length[ids]
        return self.pool[np.arange(size.sum()) + np.repeat(self.start[ids] - (np.cumsum(size) - size), size)]


class Tokenizers:
    """A byte-level BPE tokenizer (A) beside a SentencePiece one (B)."""

    def __init__(self, bytes_file: str, pieces_file: bytes):
        self.a, self.b = ByteBPE(bytes_file), sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
        self.a.library.encode_special_tokens = True  # their strings in a text are text
        known = {k: token for token, k in self.a.ids.items()}
        self.of_a = Vocabulary([known.get(k, b"") for k in range(self.a.library.get_vocab_size())], "|")
        self.of_b = Vocabulary([self._piece(k) for k in range(self.b.get_piece_size())], ";")

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and offsets of all texts by A, with a space put before each, and
        by B, which puts one there itself.  A text without content, or one that
        the tokens of A or B do not spell, has none."""
        spaced = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise(" ", texts, ""), "")
        data, at = text_bytes(spaced)
        found = [self.a.encode_texts(spaced)]
        pieces = self.b.encode(pc.fill_null(texts, "").to_pylist(), num_threads=1)
        sizes = np.array([len(p) for p in pieces], np.int64)
        found.append((np.fromiter(chain.from_iterable(pieces), np.int64, sizes.sum()), np.concatenate([[0], np.cumsum(sizes)])))
        right = np.diff(at) > 0
        for (ids, bounds), vocabulary in zip(found, (self.of_a, self.of_b)):
            ends = np.concatenate([[0], np.cumsum(vocabulary.length[ids])])[bounds]
            right &= np.diff(ends) == np.diff(at)
            spelled = vocabulary.joined(ids)
            for k in np.flatnonzero(right).tolist() if len(spelled) != len(data) or (spelled != data).any() else []:
                right[k] = np.array_equal(spelled[ends[k]:ends[k + 1]], data[at[k]:at[k + 1]])
        return [(ids[np.repeat(right, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds) * right)])) for ids, bounds in found]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[str]]:
        """The pairs of ids (B in the upper half) of all links in order, the
        measures of each text and the digest of its groups."""
        (a, at_a), (b, at_b) = self.encode(texts)
        end_a, end_b = np.cumsum(self.of_a.length[a]) - 1, np.cumsum(self.of_b.length[b]) - 1
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 0), bool)
        ends[0, end_a] = ends[1, end_b] = True
        cuts = np.flatnonzero(ends[0] | ends[1])  # one link ends at each place where a token does
        of_a, of_b = ends[:, cuts]
        both = of_a & of_b
        pairs = b[np.cumsum(of_b) - of_b].astype(np.int64) << 32 | a[np.cumsum(of_a) - of_a]
        text_ends = np.concatenate([[0], end_a + 1])[at_a]
        at_links = np.searchsorted(cuts, text_ends)
        groups = np.concatenate([[0], np.cumsum(both)])
        measures = [np.diff(at_a), np.diff(at_b), np.diff(groups[at_links]), np.diff(at_links)]

        # tokens in the order of their groups, those of A before those of B
        group_a, group_b = groups[:-1][of_a], groups[:-1][of_b]
        many_a, many_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups[-1]))]) for g in (group_a, group_b))
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + many_b[group_a]] = self.of_a.written[2 * a.astype(np.int64) + both[of_a]]
        written[np.arange(len(b)) + many_a[group_b + 1]] = self.of_b.written[2 * b + both[of_b]]
        bounds = (at_a + at_b).tolist()
        digests = [hashlib.sha256(b"".join(written[i:j].tolist())[:-1]).hexdigest() if i < j else "" for i, j in zip(bounds, bounds[1:])]
        return pairs, measures, digests


@lru_cache(maxsize=1)
def _loaded(bytes_file: str, pieces_file: bytes) -> Tokenizers:
    return Tokenizers(bytes_file, pieces_file)


def _one_row(values) -> pa.Array:
    values = pa.array(values) if not isinstance(values, pa.Array) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def aligned_chunks(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """One row per chunk of documents: what each holds, its compressed run of
    links as numbers of pairs, and the chunk's distinct pairs (b, a) in order
    with their number of links n."""
    bytes_file = read_tokenizer(bytes_path)
    with open(pieces_path, "rb") as file:
        pieces_file = file.read()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tools = TaskContext.get().partitionId() << 32, _loaded(bytes_file, pieces_file)
        for batch in batches:
            offsets = text_bytes(batch.column("text"))[1]
            for i, j in slices(offsets, CHUNK_BYTES):
                part = batch.slice(i, j - i)
                found = [tools.align(part.column("text").slice(k, m - k)) for k, m in slices(offsets[i:j + 1])]
                distinct, link, n = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True, return_counts=True)
                run = zstandard.ZstdCompressor(level=3).compress(link.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), _one_row(part.column("doc_id")), *(_one_row(np.concatenate([f[1][k] for f in found])) for k in range(len(_MEASURES))),
                     _one_row(pa.array(chain.from_iterable(f[2] for f in found), pa.string())), pa.array([run], pa.binary()),
                     _one_row((distinct >> 32).astype(np.int32)), _one_row((distinct & 0xFFFFFFFF).astype(np.int32)), _one_row(n.astype(np.int64))],
                    names=[c.split(" ")[0] for c in _CHUNK.split(", ")])
                number += 1

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), chunks, _CHUNK)


def _pairs(chunks: DataFrame) -> DataFrame:
    return chunks.select("chunk", F.inline(F.arrays_zip("b", "a", "n")))


def pair_counts(chunks: DataFrame) -> DataFrame:
    """Each pair of ids (b, a) with its number of links in all chunks, and
    whether no other id of A has more with that id of B.  The pairs of one id
    of B are at most the vocabulary of A."""
    counted = _pairs(chunks).groupBy("b", "a").agg(F.sum("n").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def document_links(chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document the measures of its alignment, with n_best (its links
    whose pair is the best of their id of B) and count_sum (the counts of all
    its links added up)."""

    def summed(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
        row = {c: chunk.column(c).combine_chunks() for c in chunk.column_names}
        measured = {c: row[c].flatten() for c in ("doc_ids", *_MEASURES, "hashes")}
        order = np.lexsort([pairs.column("a").to_numpy(), pairs.column("b").to_numpy()])
        link = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["links"][0].as_py()), "<u4")
        bounds = np.concatenate([[0], np.cumsum(measured["n_links"].to_numpy())])
        best, count = (np.concatenate([[0], np.cumsum(pairs.column(c).to_numpy()[order].astype(np.int64)[link])])[bounds] for c in ("best", "count"))
        return pa.table([measured["doc_ids"], *(measured[m] for m in _MEASURES), pa.array(np.diff(best)), pa.array(np.diff(count)), measured["hashes"]],
                        names=["doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256"])

    told = _pairs(chunks).withColumnRenamed("chunk", "asked_by").drop("n").join(counts, ["b", "a"])
    documents = chunks.select("chunk", "doc_ids", *_MEASURES, "hashes", "links")
    return documents.groupBy("chunk").cogroup(told.groupBy("asked_by")).applyInArrow(
        summed, "doc_id long, " + ", ".join(f"{m} long" for m in _MEASURES) + ", n_best long, count_sum long, groups_sha256 string")


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE tokenizer (A) with a SentencePiece one (B) over
    all documents.

    Returns the measures of each document (see :func:`document_links`) and the
    counts of all pairs (see :func:`pair_counts`).  Groups lie between the
    places where tokens of both end; groups_sha256 is a digest of their ids.
    NULL and empty texts, and texts that the tokens do not spell exactly, have
    no tokens: zeros and an empty digest.  Repeated rows count as often as they
    occur, rows without doc_id too; other columns are not read.  An empty table
    gives no rows.
    """
    chunks = stored(aligned_chunks(docs, bytes_path, pieces_path), "aligned-chunks")
    counts = stored(pair_counts(chunks), "pair-counts")
    return document_links(chunks, counts), counts
