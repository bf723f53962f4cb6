"""Pack tokenised documents into training sequences of a fixed length.

How well pieces fill sequences depends on their lengths alone, and there are
only as many lengths as a sequence has places.  So the packing is planned on
the count of pieces by length: patterns (which lengths share a sequence), each
with the number of sequences that follow it.  The plan starts with every piece
in the fullest sequence that it fits, and then a local search exchanges one
piece for one, two for one, or moves pieces between underfull sequences, each
time raising the sum of squared fills, until sequences run empty.  Spark
numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.byte_bpe import loaded, read_tokenizer
from vintagelake.llm.tables import map_batches, stored

NUMBERING_BUCKETS = 64
Pattern = tuple[int, ...]


class Patterns:
    """Patterns of lengths, each with its number of sequences, found by fill."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts: dict[Pattern, int] = {}
        self.by_fill: dict[int, set[Pattern]] = {}
        self.fills: list[int] = []

    def add(self, pattern: Pattern, count: int) -> None:
        fill = sum(pattern)
        if not pattern or not count:
            return
        self.counts[pattern] = self.counts.get(pattern, 0) + count
        if fill not in self.by_fill:
            self.by_fill[fill] = set()
            insort(self.fills, fill)
        self.by_fill[fill].add(pattern)
        if not self.counts[pattern]:
            del self.counts[pattern]
            self.by_fill[fill].remove(pattern)
            if not self.by_fill[fill]:
                del self.by_fill[fill]
                self.fills.remove(fill)

    def fullest_below(self, fill: int) -> Pattern | None:
        """A pattern of the largest fill up to ``fill``."""
        k = bisect_left(self.fills, fill + 1)
        return min(self.by_fill[self.fills[k - 1]]) if k else None


def best_fit(lengths: dict[int, int], capacity: int) -> Patterns:
    """Place pieces, longest first, each into the fullest sequence with room."""
    found = Patterns(capacity)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            onto = found.fullest_below(capacity - length)
            if onto is None:
                each = min(capacity // length, left)
                found.add((length,) * each, left // each)
                left %= each
            else:  # as many pieces as fit into each of these sequences
                each = min((capacity - sum(onto)) // length, left)
                count = min(found.counts[onto], left // each)
                found.add(onto, -count)
                found.add(onto + (length,) * each, count)
                left -= count * each
    return found


def _parts(pattern: Pattern) -> dict[int, Pattern]:
    """One or two pieces of a pattern for each length that they add up to."""
    own = Counter(pattern)
    lengths = sorted(own)
    pairs = {a + b: (a, b) for i, a in enumerate(lengths) for b in lengths[i:] if a != b or own[a] > 1}
    return pairs | {a: (a,) for a in lengths}


class Offers:
    """For one or two pieces of each total length, the two emptiest patterns
    that could give them away."""

    def __init__(self, patterns: list[Pattern], capacity: int):
        self.fill = np.full((3, 2, capacity + 1), capacity + 1)  # by number of pieces
        self.of = {}
        for pattern in patterns:  # from the emptiest
            fill = sum(pattern)
            for total, pieces in _parts(pattern).items():
                place = (self.fill[len(pieces), :, total] <= capacity).sum()
                if place < 2:
                    self.fill[len(pieces), place, total] = fill
                    self.of[len(pieces), int(place), total] = pattern, pieces

    def best(self, fuller: Pattern, gap: int, alone: bool) -> tuple[Pattern, Pattern, Pattern] | None:
        """The pattern and its pieces that fill ``fuller`` most without passing
        ``gap``, and the pieces given for them: three pieces at most in all.
        A pattern of one sequence (``alone``) does not trade with itself."""
        fill, most, chosen = sum(fuller), 0, None
        going = {0: ()} | _parts(fuller)
        for size in (1, 2):
            totals = np.array([t for t, pieces in going.items() if len(pieces) + size <= 3])
            for place in (0, 1):
                able = np.flatnonzero(self.fill[size, place] <= fill)
                if alone:
                    able = np.array([t for t in able.tolist() if self.of[size, place, t][0] != fuller], np.int64)
                if len(able):
                    k = np.searchsorted(able, totals + gap, "right") - 1
                    gain = np.where(k >= 0, able[k] - totals, 0)
                    if gain.max() > most:
                        at = int(gain.argmax())
                        most, chosen = gain[at], (*self.of[size, place, int(able[k[at]])], going[int(totals[at])])
        return chosen


def improve(found: Patterns, least: int) -> Patterns:
    """Exchange pieces between underfull sequences until no exchange helps, or
    there are only ``least`` sequences.

    An exchange moves length from an emptier sequence to a fuller one, or one
    as full, so the sum of squared fills grows each time and the search ends."""
    helps = True
    while helps and sum(found.counts.values()) > least:
        helps = False
        underfull = [p for fill in found.fills[:bisect_left(found.fills, found.capacity)] for p in sorted(found.by_fill[fill])]
        offers = Offers(underfull, found.capacity)
        for fuller in reversed(underfull):
            if fuller not in found.counts:
                continue
            trade = offers.best(fuller, found.capacity - sum(fuller), found.counts[fuller] < 2)
            if not trade or trade[0] not in found.counts or trade[0] == fuller and found.counts[fuller] < 2:
                continue  # nothing, or an earlier exchange of this sweep was quicker
            emptier, coming, going = trade
            count = min(found.counts[fuller], found.counts[emptier]) if fuller != emptier else found.counts[fuller] // 2
            found.add(fuller, -count)
            found.add(emptier, -count)
            for old, less, more in ((fuller, going, coming), (emptier, coming, going)):
                found.add(tuple(sorted((Counter(old) - Counter(less) + Counter(more)).elements(), reverse=True)), count)
            helps = True
    return found


def plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, as rows (length, first rank, first sequence,
    offset, pieces per sequence), ordered by length and rank.

    The pieces of a length are ranked from 0.  From its first rank on, a row
    holds that many pieces in each of the sequences from its first one on."""
    total = sum(length * count for length, count in lengths.items())
    found = improve(best_fit(lengths, capacity), -(-total // capacity))
    ranks, sequence, rows = Counter(), 0, []
    for pattern, count in sorted(found.counts.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, ranks[length], sequence, offset, each))
            ranks[length] += each * count
            offset += each * length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int) -> DataFrame:
    """The token ids of each document and ``separator``, in pieces: doc_id,
    piece, start (the document's ids before it), length, ids (little-endian
    unsigned 32-bit).

    Only documents longer than ``capacity`` are cut; then the first piece is
    the shorter one.  NULL and empty texts give one piece with the separator.
    ``tokenizer`` is the path of a byte-level BPE file."""
    content = read_tokenizer(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                ids, at = loaded(content).encode_texts(batch.column("text"))
                at = at + np.arange(len(at))
                ids = np.insert(ids, at[1:] - np.arange(1, len(at)), separator).astype("<u4")
                size = np.diff(at)
                parts = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                end = size[row] - (parts[row] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                begin, stop = (at[row] + start) * 4, (at[row] + end) * 4
                binary = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(begin, stop[-1:] if len(stop) else 0)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start),
                     binary.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return map_batches(docs.select("doc_id", "text"), pieces, "doc_id long, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (a table read from files, with a column ``length`` from 1 to
    ``capacity``) with sequence_id and offset: its place in a sequence.

    Fills the fewest sequences that the plan reaches.  Each has its pieces
    without gaps from offset 0.  Rows that are equal in all columns are
    interchangeable."""
    counted = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = plan(counted, capacity)

    # ranks within a length: by hash bucket, so that a length that many pieces share is numbered by many tasks
    columns = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(NUMBERING_BUCKETS * 16)).cast("int"))
    sizes = salted.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*columns)
    ranked = (salted.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_bucket", "_before"))
    names = pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            _, first, sequence, offset, each = places[np.searchsorted(key, length << 48 | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in pieces.schema)
    return map_batches(ranked, placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the rows of :func:`tokenised_pieces` with their places; joined by
    ``offset``, the ids of a sequence_id are one training sequence.  An empty
    table gives no rows; repeated rows are packed as often as they occur."""
    return place_pieces(stored(tokenised_pieces(docs, tokenizer, capacity, separator), "pieces"), capacity)
