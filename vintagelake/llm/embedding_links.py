"""Near-duplicate vectors by comparing tiles of them two by two.

Equal vectors are joined as one.  The distinct ones are dealt into tiles of a
few megabytes, each vector into one tile, and every pair of tiles meets in a
task of its own, which reads both where they lie.  So the space on disk grows
with the number of vectors, and only the arithmetic with its square: no index
leaves out much of it where vectors spread evenly over many dimensions.

A task multiplies its tiles in single precision and confirms what comes near
the cosine in double precision.  It gives back one row per linked vector, with
its number of links and its group within the tiles, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.components import connected_components
from vintagelake.llm.tables import map_batches, stored

TILE_BYTES = 4 << 20
STRIPE = 256  # vectors compared with a whole tile at a time


def near_pairs(own: np.ndarray, other: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors of at least that cosine, a stripe at a time."""
    size = own.shape[1]
    # A single-precision product of unit vectors is off by less than this.
    least = cosine - 2e-7 * (size + 8)
    short, turned = own.astype(np.float32), other.astype(np.float32).T
    for k in range(0, len(own), STRIPE):
        i, j = np.nonzero(short[k:k + STRIPE] @ turned >= least)
        i += k
        step = max(1, (1 << 22) // size)
        linked = [np.einsum("ij,ij->i", own[i[s:s + step]], other[j[s:s + step]]) >= cosine for s in range(0, len(i), step)]
        if linked:
            keep = np.concatenate(linked)
            yield i[keep], j[keep]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches by the pairs (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _classes(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: node, first_id, size (rows that have it) and
    the unit vector."""
    usable = vectors.where("size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) "
                           "and exists(embedding, x -> x <> 0)")
    same = usable.groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("size"),
                                      F.first("embedding").alias("embedding"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column("embedding"):
                row = np.array(value.values.to_numpy(zero_copy_only=False), float)
                row = row / np.abs(row).max()
                out.append((row / np.sqrt(row @ row)).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "first_id", "size")), pa.array(out, pa.binary())],
                                             names=["node", "first_id", "size", "unit"])

    return map_batches(same, scaled, "node string, first_id long, size long, unit binary")


def tiles(nodes: DataFrame) -> DataFrame:
    """The vectors of ``nodes`` in tiles of about TILE_BYTES: tile and its
    vectors.  Each vector is in one tile, each tile in a partition of its own."""
    count = -(-(nodes.agg(F.sum(F.length("unit"))).first()[0] or 1) // TILE_BYTES)
    return (nodes.select(F.pmod(F.xxhash64("node"), F.lit(count)).alias("tile"), F.struct("node", "size", "unit").alias("vector"))
            .repartitionByRange(count, "tile").groupBy("tile").agg(F.collect_list("vector").alias("vectors")))


def _linked_in_tiles(own: pa.StructArray, other: pa.StructArray, same: bool, cosine: float) -> Iterator[pa.RecordBatch]:
    """The linked vectors of two tiles (or of one, if ``same``)."""
    lengths = [np.array([len(v) for v in part.field("unit").to_pylist()]) // 8 for part in (own, other)]
    for size in np.intersect1d(*lengths).tolist():
        parts = [part.filter(pa.array(n == size)) for part, n in zip((own, other), lengths)]
        a, b = (np.frombuffer(b"".join(part.field("unit").to_pylist()), "<f8").reshape(-1, size) for part in parts)
        shift = 0 if same else len(a)
        node = pa.concat_arrays([part.field("node") for part in (parts[:1] if same else parts)])
        weight = np.concatenate([part.field("size").to_numpy() for part in (parts[:1] if same else parts)])
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for i, j in near_pairs(a, b, cosine):
            if same:
                i, j = i[i < j], j[i < j]
            if len(i):
                j = j + shift
                links += (np.bincount(i, weight[j], len(node)) + np.bincount(j, weight[i], len(node))).astype(np.int64)
                root = _groups(len(node), np.concatenate([i, np.arange(len(node))]), np.concatenate([j, root]))
        met = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([node.take(pa.array(met)), node.take(pa.array(root[met])), pa.array(links[met])],
                                         names=["node", "root", "links"])


def embedding_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding): vec_id, n_links (other
    rows of at least that cosine), component_id (smallest vec_id that it
    reaches by links, itself included) and kept (vec_id = component_id).

    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing, and vectors of different sizes do not link.  Repeated
    rows link with each other.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", "embedding", F.concat_ws(":", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("node"))
    nodes = stored(_classes(rows), "vectors")
    dealt = tiles(nodes)
    # Both sides stay where they are: each task reads the two tiles that it compares.
    pairs = (dealt.select(F.col("tile").alias("first"), F.col("vectors").alias("own"))
             .join(dealt.select(F.col("tile").alias("second"), F.col("vectors").alias("other")).hint("shuffle_replicate_nl"),
                   F.col("first") <= F.col("second")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, own, other in zip(*(batch.column(c) for c in ("first", "second", "own", "other"))):
                yield from _linked_in_tiles(own.values, other.values, first == second, cosine)

    found = stored(map_batches(pairs, linked, "node string, root string, links long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = nodes.select("node", "first_id", "size").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = (joined.join(first, "component").join(links, "node", "left")
              .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return (rows.select("vec_id", "node").join(stored(joined, "vector-groups"), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
