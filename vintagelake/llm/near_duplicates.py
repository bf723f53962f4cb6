"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct runs of ``words`` words.  Its sketch
holds, for each of many hash functions, the smallest hash value of the set on
an exponential scale: registers of two bytes that can be merged by maximum and
agree between two sets about as often as the sets overlap.

1. Documents with the same set form one node.
2. Nodes that agree on a whole band of registers meet in a bucket.  A joint
   likelihood over all registers discards pairs that cannot plausibly reach
   the asked similarity.
3. The remaining pairs are confirmed on the full sets, and confirmed links
   joined into components.

Within a bucket, nodes are first compared with one pivot only, which joins most
of a group of near copies at a comparison or two per copy; a node then carries
the label of its pivot.  After that, only buckets that still hold several labels
matter.  Small ones list their
pairs; crowded ones are compared within tasks, which return the links that
join components and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.components import connected_components
from vintagelake.llm.tables import map_batches, sized, stored
from vintagelake.llm.text_arrays import mix, slices, span_hashes, text_bytes, window_hashes, word_spans

BANDS, ROWS = 32, 6
SCALE, TOP = 1.02, 1200  # registers count powers of SCALE, up to TOP
PIVOT_ROUNDS = 2
PAIRED = 6  # nodes of a bucket up to which its pairs are listed
TILE = 512  # nodes of a crowded bucket that are compared with as many others at a time
#: A pair is discarded when the asked similarity is e^DOUBT times less likely than the best fit.
DOUBT = 12.0
_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)

#: The order that finds a group's first document: the smallest id (NULL last), then the smallest text hash.
_FIRST = "struct(doc_id is null as no_id, doc_id, text_hash)"


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    A-Z count as lower case.  A text with fewer words than a shingle has its
    whole word sequence as the only one; a text without words has none.
    """
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, bounds = word_spans(part, at)
        hashed = span_hashes(part, starts, ends, fold_case=True)
        runs = window_hashes(hashed, words)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                own = np.sort(runs[a:b - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield window_hashes(hashed[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of hashes: how many powers of
    SCALE the smallest value of each hash function lies below one."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(least, (short[k:k + 512, None] * _FACTORS).min(axis=0), out=least)
    rate = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(rate) / np.log(SCALE)), 0, TOP).astype("<u2")


def plausible(first: np.ndarray, second: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches (rows) of sets of sizes ``n`` and ``m`` may
    belong to sets of at least ``similarity``, by the joint likelihood of the
    registers above, below and equal to their counterparts."""
    more, less = (first > second).sum(1)[:, None], (first < second).sum(1)[:, None]
    same = first.shape[1] - more - less
    u, v = (n / (n + m))[:, None], (m / (n + m))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)
    above, below = p(u - v * grid), p(v - u * grid)
    fit = more * np.log(above) + less * np.log(below) + same * np.log(np.clip(1 - above - below, 1e-12, 1))
    asked = np.where(grid >= similarity - 0.01, fit, -np.inf).max(1)
    return asked >= fit.max(1) - DOUBT


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, sketch) per document: ``node``
    names the set, ``sketch`` holds its registers; both NULL for an empty set."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketched = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                nodes.append(np.array([own.sum(), mix(own ^ np.uint64(words)).sum()], "<u8").tobytes() if len(own) else None)
                sketched.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(sketched, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "node", "sketch"])

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), sketches,
                       "doc_id long, text_hash long, n_shingles long, node binary, sketch binary")


def _same_text(id_column: str, hash_column: str) -> Column:
    return F.col("doc_id").eqNullSafe(F.col(id_column)) & (F.xxhash64("text") == F.col(hash_column))


def _sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of ``nodes``, read again from one document each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.tobytes() for own in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    wanted = stored(nodes.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "compared")
    texts = docs.select("doc_id", "text").join(sized(wanted), _same_text("_id", "_hash")).select("node", "text")
    return map_batches(texts, sets, "node binary, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity: first the likelihood
    of their sketches, then the full sets."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
                n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                keep = plausible(a, b, n, m, similarity_percent / 100)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8")
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= similarity_percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: nodes.select(F.col("node").alias(c), F.col("sketch").alias(f"sketch_{c}"), F.col("n_shingles").alias(f"n_{c}"))
    within = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * similarity_percent)
    sketched = pairs.join(side("a"), "a").join(side("b"), "b").where(within)
    close = stored(map_batches(sketched, likely, "a binary, b binary"), "likely-pairs")
    full = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    return map_batches(close.join(full("a"), "a").join(full("b"), "b"), linked, "a binary, b binary")


def _bridges(shingles: list[np.ndarray], component: np.ndarray, own: np.ndarray, other: np.ndarray, similarity_percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets, one from ``own`` and one from ``other``, that
    connect all components which any such pair connects."""
    size = np.array([len(x) for x in shingles])
    _, element = np.unique(np.concatenate(shingles), return_inverse=True)
    order = np.argsort(element, kind="stable")  # for each element the sets that hold it
    holder, begin = np.repeat(np.arange(len(size)), size)[order], np.concatenate([[0], np.cumsum(np.bincount(element))])
    at, group, found = np.concatenate([[0], np.cumsum(size)]), component.copy(), []
    among = np.isin(np.arange(len(size)), other)
    for k in own.tolist():
        mine = element[at[k]:at[k + 1]]
        many = begin[mine + 1] - begin[mine]
        places = np.arange(many.sum()) + np.repeat(begin[mine] - (np.cumsum(many) - many), many)
        common = np.bincount(holder[places], minlength=len(size))
        near = np.flatnonzero(among & (100 * common >= similarity_percent * (size + size[k] - common)) & (group != group[k]))
        for j in near.tolist():
            if group[j] != group[k]:
                found.append((k, j))
                group[group == group[j]] = group[k]
    return found


def _crowded_links(members: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Links (a, b) that join components within crowded buckets.

    ``members`` holds bucket, size, node and component.  Buckets are cut into
    tiles, and each two tiles are compared in one task on the full sets; it
    returns one link for two components that meet, not all similar pairs."""

    def linked(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tile, node = table.column("tile").to_numpy(), table.column("node")
        component = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        own, other = (np.flatnonzero(tile == table.column(c)[0].as_py()) for c in ("first", "second"))
        if len(own) and len(other):
            largest = np.bincount(component).argmax()  # its sets need no comparison with each other
            own, other = (own, other) if (component[own] == largest).sum() < (component[other] == largest).sum() else (other, own)
            if own[0] == other[0]:
                own = own[component[own] != largest]
        pairs = _bridges([np.frombuffer(x.as_buffer(), "<u8") for x in table.column("shingles")], component, own, other, similarity_percent)
        return pa.table({c: node.take(pa.array([p[k] for p in pairs], pa.int64())) for k, c in enumerate("ab")})

    tiled = (members.withColumn("_tiles", F.ceil(F.col("size") / TILE)).withColumn("tile", F.pmod(F.xxhash64("node"), "_tiles"))
             .withColumn("_with", F.explode(F.expr("sequence(0L, _tiles - 1)")))
             .select("bucket", "node", "component", "tile", F.least("tile", "_with").alias("first"), F.greatest("tile", "_with").alias("second")))
    return tiled.join(sets, "node").groupBy("bucket", "first", "second").applyInArrow(linked, "a binary, b binary")


def _follow_pivots(label: DataFrame, links: DataFrame) -> DataFrame:
    """``label`` (node, component) after each node ``a`` of ``links``, which has
    one link at most, took the component of its ``b``, and then the one that
    this led to.  Nodes with the same component are connected; that connected
    ones may still differ only costs comparisons."""
    told = links.join(label.select(F.col("node").alias("b"), F.col("component").alias("_new")), "b").select(F.col("a").alias("node"), "_new")
    moved = label.join(told, "node", "left").select("node", F.coalesce("_new", "component").alias("component"))
    onward = told.select(F.col("node").alias("component"), "_new")
    return moved.join(onward, "component", "left").select("node", F.coalesce("_new", "component").alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``similarity_percent`` of
    their union or more, directly or through other documents.

    Returns one row per row of ``docs``: doc_id, text_hash (xxhash64 of the
    text), n_shingles, component_id (the smallest doc_id of the group), kept
    (doc_id = component_id) and group (its internal name).  NULL and wordless texts have no shingles
    and stand alone.  Repeated rows share their group.  Rows with a NULL
    doc_id take part, and a group of nothing else has a NULL component_id and
    is kept.  An empty table gives no rows.

    A pair exactly at 80 % shares no band, and so may be missed, with a
    probability of about 6 in 100,000; more similar pairs far more rarely.
    """
    sketched = stored(sketch_documents(docs, words), "sketches")
    nodes = stored(sketched.where("node is not null").groupBy("node")
                   .agg(F.min(F.expr(_FIRST)).alias("_first"), F.first("n_shingles").alias("n_shingles"),
                        F.first("sketch").alias("sketch"))
                   .select("node", "_first.doc_id", "_first.text_hash", "n_shingles", "sketch"), "nodes")
    band = lambda k: F.xxhash64(F.lit(k), F.expr(f"substring(sketch, {k * ROWS * 2 + 1}, {ROWS * 2})"))
    bands = nodes.select("node", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("node").alias("pivot")).where("_n > 1")
    members = stored(bands.join(shared.select("bucket", "pivot"), "bucket"), "buckets")

    met = members.select("node").distinct().join(nodes, "node")
    sets = stored(_sets_of(docs, met, words), "shingle-sets")
    links, label = None, members.select("node").distinct().withColumn("component", F.col("node"))
    for step in range(PIVOT_ROUNDS + 1):
        placed = members.join(label, "node")
        if step < PIVOT_ROUNDS:  # of the buckets' pivots in other components, the one that a node meets most often
            if step:
                order = F.struct(F.xxhash64("node", F.lit(step)), "node", "component")
                lead = placed.groupBy("bucket").agg(F.min(order).alias("_pivot")).select("bucket", F.col("_pivot.node").alias("b"), F.col("_pivot.component").alias("_far"))
                met = placed.join(lead, "bucket").where("component != _far")
            else:
                met = members.where("node != pivot").withColumnRenamed("pivot", "b")
            met = met.groupBy("node", "b").agg(F.count(F.lit(1)).alias("_n"))
            pairs = met.groupBy("node").agg(F.max(F.struct("_n", "b")).alias("_best")).select(F.col("node").alias("a"), "_best.b")
            found = _confirmed(pairs, nodes, sets, similarity_percent)
        else:  # whatever is still apart in some bucket
            mixed = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("_low"), F.max("component").alias("_high"))
            apart = stored(placed.join(mixed.where("_low < _high").select("bucket", "size"), "bucket"), "mixed-buckets")
            few = apart.where(F.col("size") <= PAIRED)
            pairs = (few.select("bucket", "component", F.col("node").alias("a"))
                     .join(few.select("bucket", F.col("component").alias("other"), F.col("node").alias("b")), "bucket")
                     .where("component < other").select("a", "b").distinct())
            found = _confirmed(pairs, nodes, sets, similarity_percent).unionByName(
                _crowded_links(apart.where(F.col("size") > PAIRED), sets, similarity_percent))
        found = stored(found, "links")
        links = found if links is None else links.unionByName(found)
        if step < PIVOT_ROUNDS:
            label = stored(_follow_pivots(label, found), "labels")

    reached = stored(connected_components(links), "groups")
    joined = nodes.select("node", "doc_id").join(reached, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = joined.groupBy("group").agg(F.min("doc_id").alias("_first_id"))
    groups = joined.join(first, "group").select("node", "group", "_first_id")
    return (sketched.join(groups, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("_first_id")))
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "group"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row
    stays, with all its columns.  Documents without words all stay."""
    found = stored(near_duplicates(docs, words, similarity_percent).where("n_shingles > 0")
                   .groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies")), "grouped")
    first = found.groupBy("group").agg(F.min(F.expr(_FIRST)).alias("_first"), F.sum("copies").alias("size")).where("size > 1")
    is_first = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("text_hash") == F.col("_first.text_hash"))
    touched = (found.join(first, "group").where(~is_first | (F.col("copies") > 1))
               .select("doc_id", "text_hash", is_first.alias("stays")))
    touched = sized(stored(touched, "copies"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))  # so that no column names clash
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    alone = packed.join(touched, same, "left_anti").select("row.*")
    repeated = packed.join(touched.where("stays"), same, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(repeated)
