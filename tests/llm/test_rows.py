"""Shards, source mixes, host rules, archives and embedding links against
plain computations on small rows."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from vintagelake.llm import embedding_links as embedding_links_module
from vintagelake.llm.components import connected_components
from vintagelake.llm.embedding_links import embedding_links
from vintagelake.llm.host_rules import apply_host_rules
from vintagelake.llm.mixing import mix_sources
from vintagelake.llm.sharding import shuffled_shards
from vintagelake.llm.web_archive import archive_folder, find_pages, read_archive, write_archive


def test_shards_are_even_gapless_and_reproducible(spark):
    for n in (0, 1, 2, 17, 1000):
        ids = spark.range(n).select((F.col("id") % 700).alias("doc_id"), F.when(F.col("id") % 5 > 0, "x").alias("shard_key"))
        found = shuffled_shards(ids, 16, seed=3).collect()
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert len(found) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values()), default=0) - min((len(slots[k]) for k in range(16)), default=0) <= 1
        assert sorted(map(str, shuffled_shards(ids.repartition(5), 16, seed=3).collect())) == sorted(map(str, found))


def test_shortages_go_to_siblings_first(spark):
    # made-up sources: (domain, source, documents of one token)
    sizes = {("a", "x"): 100, ("a", "y"): 900, ("b", "z"): 1000, (None, "w"): 10}
    rows = [(k * 10000 + i, "t", d, s, 1) for k, ((d, s), n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string, epoch int")
    mixed = mix_sources(docs, {"domain": F.col("domain"), "source": F.col("source")}, F.lit(1), {("a", "x"): 9.0, (None,): 0.0}, share=0.5, epochs=2)
    found = Counter((r.domain, r.source) for r in mixed.collect())
    # half of 2010 tokens: 502.5 for each domain; x has 200 in two passes, y takes up the rest of a's share
    assert found == {("a", "x"): 200, ("a", "y"): 303, ("b", "z"): 503}
    assert max(Counter((r.doc_id, r.epoch) for r in mixed.collect()).values()) == 1
    # the second, partial pass over x takes others than a partial first pass would
    part = lambda share: {r.doc_id for r in mix_sources(docs.where("source = 'x'").withColumn("_order", F.lit("kept")), {"source": F.col("source")}, F.lit(1), {}, share=share).collect()
                          if r.epoch == int(share) and r._order == "kept"}
    assert len(part(0.3)) == len(part(1.3)) == 30 and part(0.3) != part(1.3)
    no_text = spark.createDataFrame([(k, None, None) for k in range(9)], "doc_id long, text string, source string")
    assert mix_sources(no_text, {"source": F.col("source")}, F.lit(2), {}).count() == 9
    assert mix_sources(docs.limit(0), {"source": F.col("source")}, F.lit(1), {}).count() == 0


def test_host_rules_equal_a_plain_count(documents):
    texts = [None, "", "a b c a b c a b", "x\ny\n\n x\nx\ny", "# é*| a<b>\n#", "w " * 60, " ".join(f"word{k}" for k in range(60)), "a b c\na b c"]
    docs = documents(texts).withColumn("site", F.when(F.col("doc_id") != 6, "bad.example").otherwise("good.example"))
    found = {r.doc_id: r for r in apply_host_rules(docs, F.col("site")).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert found[6].kept and not found[5].kept


def test_bad_hosts_take_good_pages_along(documents):
    # made-up pages: symbols, repeated lines and odd words fail, plain text passes
    good = lambda k: " ".join(f"word{k}{i}" for i in range(60))
    junk = [good(1) + " #" * 7, "\n".join([good(2), *["same line"] * 4]), " ".join(f"{i}" for i in range(60)), " ".join(f"longerthan10{i:04}" for i in range(60))]
    pages = [("bad", text) for text in junk * 5] + [("bad", good(3)), ("good", good(4)), ("good", good(5)), ("good", junk[0]), ("small", good(6)), (None, good(7)), (None, junk[0])]
    docs = documents([text for _, text in pages]).withColumn("host_failed", F.lit("another column"))
    host = F.element_at(F.array(*[F.lit(h) for h, _ in pages]), F.col("doc_id").cast("int") + 1)
    found = {r.doc_id: r for r in apply_host_rules(docs, host).collect()}
    assert [found[k].kept for k in range(20, 27)] == [False, True, True, False, True, True, False]
    assert all(found[k].rule_failed and not found[k].base_failed for k in range(20)) and not found[20].rule_failed
    # the shrunk rate lies between the host's own and that of all hosts
    mean = (21 + 0.5) / (25 + 1)
    assert mean < found[20].failure_rate < 20 / 21 and 1 / 3 < found[21].failure_rate < mean and 0 < found[24].failure_rate < mean


def test_archive_round_trip_and_lookup(spark):
    rows = [(1, "http://a.example.com/x?q=1#f", "<p>é</p>"), (2, "https://b.example.com/", "<p>é</p>"), (3, None, None), (4, "http://a.example.com/y\r\nz", ""),
            (5, "http://a.example.com/x?q=1", "a\r\n\r\nb" * 999), (5, "http://a.example.com/x?q=1", "a\r\n\r\nb" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = archive_folder(pages)
    directory = write_archive(pages, folder)
    found = read_archive(directory, folder).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == sorted((p, len((h or "").encode()), digest(h)) for p, _, h in rows)
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in found) == [
        (1, "revisit", 2), (2, "response", 0), (3, "revisit", 4), (4, "response", 0), (5, "response", 0), (5, "revisit", 5)]
    assert all(bytes(r.payload).decode() == dict((p, h or "") for p, _, h in rows)[r.page_id] for r in found if r.record_type == "response")
    assert sorted(r.page_id for r in find_pages(directory, folder, ["https://a.example.com/x?q=1", "http://none.example"]).collect()) == [1, 5, 5]
    assert read_archive(write_archive(pages.limit(0), folder), folder).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(12, 20))
    rows = [(k, (base[k % 12] + draw.normal(size=20) * 0.22).tolist()) for k in range(150)]
    rows += [(200, rows[0][1]), (201, [0.0] * 20), (202, None), (203, [float("nan")] * 20), (204, [1.0] * 3), (205, []), (206, [None, 1.0]), (7, rows[3][1])]
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    usable = [v is not None and len(v) == 20 and all(x == x for x in v) and any(v) for _, v in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if u else np.zeros(20) for (_, v), u in zip(rows, usable)])
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i] for i in range(len(rows))])
    first = {g: min(i for (i, _), h in zip(rows, group) if h == g) for g in group}
    assert found == sorted((i, int(n), first[g]) for (i, _), n, g in zip(rows, linked.sum(1), group))


def test_vectors_are_compared_in_tiles_without_copies(spark, monkeypatch):
    draw = np.random.default_rng(6)
    base = draw.normal(size=(9, 16))
    vectors = base[np.arange(120) % 9] + draw.normal(size=(120, 16)) * 0.2
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embedding_links_module, "TILE_BYTES", 30 * 16 * 8)
    nodes = spark.createDataFrame([(str(k), 1, bytearray(v.tobytes())) for k, v in enumerate(vectors)], "node string, size long, unit binary")
    dealt = embedding_links_module.tiles(nodes).selectExpr("size(vectors) as n").collect()
    assert len(dealt) == 4 and sum(r.n for r in dealt) == 120
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    assert sum(expected) and {r.vec_id: r.n_links for r in embedding_links(rows).collect()} == dict(enumerate(expected.tolist()))


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 100), (90, 91)], "a long, b long"))
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**{k: 0 for k in range(61)}, 90: 90, 91: 90}
