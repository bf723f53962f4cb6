"""Importance resampling against a plain count of n-grams."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vintagelake.llm.resampling import joined_crc, resample


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def expected(rows, target, percent, least_words):
    found = [(doc_id, *buckets(text)) for doc_id, text in rows]
    s, t = Counter(b for _, _, bs in found for b in bs), Counter(b for text in target for b in buckets(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scored = []
    for doc_id, n, bs in found:
        weight = sum(gain[b] for b in bs)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(bs), weight, None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    able = sorted((r for r in scored if r[4] >= least_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return sorted(((*r[:4], ranks.get(r[0])) for r in scored), key=repr)


def made_up_rows():
    """Invented texts of a few words, with signs between them, and odd rows."""
    draw = random.Random(9)
    words = ["the", "The", "é", "É", "中文", "1984", "don't", "x" * 300, "a_b", "q", *[f"w{k}" for k in range(300)]]
    signs = [" ", "  ", "\n", ", ", "\x7f", "-"]
    texts = ["".join(draw.choice(words) + draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(300)]
    return [*enumerate(texts), (500, None), (501, ""), (502, "...!"), (503, "one"), (504, "one two"), (505, "word " * 30_000), (None, "some " * 40)]


def test_draw_equals_a_plain_one(documents, spark):
    rows, target = made_up_rows(), ["w1 w2 w3 w4 the q", None, "", "the the the 1984", "W7 é"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least_words in ((5, 20), (50, 1)):
        docs = documents(rows).withColumn("rank", F.lit("replaced")).withColumn("row", F.lit("kept"))
        found = resample(docs, benchmark, percent, least_words).collect()
        assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found), key=repr) == expected(rows, target, percent, least_words)
        assert {r.row for r in found} == {"kept"}


def test_repeated_rows_and_empty_tables(documents, spark):
    empty = spark.createDataFrame([], "text string")
    twice = resample(documents([(1, "a b c"), (1, "a b c")]), empty, percent=50, least_words=1).collect()
    assert sorted(str(r["rank"]) for r in twice) == ["1", "None"]
    assert resample(documents([]), empty).count() == 0


def test_checksums_of_joined_texts():
    draw = random.Random(10)
    parts = [(draw.randbytes(draw.randrange(9)), draw.randbytes(draw.choice([0, 1, 5, 31, 32, 1000, 70_000]))) for _ in range(50)]
    first, second = (np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    assert joined_crc(first, second, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]
