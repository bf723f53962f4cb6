"""Exact copies against a plain grouping of texts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vintagelake.llm.exact_copies import exact_copies


def expected(rows, keep_largest, change=lambda text: text):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[change(text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if keep_largest else min)(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), digest) for i in ids]
    return sorted(found, key=repr)


def made_up_rows():
    """Invented texts: a third are one text, many share their beginning, some are odd."""
    draw = random.Random(8)
    start = "the same long beginning of very many different texts "
    texts = ["hot text é"] * 300 + [start + str(draw.randrange(150)) for _ in range(300)] + [str(draw.randrange(200)) for _ in range(200)] + [None, "", " ", "x" * 100_000, "x" * 100_000, "X"]
    ids = draw.sample(range(10_000), len(texts))
    return [*zip(ids, texts), (None, "hot text é"), (None, "alone"), (ids[0], texts[0]), (ids[-1], "X")]


@pytest.mark.parametrize("partitions", [1, 4, 40])
@pytest.mark.parametrize("keep_largest", [False, True])
def test_groups_equal_a_plain_grouping(spark, documents, partitions, keep_largest):
    rows = made_up_rows()
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    for name, value in zip(before, (partitions, "false", "50")):
        spark.conf.set(name, value)
    try:
        found = exact_copies(documents(rows).withColumn("size", F.lit("another column")), keep_largest=keep_largest).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows, keep_largest)
    kept = [r for r in found if r.kept]
    assert len({r.text_sha256 for r in kept}) == len(kept) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_texts_are_compared_after_normalisation(documents):
    rows = made_up_rows()
    found = exact_copies(documents(rows), normalised=F.lower("text")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows, False, str.lower)


def test_empty_table(documents):
    assert exact_copies(documents([])).count() == 0
