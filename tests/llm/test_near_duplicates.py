"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from vintagelake.llm import near_duplicates as near_duplicates_module
from vintagelake.llm.near_duplicates import keep_one_of_each_group, near_duplicates, plausible, registers


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[k:k + words]) for k in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)} - {()}


def expected(rows, words):
    sets = [shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), first[g]) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def made_up_rows():
    """Invented texts: chains of near copies, exact copies, odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(5))
    rows = []
    for _ in range(6):
        text = [word() for _ in range(draw.choice([6, 60, 300]))]
        for _ in range(9):
            rows.append(" ".join(text))
            for _ in range(max(1, len(text) // 60)):
                text[draw.randrange(len(text))] = word()
    rows = [(100 - k, t) for k, t in enumerate(rows)]
    return rows + [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One two"), (6, "ONE  two"), (7, rows[0][1]), (7, rows[0][1]),
                   (None, rows[1][1]), (8, "a b c d e")]


def test_groups_equal_all_pairs(documents):
    rows = made_up_rows()
    found = near_duplicates(documents(rows).withColumn("node", F.lit("another column")), words=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays(documents):
    rows = made_up_rows()
    groups = {g for _, n, g in expected(rows, 5) if n}
    found = keep_one_of_each_group(documents(rows).withColumn("_id", F.lit(1)).withColumn("text_hash", F.lit(2)))
    kept = found.collect()
    assert found.columns == ["doc_id", "text", "_id", "text_hash"] and {(r._id, r.text_hash) for r in kept} == {(1, 2)}
    assert sorted(r.doc_id for r in kept if shingles(r.text, 5)) == sorted(groups)
    assert {r.doc_id for r in kept if not shingles(r.text, 5)} == {1, 2, 3}


def test_crowded_buckets_are_compared_in_tiles(documents, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(near_duplicates_module, "PAIRED", 1)
    monkeypatch.setattr(near_duplicates_module, "TILE", 3)
    found = near_duplicates(documents(rows), words=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected(rows, 4)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_likelihood_keeps_similar_pairs_and_drops_distant_ones():
    draw = np.random.default_rng(1)
    common, own, other = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    sketch = lambda *sets: registers(np.concatenate(sets))[None, :]
    size = np.array([900.0])
    assert plausible(sketch(common, own), sketch(common, other), size, size, 0.8)[0]
    assert not plausible(sketch(common[:300], own), sketch(common[:300], other), size - 500, size - 500, 0.8)[0]
