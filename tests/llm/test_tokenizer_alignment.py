"""Aligned tokens against the tokenizer libraries and all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from vintagelake.llm import tokenizer_alignment
from vintagelake.llm.byte_bpe import byte_of_character

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    """(id, first byte, end) of tokens given as (id, bytes)."""
    end, found = 0, []
    for k, spelled in tokens:
        found.append((k, end, end + len(spelled)))
        end += len(spelled)
    return found


def expected(rows):
    a, b, byte = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_of_character()
    a.encode_special_tokens = True
    aligned = []
    for doc_id, text in rows:
        ours = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        theirs = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text or "")]
        if not text or b"".join(t for _, t in ours) != (" " + text).encode() or b"".join(t for _, t in theirs) != (" " + text).encode():
            ours = theirs = []
        ours, theirs = spans(ours), spans(theirs)
        links = [(x, y) for x, i, j in ours for y, k, m in theirs if i < m and k < j]
        cuts = sorted({j for *_, j in ours} & {m for *_, m in theirs})
        groups = [[",".join(str(k) for k, i, j in side if start < j <= end) for side in (ours, theirs)] for start, end in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        aligned.append((doc_id, len(ours), len(theirs), len(groups), links, digest))
    count = Counter(link for r in aligned for link in r[4])
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return count, sorted(((d, n, m, g, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest)
                          for d, n, m, g, links, digest in aligned), key=repr)


def made_up_rows():
    """Invented texts of awkward parts."""
    draw = random.Random(11)
    parts = ["the", " of", "ing", " ", "  ", "\n", "é", "中文", "😀", "\t", "don't", "<|endoftext|>", "<s>", "<unk>", "12345", "qzx", ".", " Internationalization", "\0"]
    texts = ["".join(draw.choice(parts[:-1] if k % 9 else parts) for _ in range(draw.randrange(40))) for k in range(120)]
    return [*enumerate(texts), (200, None), (201, ""), (202, " "), (203, "a ▁ b"), (204, "common words " * 300), (205, "x" * 2000), (None, "no id"), (0, texts[0])]


def test_links_equal_all_pairs(documents, monkeypatch):
    rows = made_up_rows()
    count, by_document = expected(rows)
    for size in (tokenizer_alignment.CHUNK_BYTES, 500):
        monkeypatch.setattr(tokenizer_alignment, "CHUNK_BYTES", size)
        found, pairs = tokenizer_alignment.align_tokenizers(documents(rows).withColumn("chunk", F.lit(1)), *FILES)
        assert sorted(map(tuple, found.collect()), key=repr) == by_document
        assert {(r.a, r.b): r["count"] for r in pairs.collect()} == count
    assert any(r[1] for r in by_document) and sum(not r[1] for r in by_document) > 3


def test_texts_without_tokens(documents):
    for rows in ([], [(1, None), (2, "")]):
        found, pairs = tokenizer_alignment.align_tokenizers(documents(rows), *FILES)
        assert sorted(map(tuple, found.collect())) == [(k, 0, 0, 0, 0, 0, 0, "") for k, _ in rows] and pairs.count() == 0
