"""Byte-level BPE tokenizer files: vocabulary, word splitting and token ids for
whole Arrow batches.

A text is first split into words by the pattern that byte-level tokenizers
share (contractions; letters, digits or symbols with one space before them;
white space).  The split is made for all texts of a batch at once from the
classes of neighbouring characters.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers

from vintagelake.llm.text_arrays import slices, span_hashes, text_bytes

LETTER, DIGIT, SPACE, SYMBOL = 0, 1, 2, 3
MOST_WORDS = 600_000  # encoded words that a worker remembers
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte:
    printable ones for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ByteBPE:
    """Vocabulary and word splitter of a byte-level BPE file."""

    def __init__(self, content: str):
        self.library = tokenizers.Tokenizer.from_str(content)
        spec, byte = json.loads(content), byte_of_character()
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.ids = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token.encode() not in self.special}
        self.parts: dict[int, tuple[int, int]] = {}  # the two tokens that each merged token is made of
        for merge in spec["model"]["merges"]:
            pair = [bytes(byte[c] for c in part) for part in (merge if isinstance(merge, list) else merge.split(" "))]
            self.parts[self.ids[b"".join(pair)]] = (self.ids[pair[0]], self.ids[pair[1]])
        self.merged = {pair: k for k, pair in self.parts.items()}
        if spec["model"]["type"] != "BPE" or [*self.parts] != sorted(self.parts) or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("expected a byte-level BPE file whose ids follow the order of its merges")
        self.quick = tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=self.ids, special_tokens={})
        self._forget()
        self.classes = _character_classes(self.library)

    def has_special(self, text: bytes) -> bool:
        return any(s in text for s in self.special)

    def encode_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts back to back, and the n + 1 offsets of
        each text's ids.  NULL has none.

        Every distinct word is encoded once and remembered; texts are put
        together from the words' ids."""
        data, offsets = text_bytes(column)
        found, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i, j in slices(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            raw = part.tobytes()
            if self.has_special(raw) or b"\0" in raw:
                whole = [self.library.encode(raw[a:b].decode(), add_special_tokens=False).ids for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                found += [np.array(ids, np.uint32) for ids in whole]
                lengths.append(np.array([len(ids) for ids in whole]))
                continue
            starts = self.word_starts(part, at)
            ends = np.append(starts[1:], len(part))
            distinct, first, word = np.unique(span_hashes(part, starts, ends), return_index=True, return_inverse=True)
            place = self._places(distinct, starts[first], ends[first], raw)
            begin, size = self.pool_offsets[place][word], (self.pool_offsets[place + 1] - self.pool_offsets[place])[word]
            stop = np.concatenate([[0], np.cumsum(size)])
            found.append(self.pool[np.arange(stop[-1]) + np.repeat(begin - stop[:-1], size)])
            lengths.append(np.diff(stop[np.searchsorted(starts, at)]))
        return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)

    def _places(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, raw: bytes) -> np.ndarray:
        """Where the pool of encoded words holds each of some distinct words
        (spans of ``raw``, in order of their hashes), adding new ones."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        place = np.append(self.place_of, -1)[at]
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes)
        if len(new):
            words = b"\0".join([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            ids = self.quick.encode_to_numpy(words.decode())
            between = ids == self.ids[b"\0"]
            sizes = np.diff(np.concatenate([[-1], np.flatnonzero(between), [len(ids)]])) - 1
            place[new] = np.arange(len(new)) + len(self.pool_offsets) - 1
            self.known, self.place_of = np.insert(self.known, at[new], hashes[new]), np.insert(self.place_of, at[new], place[new])
            self.pool = np.concatenate([self.pool, ids[~between]])
            self.pool_offsets = np.concatenate([self.pool_offsets, self.pool_offsets[-1] + np.cumsum(sizes)])
        return place

    def _forget(self) -> None:
        self.known, self.place_of = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes of words in order, and their places
        self.pool, self.pool_offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which a word begins, for texts at ``offsets``."""
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
        if not len(codes):
            return np.zeros(0, np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte of each character
        kind = self.classes[codes]
        fresh = np.zeros(len(codes) + 1, bool)  # the first character of a text
        fresh[np.searchsorted(at, offsets)] = True
        edge = fresh.copy()
        edge[1:-1] |= kind[1:] != kind[:-1]
        edge[-1] = True
        blank = codes == 32
        start = edge[:-1].copy()
        # a space right before a letter, digit or symbol belongs to that word
        led = np.zeros(len(codes), bool)
        led[1:] = blank[:-1] & (kind[1:] != SPACE) & ~fresh[1:-1]
        start &= ~led
        # the last of several white characters stands apart when text follows
        last = (kind == SPACE) & edge[1:] & ~fresh[1:]
        start |= last
        # contractions: an apostrophe that begins a word, with its letters
        for k in np.flatnonzero((codes == 39) & start & edge[1:] & ~fresh[1:]).tolist():
            following = codes[k + 1:k + 3]
            after = int(np.argmax(edge[k + 2:])) + k + 2 if k + 2 < len(edge) else len(codes)
            for letters in _CONTRACTIONS:
                if k + 1 + len(letters) <= after and following[:len(letters)].tolist() == [ord(c) for c in letters]:
                    start[k + 1] = False
                    if k + 1 + len(letters) < after:
                        start[k + 1 + len(letters)] = True
                    break
        return at[start]


def _character_classes(library: tokenizers.Tokenizer) -> np.ndarray:
    """The class of every character.  Where two Unicode versions differ, the
    tokenizer is asked: letters join "a" and digits "1" in one word."""
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text, kinds = "".join(map(chr, codes)), np.full(0x110000, SYMBOL, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, text):
            kinds[codes[run.start()]:codes[run.end() - 1] + 1] = kind
    named = {"L": LETTER, "N": DIGIT}
    for c in np.flatnonzero(kinds < SPACE).tolist():
        if named.get(unicodedata.category(chr(c))[0]) != kinds[c]:
            kinds[c] = next((kind for kind, sign in ((LETTER, "a"), (DIGIT, "1"))
                             if len(library.pre_tokenizer.pre_tokenize_str(sign + chr(c))) == 1), SYMBOL)
    return kinds


@lru_cache(maxsize=2)
def loaded(content: str) -> ByteBPE:
    """The parsed tokenizer, once per Python worker."""
    return ByteBPE(content)
