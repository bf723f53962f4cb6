"""A tokenizer compiled into a finite-state transducer that counts tokens.

The last token of a BPE encoding is decided by a bounded stretch of text: a
new byte extends one of the tokens that could still grow, and of those only
one fits the token before it.  So a machine with finitely many states can read
bytes and say after each how many tokens the text so far has; its transitions
carry the change.  States are added when first needed, since texts visit few
of them.

Texts are read in chunks, all at once.  Where a word begins, the machine
starts anew whatever came before.  A chunk's state map, from the state before
it to the state and count after it, therefore is constant after its first
word start.  Maps compose from left to right: each chunk hands its last state
to the next, whose opening bytes are then read again from there.  Only a word
longer than a chunk has to be followed from one chunk to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vintagelake.llm.byte_bpe import ByteBPE, loaded, read_tokenizer
from vintagelake.llm.tables import map_batches, schema_text
from vintagelake.llm.text_arrays import slices, text_bytes

CHUNK = 256
MOST_STATES = 150_000
_FEW = 24


class TokenCounter:
    """Transitions as one table: next state and change of the token count for
    each state and byte, -1 where not yet compiled."""

    def __init__(self, bpe: ByteBPE):
        self.bpe = bpe
        self.growing: dict[bytes, list[int]] = {}  # beginnings of tokens, with the tokens that have them
        for token, k in bpe.ids.items():
            for n in range(1, len(token)):
                self.growing.setdefault(token[:n], []).append(k)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first, in which a word begins."""
        self.states = [((b"", -1, 0),)]
        self.number: dict[tuple, int] = {}
        self.next = np.full((1024, 256), -1, np.int32)
        self.change = np.zeros((1024, 256), np.int8)

    def fits(self, before: int, token: int) -> bool:
        """Whether the encoding of a word can hold ``token`` right after
        ``before`` (-1: can begin with it).

        Takes the two tokens apart at their common border, the later merge
        first.  They fit if no pair that meets there would have merged before
        the parts on either side were complete.
        """
        if before < 0:
            return True
        found = self.pairs.get((before, token))
        if found is None:
            left, right, until = before, token, 1 << 30
            while found is None:
                if self.bpe.merged.get((left, right), until) < until:
                    found = False
                elif left > right and left in self.bpe.parts or right not in self.bpe.parts:
                    if left not in self.bpe.parts:
                        found = True
                    else:
                        until, left = left, self.bpe.parts[left][1]
                else:
                    until, right = right + 1, self.bpe.parts[right][0]
            if len(self.pairs) > 2_000_000:
                self.pairs.clear()
            self.pairs[before, token] = found
        return found

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``.

        A state lists the places where the coming token may have begun: the
        bytes since, the token before that place and how many tokens fewer
        the text had there.
        """
        grown = [(text + bytes([byte]), before, fewer) for text, before, fewer in self.states[state]]
        text, before, fewer = next(g for g in grown if g[0] in self.bpe.ids and self.fits(g[1], self.bpe.ids[g[0]]))
        change = fewer + 1
        places, key = [(b"", self.bpe.ids[text], 0)], []
        for own, prior, count in grown:
            longer = self.growing.get(own, ())
            # of few possible tokens only those that fit matter, not what was before them
            told = prior if len(longer) > _FEW else tuple(k for k in longer if self.fits(prior, k))
            if told != ():
                places.append((own, prior, count - change))
                key.append((own, told, count - change))
        key = (self.bpe.ids[text], *key)
        target = self.number.get(key)
        if target is None:
            target = self.number[key] = len(self.states)
            self.states.append(tuple(sorted(places, key=lambda p: -len(p[0]))))
            if target == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state, byte], self.change[state, byte] = target, change

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What each byte adds to the number of tokens, given the positions at
        which words begin."""
        lanes = -(-len(data) // CHUNK)
        size = lanes * CHUNK
        text, fresh = np.zeros(size, np.uint8), np.zeros(size, bool)
        text[:len(data)], fresh[starts] = data, True
        text, fresh = (np.ascontiguousarray(x.reshape(lanes, CHUNK).T) for x in (text, fresh))
        added = np.zeros((CHUNK, lanes), np.int8)
        after = self._read(text, fresh, np.zeros(lanes, np.int64), added)

        first = np.where(fresh.any(axis=0), fresh.argmax(axis=0), CHUNK)  # of each chunk, its first word start
        within = first == CHUNK
        opened = np.flatnonzero((first > 0) & (np.arange(lanes) > 0) & ~np.roll(within, 1))
        upto = int(first[opened].max(initial=0))
        part, again = np.ascontiguousarray(text[:upto, opened]), np.zeros((upto, len(opened)), np.int8)
        done = self._read(part, np.zeros_like(part, bool), after[opened - 1], again, first[opened])
        rows = np.arange(upto)[:, None] < first[opened]
        added[:upto, opened] = np.where(rows, again, added[:upto, opened])
        after[opened] = np.where(within[opened], done, after[opened])
        for lane in np.flatnonzero(within[:-1]).tolist():  # a word that goes on for a whole chunk
            state = int(after[lane])
            for k in range(int(first[lane + 1])):
                byte = int(text[k, lane + 1])
                if self.next[state, byte] < 0:
                    self.compile(state, byte)
                added[k, lane + 1], state = self.change[state, byte], int(self.next[state, byte])
            if within[lane + 1]:
                after[lane + 1] = state
        return added.T.reshape(-1)[:len(data)]

    def _read(self, text: np.ndarray, fresh: np.ndarray, state: np.ndarray, added: np.ndarray,
              length: np.ndarray | None = None) -> np.ndarray:
        """Read the columns of ``text`` side by side from ``state``, noting each
        change in ``added``; give the states after ``length`` bytes."""
        for k in range(len(text)):
            before, state = state, np.where(fresh[k], 0, state)
            cell = state * 256 + text[k]
            then = self.next.reshape(-1)[cell]
            if then.min(initial=0) < 0:
                used = then < 0 if length is None else (then < 0) & (k < length)
                for missing in np.unique(cell[used]).tolist():
                    self.compile(*divmod(missing, 256))
                then = np.maximum(self.next.reshape(-1)[cell], 0)
            added[k] = self.change.reshape(-1)[cell]
            state = then.astype(np.int64) if length is None else np.where(k < length, then, before)
        return state


@lru_cache(maxsize=2)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(loaded(content))


def count_tokens(column: pa.Array, content: str) -> np.ndarray:
    """The number of tokens of each text (NULL: 0) under a byte-level BPE file.

    Special tokens written out in a text count as the library reads them."""
    counter = _counter(content)
    data, offsets = text_bytes(column)
    counts = np.zeros(len(column), np.int64)
    for i, j in slices(offsets):
        if len(counter.states) > MOST_STATES:
            counter.reset()
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        total = np.zeros(len(part) + 1, np.int64)
        if len(part):
            np.cumsum(counter.changes(part, counter.bpe.word_starts(part, at)), dtype=np.int64, out=total[1:])
        counts[i:j] = total[at[1:]] - total[at[:-1]]
        if counter.bpe.has_special(part.tobytes()):
            for k in range(i, j):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                if counter.bpe.has_special(text):
                    counts[k] = len(counter.bpe.library.encode(text.decode(), add_special_tokens=False))
    return counts


def add_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column ``n_tokens``: the tokens of the whole text under
    the byte-level BPE file at ``tokenizer`` (read here, sent with the tasks).
    An existing column of that name is replaced."""
    content = read_tokenizer(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(count_tokens(batch.column("text"), content))],
                                             names=[*batch.schema.names, "n_tokens"])

    rest = docs.drop("n_tokens")
    return map_batches(rest, counted, f"{schema_text(rest)}, n_tokens long")
