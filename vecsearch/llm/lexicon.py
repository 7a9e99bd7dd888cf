"""A minimal acyclic transducer from words to token ids, looked up a whole batch at a time.

Words that end alike share states. Each transition carries the number of words that sort
before it, so the outputs along a word's path add up to the word's number, which points at
its ids. The compiled lexicon is one flat integer array that Python workers memory-map.
"""

from __future__ import annotations

import numpy as np

HASH = np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * HASH) >> np.uint64(64 - bits)).astype(np.int64)


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """Compile ``{word: ids as little-endian uint32}`` into one int64 array."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    reach: list[int] = []  # words that can be completed from each state

    def state(lo: int, hi: int, depth: int) -> int:
        final = len(words[lo]) == depth
        edges, i = [], lo + final
        while i < hi:
            byte, j = words[i][depth], i + 1
            while j < hi and words[j][depth] == byte:
                j += 1
            edges.append((byte, state(i, j, depth + 1)))
            i = j
        key = (final, *edges)
        if key not in register:
            register[key] = len(reach)
            reach.append(final + sum(reach[to] for _, to in edges))
        return register[key]

    root = state(0, len(words), 0) if words else -1
    keys, values = [], []
    finals = np.zeros(len(reach), np.int64)
    for (final, *edges), source in register.items():
        finals[source], before = final, int(final)
        for byte, to in edges:
            keys.append(source << 8 | byte)
            values.append(to << 32 | before)
            before += reach[to]
    bits = max(4, (len(keys) * 2).bit_length())
    table = np.full((2, 1 << bits), -1, np.int64)
    for key, value, slot in zip(keys, values, _slots(np.array(keys, np.int64), bits).tolist()):
        while table[0, slot] >= 0:
            slot = (slot + 1) % (1 << bits)
        table[:, slot] = key, value
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
    flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
    return np.concatenate([[root, bits, len(finals), len(words)], table.ravel(), finals, ends, flat])


class Lexicon:
    """Reader of a compiled lexicon; ``array`` may be a memory map."""

    def __init__(self, array: np.ndarray):
        self.root, self.bits, n_states, n_words = map(int, array[:4])
        parts = np.cumsum([4, 1 << self.bits, 1 << self.bits, n_states, n_words + 1])
        self.keys, self.values, self.finals, self.ends = (array[a:b] for a, b in zip(parts, parts[1:]))
        self.ids = array[parts[-1]:]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of every word as little-endian uint32, None for a word that is not in it."""
        if not words or self.root < 0:
            return [None] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(size) - size
        at = np.full(len(words), self.root, np.int64)
        number = np.zeros(len(words), np.int64)
        live, depth = np.nonzero(size > 0)[0], 0
        while len(live):
            key = at[live] << 8 | text[start[live] + depth]
            slot = _slots(key, self.bits)
            seen = self.keys[slot]
            open_ = np.nonzero((seen != key) & (seen >= 0))[0]
            while len(open_):
                slot[open_] = (slot[open_] + 1) % (1 << self.bits)
                seen[open_] = self.keys[slot[open_]]
                open_ = open_[(seen[open_] != key[open_]) & (seen[open_] >= 0)]
            value = self.values[slot]
            at[live] = np.where(seen == key, value >> 32, -1)
            number[live] += value & 0xFFFFFFFF
            depth += 1
            live = live[(seen == key) & (size[live] > depth)]
        found = (at >= 0) & (self.finals[at] == 1)
        out: list[bytes | None] = [None] * len(words)
        hits = np.nonzero(found)[0]
        raw = self.ids.astype("<u4").tobytes()
        for i, a, b in zip(hits.tolist(), self.ends[number[hits]].tolist(), self.ends[number[hits] + 1].tolist()):
            out[i] = raw[a:b]
        return out
