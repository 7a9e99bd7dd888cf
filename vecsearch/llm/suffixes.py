"""Positions of fixed-length strings in a text, by rolling hashes over NumPy arrays.

Every window of ``length`` bytes is named by the ``GRAM`` bytes in it that hash lowest, its
anchor. Equal windows have equal anchors at equal places, and neighbouring windows mostly
share theirs, so a text falls into runs of windows with one anchor: about one per 170 bytes.
"""

from __future__ import annotations

import numpy as np

GRAM = 64
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
CHUNK = 1 << 18
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of both bases and of their inverses modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = 1 << max(16, n.bit_length())
        roots = [int(b) for b in BASES] + [pow(int(b), -1, 1 << 64) for b in BASES]
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, r, np.uint64)], dtype=np.uint64) for r in roots]
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Hashes:
    """Prefix sums of a byte array from which any substring's 128-bit hash follows."""

    def __init__(self, text: np.ndarray):
        self.text = text
        power = _powers(len(text) + 1)
        values = text.astype(np.uint64) + np.uint64(1)
        self.sums = [np.zeros(len(text) + 1, np.uint64) for _ in BASES]
        for i, sums in enumerate(self.sums):
            np.cumsum(values * power[i][:len(text)], out=sums[1:])
        self.inverse = power[2:]

    def rolling(self, size: int, base: int) -> np.ndarray:
        """Hash of every substring of ``size`` bytes, by start."""
        return mix((self.sums[base][size:] - self.sums[base][:-size]) * self.inverse[base][:len(self.text) - size + 1])

    def of(self, start: np.ndarray, size, base: int) -> np.ndarray:
        return mix((self.sums[base][start + size] - self.sums[base][start]) * self.inverse[base][start])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.r_[values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)].reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def gathered(texts: list[bytes], length: int):
    """Stretches of the texts joined to arrays of about ``CHUNK`` bytes, for few NumPy calls:
    ``(bytes, text of each stretch, its place in the text, its size)``. Stretches of one text
    overlap so that each window is whole in exactly one; shorter texts are left out."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for lo in range(0, len(text) - length + 1, CHUNK):
            held.append((text[lo:lo + CHUNK + length - 1], i, lo))
            size += len(held[-1][0])
            if size >= CHUNK:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held):
    parts, text, lo = zip(*held)
    return np.frombuffer(b"".join(parts), np.uint8), np.array(text), np.array(lo), np.array(list(map(len, parts)))


def anchored_runs(texts: list[bytes], length: int):
    """Runs of window starts with one anchor, as arrays ``(text, first start, number of starts,
    anchor's place, anchor's hash, two hashes of all the run's bytes)``."""
    for data, text, lo, size in gathered(texts, length):
        hashes = Hashes(data)
        grams = hashes.rolling(GRAM, 0)
        # the place in the low bits makes the leftmost of equal grams the lowest
        placed = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
        anchor = (window_minima(placed, length - GRAM + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        offset = np.cumsum(size) - size
        stretch = np.repeat(np.arange(len(size)), size)[:len(anchor)]
        start = np.flatnonzero(np.arange(len(anchor)) <= (offset + size - length)[stretch])  # not across two stretches
        anchor, stretch = anchor[start], stretch[start]
        turn = np.r_[0, np.flatnonzero((np.diff(anchor) != 0) | (np.diff(stretch) != 0)) + 1]
        count = np.diff(np.r_[turn, len(anchor)])
        first, at, own = start[turn], anchor[turn], stretch[turn]
        move = (lo - offset)[own]
        yield (text[own], first + move, count, at + move, grams[at].view(np.int64),
               *(hashes.of(first, count + length - 1, i).view(np.int64) for i in (0, 1)))
