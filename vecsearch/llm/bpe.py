"""Exact byte-level BPE over batches of texts, from a ``tokenizers`` JSON file.

In ordinary prose a single space always starts a new pre-token, so ``str.split`` cuts a text
into units that encode independently of each other. Each distinct unit of a batch is encoded
once: the ones not yet known are joined into one string, merged in one call and cut apart by
token lengths. A text then costs a dictionary lookup per word. Texts with runs of white
space or unusual characters are merged whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np

#: White space whose pre-tokens depend on what follows it.
WHITE_RUN = re.compile(r"\s\s|\s\Z")
#: A run of the pattern's white space too long for its backtracking, which ends at 1,000,000 characters.
LONG_RUN = 100_000
LONG_WHITE = re.compile(r"(?<![{0}])[{0}]{{{1},}}+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", LONG_RUN))
#: Characters that every Unicode version puts in the same class.
SETTLED = re.compile(r"[\t-\r -~¡-ɏ]*\Z")
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_UNITS = 400_000
BATCH_CHARS = 4_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """Encoder and decoder of one byte-level BPE vocabulary. Build it on the driver and
    broadcast it; each Python worker opens its own encoder and keeps its own cache."""

    def __init__(self, json_text: str):
        spec = json.loads(json_text)
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(map(alphabet.__getitem__, token))
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
        if [vocab[t] for t in merged] != sorted(vocab[t] for t in merged):
            raise ValueError("token ids do not follow the order of the merges")
        self._open()

    def _encoding(self, pattern: str):
        import tiktoken

        special = set(self.special.values())
        ranks = {b: i for i, b in enumerate(self.token_bytes) if b and i not in special}
        return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)

    def _open(self) -> None:
        self._merger = self._encoding(PRE_TOKEN)
        self._white_merger = None
        self._sizes = np.fromiter(map(len, self.token_bytes), np.int64, len(self.token_bytes))
        self._cache: dict[str, bytes] = {}

    def __getstate__(self):
        return {"special": self.special, "token_bytes": self.token_bytes}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def merge_text(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers, special tokens included."""
        parts, at = [], 0
        for run in LONG_WHITE.finditer(text) if len(text) >= LONG_RUN else ():
            # The run is one pre-token, without its last character if ordinary text follows.
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.special), end):
                end -= 1
            self._white_merger = self._white_merger or self._encoding(r"\s+")
            parts += [self._merge(self._merger, text[at:run.start()]), self._merge(self._white_merger, text[run.start():end])]
            at = end
        return b"".join([*parts, self._merge(self._merger, text[at:])])

    @staticmethod
    def _merge(merger, text: str) -> bytes:
        return merger.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def merge_units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as it encodes after a space, all merged in one call."""
        if not units:
            return []
        joined = " " + " ".join(units)
        ids = self._merger.encode_to_numpy(joined, allowed_special="all").astype("<u4", copy=False)
        ends = np.cumsum(np.fromiter((len(u.encode()) + 1 for u in units), np.int64, len(units)))
        cuts = (np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def unit_values(self, texts: list[str | None], cache: dict, learn: Callable[[list[str]], list],
                    whole: Callable[[str], object]) -> Iterator[list]:
        """For every text, the list of its parts' values: ``learn`` values units that follow a
        space (remembered in ``cache``), ``whole`` values any other stretch of text."""
        lo = 0
        while lo < len(texts):
            hi, size, split = lo, 0, []
            while hi < len(texts) and (hi == lo or size < BATCH_CHARS):
                text = texts[hi] or ""
                size += len(text)
                plain = SETTLED.match(text) and not WHITE_RUN.search(text) and not any(s in text for s in self.special)
                split.append(text.split(" ") if plain else [text])
                hi += 1
            known = set().union(*(s[1:] for s in split))
            fresh = known.difference(cache)
            if len(cache) + len(fresh) > CACHE_UNITS:
                cache.clear()
                fresh = known
            fresh = list(fresh)
            cache.update(zip(fresh, learn(fresh)))
            for first, *rest in split:
                yield [whole(first), *map(cache.__getitem__, rest)]
            lo = hi

    def encode_batch(self, texts: list[str | None], learn: Callable[[list[str]], list[bytes]] | None = None) -> Iterator[bytes]:
        """Ids of every text (a null is empty) as little-endian unsigned 32-bit integers."""
        return map(b"".join, self.unit_values(texts, self._cache, learn or self.merge_units, self.merge_text))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids, special tokens included; invalid bytes become U+FFFD."""
        raw = b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").encode()


def load_bpe(path: str) -> ByteBPE:
    """Read a byte-level BPE from the driver's copy of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        return ByteBPE(f.read())
