"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from vecsearch.llm import encoding, packing, token_counts
from vecsearch.llm.lexicon import Lexicon, compile_lexicon


def library_ids(library, texts):
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_encoding_equals_library_and_decodes_back(docs, no_docs, texts, bpe, library):
    want = library_ids(library, texts)
    encoded = encoding.encode_texts(docs, bpe)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in encoding.decode_ids(encoded, bpe).collect()} == {i: t or "" for i, t in texts.items()}
    assert encoding.encoding_digests(no_docs, bpe).count() == 0


def test_random_strings_encode_like_the_library(bpe, library):
    r = random.Random(5)
    texts = ["".join(r.choice("abc  \n\t'.,!09éß中 \u0085\x1c😀sS") for _ in range(r.randint(0, 40))) for _ in range(3000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode_batch(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_very_long_white_space_encodes_like_the_library(bpe, library):
    run = " " * 1_100_000
    texts = [run, f"a{run}b", f"a {run}\n", f"{run}<|endoftext|>{run}'s", "\n" * 1_100_000 + "b", "x" + " \n\u3000" * 40_000 + "\x1c 1"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode_batch(texts)]
    assert [a == b.ids for a, b in zip(got, library.encode_batch(texts, add_special_tokens=False))] == [True] * len(texts)


def test_lexicon_finds_exactly_its_words():
    words = {w.encode(): np.arange(len(w), dtype="<u4").tobytes() for w in ("tide", "tides", "ride", "rides", "é", "a")}
    found = Lexicon(compile_lexicon(words)).find([*words, b"tid", b"tidesx", b"", b"zz"])
    assert found == [*words.values(), None, None, None, None]
    assert Lexicon(compile_lexicon({})).find([b"a"]) == [None]


def test_token_counts_equal_library(docs, no_docs, texts, bpe, library):
    want = {i: (len((texts[i] or "").encode()), len(ids), len(ids) > 1024) for i, ids in library_ids(library, texts).items()}
    assert {r[0]: tuple(r)[1:] for r in token_counts.count_tokens(docs, bpe).collect()} == want
    assert token_counts.count_tokens(no_docs, bpe).count() == 0


def test_packing_places_every_token_once(docs, no_docs, texts, bpe, library):
    want = {i: [*ids, 2] for i, ids in library_ids(library, texts).items()}
    seen, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs, bpe).collect():
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 1024
        seen[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert seen == {i: len(ids) for i, ids in want.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(no_docs, bpe).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    histogram = np.r_[0, np.random.default_rng(1).integers(0, 200, 1024)]
    plan = packing.plan_patterns(histogram)
    used = np.zeros(1025, int)
    for pattern, repeats in plan:
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), repeats)
    assert (used == histogram).all()
    assert sum(n for _, n in plan) <= 1.01 * (histogram @ np.arange(1025) / 1024) + 1
