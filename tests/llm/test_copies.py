"""Exact copies, near copies, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from vecsearch.llm import order_minhash, repeated_text, simhash
from vecsearch.operators.components import connected_components
from vecsearch.llm.exact_copies import exact_copies


def test_exact_copies(docs, no_docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    for r in exact_copies(docs, digest=True).collect():
        group = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_copies(no_docs).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, no_docs, texts):
    prints = {i: plain_simhash(t or "") for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in texts}
    assert simhash.near_copies(no_docs).count() == 0


def test_large_groups_are_labelled_like_small_ones():
    r = np.random.default_rng(2)
    prints = np.unique(np.uint64(1 << 40) + r.integers(0, 1 << 14, 700).astype(np.uint64))
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    want = np.arange(len(prints))
    for _ in prints:
        want = np.where(close, want[None, :], len(prints)).min(1)
    assert (simhash.group_labels(prints, 2) == want).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()))
    assert got == {i: 0 for i in range(51)} | {100 + i: 100 for i in range(40)}


def plain_removal(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - length + 1):
            if seen[b[at:at + length]] > 1:
                gone[at:at + length] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[i] = len(b), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_passages(spark, docs, no_docs, texts):
    r = random.Random(3)
    passages = ["".join(r.choice("abcd ") for _ in range(r.randint(300, 800))) for _ in range(6)]
    rows = {i: t for i, t in texts.items() if i != 6}
    for i in range(100, 160):
        p = r.choice(passages)
        rows[i] = "".join(r.choice("abcdé ") for _ in range(r.randint(0, 200))) + p[r.randint(0, 150):] + "z" * r.randint(0, 9)
    table = spark.createDataFrame(list(rows.items()), "doc_id BIGINT, text STRING").repartition(4)
    assert {x[0]: tuple(x)[1:] for x in repeated_text.remove_repeats(table).collect()} == plain_removal(rows, 400)
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_repeated_passages_start_anywhere(spark):
    """Made-up letters: pairs of texts that share a passage, at all places and little over the limit."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    rows = []
    for i in range(0, 400, 2):
        passage = letters(rng.randrange(395, 520))
        rows += [(j, letters(rng.randrange(300)) + passage + letters(rng.randrange(300))) for j in (i, i + 1)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(4)
    assert {x[0]: tuple(x)[1:] for x in repeated_text.remove_repeats(table).collect()} == plain_removal(dict(rows), 400)


def test_order_minhash(spark, docs, no_docs, texts):
    with_prints = order_minhash.with_fingerprint(docs, "text", "own")
    near = order_minhash.with_next_row(with_prints, "doc_id", {"next_id": "doc_id", "next": "own"}, bucket_rows=3)
    rows = {r.doc_id: r for r in near.select("*", order_minhash.likeness("own", "next").alias("near")).collect()}
    order = sorted(texts, reverse=True)
    assert {i: r.next_id for i, r in rows.items()} == dict(zip(order, order[1:] + order[:1]))
    assert rows[5].near == 1.0 and rows[1].near == 1.0  # equal texts, and an empty text beside a null
    assert order_minhash.with_next_row(order_minhash.with_fingerprint(no_docs, "text", "own"), "doc_id", {"next": "own"}).count() == 0
    words = [f"word{i}" for i in range(600)]
    moved = words[300:] + words[:300]
    r = random.Random(1)
    mixed = r.sample(words, 600)
    pairs = spark.createDataFrame([(" ".join(words), " ".join(x)) for x in (words[:580] + ["new"] * 20, moved, mixed)], "a STRING, b STRING")
    pairs = order_minhash.with_fingerprint(order_minhash.with_fingerprint(pairs, "a", "x"), "b", "y")
    edited, swapped, shuffled = (r[0] for r in pairs.select(order_minhash.likeness("x", "y")).collect())
    assert edited > swapped > shuffled


def test_order_minhash_of_texts_without_spaces(spark):
    # Made-up texts: random characters, and words parted by other white space than spaces.
    r = random.Random(4)
    draw = lambda signs, n: "".join(r.choice(signs) for _ in range(n))
    chinese, latin = [chr(0x4E00 + i) for i in range(2000)], "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for make in (lambda: draw(chinese, 3000), lambda: draw(latin, 3000), lambda: "\n".join(draw(latin, 6) for _ in range(500)), lambda: "\t".join(draw(latin, 6) for _ in range(500))):
        text, other = make(), make()
        rows.append((text, text[:1000] + "xyz" + text[1000:2700] + other[:300], other))
    table = spark.createDataFrame(rows, "a STRING, b STRING, c STRING")
    for text, name in (("a", "x"), ("b", "y"), ("c", "z")):
        table = order_minhash.with_fingerprint(table, text, name)
    for edited, unlike in table.select(order_minhash.likeness("x", "y"), order_minhash.likeness("x", "z")).collect():
        assert edited > 0.6 and unlike < 0.3
