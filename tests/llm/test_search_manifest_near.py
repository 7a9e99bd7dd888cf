"""Keyword search, Merkle manifest and near duplicates against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vecsearch.llm import bbit_minhash, lexical_search, merkle

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


# ------------------------------------------------------------------------------ keyword search


def best_documents(texts, items, k):
    bags = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in texts.items()}
    length = {i: sum(b.values()) for i, b in bags.items()}
    n_docs, n_all = sum(1 for n in length.values() if n), sum(length.values())
    held = Counter(t for b in bags.values() for t in b)
    rows = set()
    for item, text in items.items():
        scores = []
        for i, bag in bags.items():
            m = 25 + 75 * length[i] * n_docs // max(1, n_all)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)))
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


# Made-up items: repeated terms, other case, no terms, null, and terms that no document has.
ITEMS = {1: "Harbour harbour TIDE", 2: "one", 3: " ,. ", 4: None, 5: "unseen", 6: "écrit 日本語 and the boats", 7: "two\tspaces X"}


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_search_equals_scoring_every_document(spark, docs, texts, block_bytes):
    items = spark.createDataFrame(list(ITEMS.items()), "item_id BIGINT, text STRING")
    found = lexical_search.rank_documents(docs, items, 3, block_bytes=block_bytes).collect()
    assert {tuple(r) for r in found} == best_documents(texts, ITEMS, 3)
    assert len(found) == len(set(found))


def test_search_ranks_repeated_rows_and_needs_no_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "harbour")], "item_id BIGINT, text STRING")
    twice = docs.where("doc_id = 4").union(docs.where("doc_id = 4"))
    assert [r["doc_id"] for r in lexical_search.rank_documents(twice.union(docs.where("doc_id = 3")), items).collect()] == [4, 4]
    assert lexical_search.rank_documents(no_docs, items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0


# ------------------------------------------------------------------------------ Merkle manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block_bits", [1, 3, 12])
def test_manifest_equals_hashing_level_by_level(spark, block_bits):
    rows = [(i, None if i % 5 == 0 else "en" if i % 3 else "é") for i in range(1, 40)] + [(7, "en"), (None, "en")]
    table = spark.createDataFrame(rows, "doc_id BIGINT, lang STRING").repartition(4)
    checked = merkle.check_proofs(merkle.manifest(table, merkle.leaf_hash("doc_id", "lang"), block_bits=block_bits)).collect()

    def leaf(*values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {g: root_of([leaf(*r) for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0]))])
              for g in (None, "en", "é")}
    assert len(checked) == len(rows) and all(r["verified"] for r in checked)
    assert {r["root"] for r in checked} == {root_of(list(groups.values()))}
    assert {r["subroot"] for r in checked} == set(groups.values())


def test_changed_rows_fail_and_an_empty_table_has_no_proofs(spark, docs, no_docs):
    proofs = merkle.manifest(docs, merkle.leaf_hash("doc_id", "text"), carry={"other": merkle.leaf_hash("doc_id", F.concat("text", F.lit("!")))})
    failed = merkle.check_proofs(proofs, "other").where("NOT verified").select("doc_id").collect()
    assert {r["doc_id"] for r in failed} == {r["doc_id"] for r in docs.where("text IS NOT NULL").select("doc_id").collect()}
    assert merkle.check_proofs(merkle.manifest(no_docs, merkle.leaf_hash("text"))).count() == 0


# ------------------------------------------------------------------------------ near duplicates


def components(texts, percent):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
    return {(i, len(sets[i]), g) for i, g in group.items()}


def edited_copies(n, seed):
    """Made-up texts: copies of a few originals with some words replaced."""
    rng = random.Random(seed)
    originals = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(5)]
    texts = {}
    for i in range(n):
        words = list(rng.choice(originals))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
        texts[i + 100] = " ".join(words)
    return texts


def test_near_copies_equal_comparing_all_pairs(spark, docs, texts, monkeypatch):
    given = texts | edited_copies(150, 1) | {300: texts[6].upper(), 301: " ".join(texts[6].split())}
    table = spark.createDataFrame(list(given.items()), "doc_id BIGINT, text STRING").repartition(3)
    expected = components(given, 85)
    assert {tuple(r) for r in bbit_minhash.near_copies(table).collect()} == expected
    monkeypatch.setattr(bbit_minhash, "BLOCK_SIGNATURES", 10)
    monkeypatch.setattr(bbit_minhash, "BLOCK_DOCUMENTS", 7)
    assert {tuple(r) for r in bbit_minhash.near_copies(table).collect()} == expected


def test_near_copies_of_rows_without_id_and_of_no_rows(spark, no_docs):
    rows = [(None, "a b c d e f"), (5, "A b c d e f"), (5, "A b c d e f"), (None, "alone"), (9, None)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = sorted(map(str, (tuple(r) for r in bbit_minhash.near_copies(table).collect())))
    assert found == sorted(map(str, [(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 1, None), (9, 0, 9)]))
    assert bbit_minhash.near_copies(no_docs).count() == 0


def test_band_keys_of_all_documents_are_not_broadcast(spark):
    classes = spark.range(50).selectExpr("id AS node", "array(id, id + 1) AS bands", "CAST('x' AS BINARY) AS signature")
    plan = bbit_minhash.candidate_links(classes, 85)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[band", plan)


def test_estimate_corrects_for_bits_that_agree_by_chance():
    import numpy as np

    rng = np.random.default_rng(2)
    a = np.unique(rng.integers(0, 2**64, 3000, np.uint64))
    signatures = np.array([np.frombuffer(bbit_minhash.low_bits(bbit_minhash.minima(s)), np.uint64) for s in (a, a, a[:1500], a[1500:])])
    likeness = bbit_minhash.estimate(signatures, signatures)
    assert likeness[0, 1] == 1 and abs(likeness[0, 2] - 0.5) < 0.2 and abs(likeness[2, 3]) < 0.15
