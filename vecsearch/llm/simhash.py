"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its word shingles' 64-bit hashes
have it set. Two documents are linked when their fingerprints differ in at most ``max_bits``.

Pigeonhole search: cut the 64 bits into ``blocks``. Close fingerprints agree on all but at
most ``max_bits`` blocks, so they share a key made of the other blocks. Equal fingerprints
are merged first, and the free bits of a key bound how many different fingerprints can share
it, so no group grows with the corpus whatever the number of copies. Every candidate's
distance is checked. A group gives one row per fingerprint, never its pairs.

Null texts count as empty; texts without words have fingerprint 0 and are linked like any
other. Rows with one id are one document. A row without an id gets the smallest id linked to
it, or null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.skew import join_groups
from vecsearch.operators.components import connected_components
from vecsearch.session import scratch_dir, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCKS = 7
HASH_CHUNK = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer (words are lower-cased in A-Z only)."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(min(shingle_words, len(words))))))
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    counts = np.zeros(64, np.int64)
    for lo in range(0, n, HASH_CHUNK):
        part = np.fromiter(hashes, ">u8", min(HASH_CHUNK, n - lo))
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint BIGINT)`` for every row."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def kernel(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    return docs.select(id_col, text).mapInArrow(kernel, f"`{id_col}` {kind}, fingerprint BIGINT")


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """For each choice of ``max_bits`` blocks to leave out, the bits of the others (signed)."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def group_labels(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Position of the first member reachable from each fingerprint over links of ``max_bits``."""
    label = np.arange(len(prints))
    if len(prints) < 200:
        distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
        a, b = np.nonzero(distance <= max_bits)
    else:  # look every neighbour up instead of comparing all pairs
        order = np.argsort(prints)
        differing = np.bitwise_or.reduce(prints ^ prints[0])
        bits = [np.uint64(1 << i) for i in range(64) if int(differing) >> i & 1]
        ends = []
        for n in range(1, max_bits + 1):
            for chosen in combinations(bits, n):
                near = prints ^ np.bitwise_or.reduce(np.array(chosen, np.uint64))
                at = np.minimum(np.searchsorted(prints, near, sorter=order), len(prints) - 1)
                hit = np.nonzero(prints[order[at]] == near)[0]
                ends.append((hit, order[at[hit]]))
        a, b = (np.concatenate(x) for x in zip(*ends)) if ends else (label[:0], label[:0])
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_copies(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint BIGINT, component_id)`` for every row; ``component_id`` is the
    smallest id reachable over links, the row's own included."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words=shingle_words, id_col=id_col, text=text).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first"), F.count("*").alias("equal")).where(F.col("first").isNotNull())
    masks = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m).cast("bigint").alias("mask")) for i, m in enumerate(block_masks(blocks, max_bits))))
    keyed = distinct.withColumn("m", F.explode(masks)).select(
        F.col("m.i").alias("i"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("shared"), "fingerprint", "first")
    groups = keyed.groupBy("i", "shared").agg(F.collect_list(F.struct("fingerprint", "first")).alias("members"))
    groups = groups.where(F.size("members") > 1).select("members.fingerprint", "members.first")

    def kernel(batches):
        for batch in batches:
            for prints, firsts in zip(batch.column(0), batch.column(1)):
                first = firsts.values.to_numpy(zero_copy_only=False)
                label = group_labels(prints.values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits)
                linked = label != np.arange(len(label))
                yield pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[label[linked]])], ["a", "b"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = connected_components(groups.mapInArrow(kernel, f"a {kind}, b {kind}"))
    classes = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", "equal", F.coalesce("component", "first").alias("component_id"))
    return join_groups(rows, classes, "fingerprint", "equal").select(id_col, "fingerprint", "component_id")
