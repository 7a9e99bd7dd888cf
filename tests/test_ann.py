"""Approximate search: recall against exact search, full probes, centroid conditions,
appends with fixed centroids and near-duplicate recall against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from vecsearch.operators.knn import knn_join
from vecsearch.plans import search


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """Keep small shuffles apart: merged into one partition they would hide keys that
    hash differently on the two sides of a join of blocks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def recall(approx, exact, qcol, ncol):
    ex = {}
    for r in exact.collect():
        ex.setdefault(r[qcol], []).append(r.score)
    got = {}
    for r in approx.collect():
        got.setdefault(r[qcol], []).append(r.score)
    vals = []
    for q, scores in ex.items():
        kth = max(scores)
        hits = sum(1 for s in got.get(q, []) if s <= kth + 1e-9)
        vals.append(hits / len(scores))
        assert len(got.get(q, [])) == len(scores)
    return float(np.mean(vals))


def test_blocked_exact_search_equals_brute_force(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    names = dict(query_id="vec_id", index_id="vec_id", out_index_id="neighbor_id")
    blocked = knn_join(emb, emb, 5, max_broadcast_bytes=0, block_rows=90, **names)
    assert sorted(map(tuple, blocked.collect())) == sorted(map(tuple, knn_join(emb, emb, 5, **names).collect()))
    # no vector is copied for the blocks of the other side
    assert "explode" not in blocked._jdf.queryExecution().optimizedPlan().toString()
