"""Keyword and hybrid search, replayed requests and models with a supplied encoder."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from support import assert_same_rows, duck
from vecsearch.functions.encoders import HashingEncoder
from vecsearch.operators import index as I
from vecsearch.operators import knn
from vecsearch.operators.catalog import UPSERT_COLUMNS
from vecsearch.operators.keywords import BestTexts, keyword_search
from vecsearch.operators.knn import tie_key
from vecsearch.plans import relevance_sql, search
from vecsearch.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hybrid_search_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(search.hybrid_search(spark, folder).collect(), duck(folder).execute(relevance_sql.HYBRID_SEARCH).fetchall())


def test_keyword_search_prefers_rare_words_and_short_texts(spark):
    texts = spark.createDataFrame([(1, "red chair"), (2, "red chair with a tall back"), (3, "red Zorvex chair"), (4, ""), (5, "lamp")],
                                  "product_id BIGINT, product_text STRING")
    queries = spark.createDataFrame([(1, "ZORVEX chair"), (2, "chair chair"), (3, None), (4, "sofa"), (5, "!")], "query_id BIGINT, query STRING")
    found = {(r.query_id, r["rank"]): r.product_id for r in keyword_search(queries, texts, 10).collect()}
    assert found == {(1, 1): 3, (1, 2): 1, (1, 3): 2, (2, 1): 1, (2, 2): 3, (2, 3): 2}
    assert keyword_search(queries, texts.limit(0), 10).count() == 0


def test_only_the_best_of_many_matches_are_kept():
    texts = pa.array([["chair"] * (i % 5 + 1) + ["lamp"] * (i % 5 == 0) for i in range(400)])
    best = BestTexts([np.array([0]), np.array([0, 1])], pa.array(["chair", "lamp"]), np.array([1.0, 9.0]), 3.0, 3)
    for at in (0, 200):
        best.add(np.arange(at, at + 200), texts.slice(at, 200))
    query, found, score = next(best.rows())
    assert query.tolist() == [0, 0, 0, 1, 1, 1] and found.tolist() == [4, 9, 14, 0, 5, 10]
    assert score[0] == pytest.approx(2.2 * 5 / (5 + 0.3 + 0.9 * 5 / 3))


def test_large_searches_return_rows_from_few_tasks(spark, monkeypatch):
    index = spark.range(100).selectExpr("id AS nid", "array(float(id), 0f) AS nvec").repartition(60)
    queries = spark.createDataFrame([(7, [7.0, 0.0], 90)], "qid BIGINT, qvec ARRAY<FLOAT>, qk INT")
    monkeypatch.setattr(knn, "MAX_CANDIDATES", 100)
    found = knn._broadcast_candidates(queries, index, False)
    assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism < 60
    assert found.count() == 100


def standing_at(at, products, updates, removals):
    """Texts and update ids of the products as they stood at one moment."""
    current = {p.product_id: (None, None, p) for p in products}
    for u in sorted(updates, key=lambda u: (u.updated_at, u.update_id)):
        if u.updated_at <= at:
            current[u.product_id] = u.updated_at, u.update_id, u
    for r in removals:
        since = current.get(r.product_id, (at,))[0]
        if r.removed_at <= at and (since is None or r.removed_at >= since):
            current.pop(r.product_id, None)
    texts = {i: (u, p.product_description if p.product_description is not None else p.product_name) for i, (_, u, p) in current.items()}
    return {i: x for i, x in texts.items() if x[1] is not None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_matches_the_catalogue_of_each_moment(spark, folder, request):
    folder = request.getfixturevalue(folder)
    feeds = [read(spark, folder).collect() for read in (tables.products, tables.catalog_updates, tables.catalog_removals)]
    requests = {r.request_id: r for r in tables.requests(spark, folder).collect()}
    found: dict = {}
    for r in search.request_replay_job(spark, folder).orderBy("request_id", "rank").collect():
        found.setdefault(r.request_id, []).append((r["rank"], r.product_id, r.update_id, pytest.approx(r.score)))
    assert set(found) == {i for i, r in requests.items() if r.query is not None and (r.k is None or r.k > 0)}
    encoder = HashingEncoder()
    vectors: dict = {}
    for i in sorted(found)[::101]:
        r = requests[i]
        standing = standing_at(r.requested_at, *feeds)
        new = list({t for _, t in standing.values()} - vectors.keys())
        vectors.update(zip(new, encoder.matrix(new)[0]) if new else ())
        ids = np.array(sorted(standing))
        far = ((np.stack([vectors[standing[p][1]] for p in ids]) - encoder.matrix([r.query])[0]) ** 2).sum(1)
        best = np.lexsort((ids, tie_key(far)))[:5 if r.k is None else r.k]
        assert [(n, ids[b], standing[ids[b]][0], far[b]) for n, b in enumerate(best, 1)] == found[i]


UPSERTS = ", ".join(f"{c} {t}" for c, t in zip(UPSERT_COLUMNS, ["BIGINT", *["STRING"] * 5, *["FLOAT"] * 3, "TIMESTAMP", "BIGINT"]))
