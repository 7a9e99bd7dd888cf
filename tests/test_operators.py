"""Operator tests on small rows built here, including odd ones (NULLs, blanks, repeats)."""

from __future__ import annotations

import os
import re
import sys
import tracemalloc

import numpy as np
import pytest

from vecsearch.functions.encoders import HashingEncoder, ModelEncoder, hashing_matrix, token_code, tokenize
from vecsearch.operators import catalog as C
from vecsearch.operators import evaluation as E
from vecsearch.operators import index as I
from vecsearch.operators import knn
from vecsearch.operators.knn import TopK, knn_join
from vecsearch.sources.tables import PRODUCT_COLUMNS
from vecsearch.sources.tsv import read_products_tsv, read_tsv

# The lookup encoder below is defined in this module; ship it to workers by value.
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A hand-sized catalogue: five products (one without any text), two queries and eight
# judgments with case variants, a padded label, a repeat, unknown keys and NULLs.
PRODUCTS = [
    (1, "oak desk", "solid oak desk"),
    (2, "red lamp", None),
    (3, "pine shelf", " "),
    (4, "blue rug", "wool rug"),
    (5, None, None),
]
QUERIES = [(10, "desk", "Desks"), (11, "lamp", "Lamps")]
JUDGMENTS = [
    (100, 10, 1, "Exact"),
    (101, 10, 2, "PARTIAL"),
    (102, 11, 3, "Irrelevant"),
    (103, 11, 1, " exact"),
    (104, 10, 1, "exact"),
    (105, 10, 99, "Exact"),
    (106, 77, 1, "Exact"),
    (107, None, 2, None),
]
# Vectors that stand in for an encoder, looked up by text.
VECTORS = {
    "solid oak desk": (1.0, 0.0),
    "red lamp": (0.6, 0.8),
    " ": (-0.6, 0.8),
    "wool rug": (0.6, -0.8),
    "desk": (1.0, 0.0),
    "lamp": (0.8, 0.6),
}


def lookup_factory():
    table = dict(VECTORS)
    return lambda texts: np.array([table[t] for t in texts], dtype=np.float64)


LOOKUP = ModelEncoder(lookup_factory, "lookup", dim=2)


@pytest.fixture
def catalogue(spark):
    rows = [(pid, name, None, None, desc, None, None, None, None) for pid, name, desc in PRODUCTS]
    schema = ", ".join(
        f"{c} {'BIGINT' if c == 'product_id' else 'FLOAT' if c in ('rating_count', 'average_rating', 'review_count') else 'STRING'}"
        for c in PRODUCT_COLUMNS
    )
    products = spark.createDataFrame(rows, schema)
    queries = spark.createDataFrame(QUERIES, "query_id BIGINT, query STRING, query_class STRING")
    judgments = spark.createDataFrame(JUDGMENTS, "id BIGINT, query_id BIGINT, product_id BIGINT, label STRING")
    return products, queries, judgments


def test_token_codes_match_the_specification():
    assert tokenize("Red RING, Brand#2 café") == ["red", "ring", "brand", "2", "café"]
    assert [token_code(t) for t in tokenize("Red RING, Brand#2 café")] == [
        (186, -1.0), (216, -1.0), (276, 1.0), (269, -1.0), (100, -1.0)
    ]


def test_hashing_encoder_laws():
    texts = ["Accent  Chair!", "accent chair", None, "", "!!!", "café", "café"]
    mat, null = hashing_matrix(texts)
    assert null.tolist() == [False, False, True, False, False, False, False]
    assert np.array_equal(mat[0], mat[1])
    assert not mat[3].any() and not mat[4].any()
    assert not np.array_equal(mat[5], mat[6])
    norms = np.linalg.norm(mat[[0, 1, 5, 6]], axis=1)
    assert np.allclose(norms, 1.0)


def test_encoder_column_is_independent_of_batch_size(spark):
    words = ["lamp", "oak desk", None, "", "Ünïcode wörds 42"] * 7
    df = spark.createDataFrame(list(enumerate(words)), "id INT, t STRING").repartition(3)
    enc = HashingEncoder()
    a = {r.id: r.embedding for r in enc.transform(df, "t", batch_size=1).collect()}
    b = {r.id: r.embedding for r in enc.transform(df, "t").collect()}
    assert a == b
    assert a[2] is None and not any(a[3])


def test_label_grades_ignore_case_not_spaces(spark, catalogue):
    _, _, judgments = catalogue
    grades = {r.id: r.label_score for r in C.graded_judgments(judgments).collect()}
    assert grades == {100: 1.0, 101: 0.75, 102: 0.0, 103: 0.0, 104: 1.0, 105: 1.0, 106: 1.0, 107: 0.0}


def test_judged_pairs_and_metrics_on_the_hand_catalogue(spark, catalogue):
    products, queries, judgments = catalogue
    pairs = C.judged_pairs(judgments, queries, products)
    assert sorted(r.id for r in pairs.collect()) == [100, 101, 102, 103, 104]
    scored = E.with_cosine(E.judged_vectors(judgments, queries, products, LOOKUP))
    cos = {r.id: r.cosine for r in scored.collect()}
    assert cos == pytest.approx({100: 1.0, 101: 0.6, 102: 0.0, 103: 0.8, 104: 1.0})
    m = E.evaluate(scored, with_loss=True).first()
    assert m.cos_sim == pytest.approx(0.68)
    assert m.corr_coef == pytest.approx(0.682400, abs=1e-6)
    assert m.loss == pytest.approx(0.1325)
    assert m.n_pairs == 5


def test_product_vectors_are_not_broadcast_to_judgments(spark, catalogue):
    products, queries, judgments = catalogue
    plan = E.judged_vectors(judgments, queries, products, HashingEncoder())._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[product_id", plan)


def test_query_vectors_are_not_shuffled_for_every_judgment(spark, catalogue):
    products, queries, judgments = catalogue
    plan = E.judged_vectors(judgments, queries, products, HashingEncoder())._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Join [product_id")


def test_correlation_is_null_when_undefined(spark):
    one = spark.createDataFrame([(0.5, 1.0)], "cosine DOUBLE, score DOUBLE")
    flat = spark.createDataFrame([(0.1, 1.0), (0.4, 1.0), (0.9, 1.0)], "cosine DOUBLE, score DOUBLE")
    none = spark.createDataFrame([], "cosine DOUBLE, score DOUBLE")
    assert E.evaluate(one).first().corr_coef is None
    assert E.evaluate(flat).first().corr_coef is None
    row = E.evaluate(none).first()
    assert row.cos_sim is None and row.corr_coef is None and row.n_pairs == 0


def test_missing_or_empty_index_counts_as_absent(spark, catalogue, tmp_dir):
    products, _, _ = catalogue
    path = os.path.join(tmp_dir, "index")
    assert not I.index_exists(spark, path)
    I.append_rows(spark, path, I.index_rows(products, LOOKUP).limit(0), LOOKUP)
    assert not I.index_exists(spark, path)
    assert I.create_or_append(spark, path, products, LOOKUP).count() == 4


def _brute(q_ids, q, p_ids, p, k, exclude_self=False):
    out = {}
    for i, qid in enumerate(q_ids):
        d = ((p - q[i]) ** 2).sum(1)
        order = sorted(range(len(p_ids)), key=lambda j: (np.floor(d[j] * 1e9 + 0.5), p_ids[j]))
        if exclude_self:
            order = [j for j in order if p_ids[j] != qid]
        out[qid] = [(int(p_ids[j]), float(d[j])) for j in order[:k]]
    return out


@pytest.mark.parametrize("partitions", [1, 3])
@pytest.mark.parametrize("blocked", [False, True])
def test_knn_join_equals_brute_force(spark, partitions, blocked):
    rng = np.random.default_rng(3)
    p = rng.normal(size=(60, 8)).astype(np.float32)
    p[10] = p[11] = p[12]
    p[20] = 0.0
    q = np.concatenate([p[:5], rng.normal(size=(5, 8)).astype(np.float32), np.zeros((1, 8), np.float32)])
    p_ids = np.arange(100, 160)
    q_ids = np.arange(11)
    index = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(p_ids, p)], "product_id BIGINT, embedding ARRAY<FLOAT>")
    queries = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(q_ids, q)], "query_id BIGINT, embedding ARRAY<FLOAT>")
    kwargs = {"max_broadcast_bytes": 0, "block_rows": 4} if blocked else {}
    got = knn_join(queries.repartition(partitions), index.repartition(partitions), 7, **kwargs).collect()
    want = _brute(q_ids, q.astype(np.float64), p_ids, p.astype(np.float64), 7)
    by_q = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_q.setdefault(r.query_id, []).append((r.product_id, r.score))
    assert by_q.keys() == want.keys()
    for qid in want:
        assert [x[0] for x in by_q[qid]] == [x[0] for x in want[qid]]
        assert np.allclose([x[1] for x in by_q[qid]], [x[1] for x in want[qid]])


def test_knn_join_per_row_k_and_small_index(spark):
    index = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "product_id BIGINT, embedding ARRAY<FLOAT>")
    queries = spark.createDataFrame(
        [(1, [0.0, 1.0], 0), (2, [0.0, 1.0], None), (3, [1.0, 0.0], 1), (4, None, 3)],
        "query_id BIGINT, embedding ARRAY<FLOAT>, k INT",
    )
    got = sorted((r.query_id, r.rank, r.product_id) for r in knn_join(queries, index, 5, k_col="k").collect())
    assert got == [(2, 1, 1), (2, 2, 2), (3, 1, 2)]


def test_knn_join_rejects_unequal_lengths(spark):
    index = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0, 0.0])], "product_id BIGINT, embedding ARRAY<FLOAT>")
    with pytest.raises(Exception):
        knn_join(index.withColumnRenamed("product_id", "query_id"), index, 1).collect()


def test_tsv_reader_edge_cases(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.tsv")
    lines = ["a\tb\tc\td", "1\ta\t\t1.5", '2\tb\t""\t2', "3\tc\t \t3", "bad\td\tt\toops", "5\te",
             "6\tf\tg\t1\textra", '7\t"36"" desk"\tq\t1', "9.0\th\ti\t1", '10\t"two\nlines"\tq\t1']
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("c", T.StringType()), T.StructField("x", T.FloatType())])
    rows = [tuple(r) for r in read_tsv(spark, path, schema).collect()]
    assert rows == [(1, "a", None, 1.5), (2, "b", None, 2.0), (3, "c", " ", 3.0), (None, "d", "t", None),
                    (5, "e", None, None), (6, "f", "g", 1.0), (7, '36" desk', "q", 1.0), (None, "h", "i", 1.0),
                    (10, "two\nlines", "q", 1.0)]


def test_catalog_merge_is_order_free_and_ignores_late_updates(spark):
    cols = PRODUCT_COLUMNS
    schema = ", ".join(f"{c} {'BIGINT' if c == 'product_id' else 'FLOAT' if c in ('rating_count', 'average_rating', 'review_count') else 'STRING'}" for c in cols)
    products = spark.createDataFrame([(1, "old", None, None, "d1", None, None, None, None)] * 2, schema)
    upd_schema = schema + ", update_id BIGINT, updated_at TIMESTAMP"
    import datetime as dt

    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    ups = spark.createDataFrame([
        (1, "newer", None, None, None, None, None, None, None, 11, t2),
        (1, "late", None, None, "x", None, None, None, None, 10, t1),
        (1, "tie-small", None, None, "y", None, None, None, None, 9, t2),
        (2, "brand new", None, None, "z", None, None, None, None, 12, t1),
        (2, "brand new", None, None, "z", None, None, None, None, 12, t1),
    ], upd_schema)
    merged = {r.product_id: r for r in C.merge_catalog(products, ups).collect()}
    assert merged[1].product_name == "newer" and merged[1].product_description is None
    assert merged[2].update_id == 12
    twice = C.latest_images(C.merge_catalog(products, ups).unionByName(C.update_images(ups)))
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in C.merge_catalog(products, ups).collect())


def test_encoding_after_a_shuffle_adds_no_other(spark, catalogue):
    texts = C.product_texts(catalogue[0])
    count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert count(HashingEncoder().transform(texts, "product_text")) == count(texts)


def test_products_file_binds_columns_by_position(spark, tmp_dir):
    # A made-up file: quoted tab and newline, doubled quotes, an empty field, a short record and a bad number.
    lines = "\t".join(f"h{i}" for i in range(len(PRODUCT_COLUMNS))) + '\n1\tdesk\tDesks\tHome / Desks\t"a ""wide""\tdesk\nof oak"\t\t4\t4.5\tmany\n2\tlamp\n'
    with open(f"{tmp_dir}/products.tsv", "w") as f:
        f.write(lines)
    got = sorted(map(tuple, read_products_tsv(spark, f"{tmp_dir}/products.tsv").collect()))
    assert got == [(1, "desk", "Desks", "Home / Desks", 'a "wide"\tdesk\nof oak', None, 4.0, 4.5, None), (2, "lamp", *[None] * 7)]


def test_queries_of_a_search_are_held_once_in_single_precision():
    queries = np.random.default_rng(1).normal(size=(2000, 64)).astype(np.float32)
    found = TopK(np.arange(2000), queries, np.full(2000, 5))
    assert np.shares_memory(found.q_mat, queries) and found.q_mat.dtype == np.float32


def test_few_rows_of_an_index_need_their_exact_distance(monkeypatch):
    rng, exact, seen = np.random.default_rng(3), knn.exact_sq_l2, []
    queries, rows = rng.normal(size=(40, 16)), rng.normal(size=(20_000, 16))
    monkeypatch.setattr(knn, "exact_sq_l2", lambda a, b, ia, ib: seen.append(len(ia)) or exact(a, b, ia, ib))
    found = TopK(np.arange(40), queries, np.full(40, 5))
    for at in range(0, 20_000, 200):
        found.add(np.arange(at, at + 200), rows[at:at + 200])
    nearest = np.argsort(((queries[:, None] - rows) ** 2).sum(-1), axis=1)[:, :5]
    assert (found.best[0][1].reshape(40, 5) == nearest).all()
    assert sum(seen) < 40 * 5 * 20  # of 100 batches


def test_short_queries_skip_rows_that_cannot_be_near(monkeypatch):
    rng, meet, met = np.random.default_rng(6), knn.IndexRows.candidates, []
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 500, n))
    lengths = rng.permutation(np.r_[rng.integers(2, 9, 5_000), rng.integers(60, 120, 15_000)])
    queries, rows = (hashing_matrix([text(n) for n in sizes])[0] for sizes in (rng.integers(1, 5, 200), lengths))
    ids, ks = np.arange(200), rng.integers(1, 12, 200)
    monkeypatch.setattr(knn.IndexRows, "candidates", lambda self, q_ids, *rest: met.append(len(q_ids) * len(self.ids)) or meet(self, q_ids, *rest))
    found = []
    for kind in (knn.NearestRows, TopK):
        met.clear()
        best = kind(ids, queries, ks)
        for at in range(0, 20_000, 10_000):
            best.add(np.arange(at, at + 10_000), rows[at:at + 10_000])
        found.append((sorted(row for b in best.batches() for row in zip(*b.to_pydict().values())), sum(met)))
    assert found[0][0] == found[1][0]
    assert found[0][1] < found[1][1] * 0.7


def test_codes_of_many_tokens_are_let_go():
    from vecsearch.functions import encoders

    hashing_matrix([" ".join(f"t{i}" for i in range(600_000))], 48)
    hashing_matrix(["one two"], 48)
    assert set(encoders._CODE_CACHE[48]) == {"one", "two"}
