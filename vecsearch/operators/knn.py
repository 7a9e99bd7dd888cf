"""Exact k-nearest-neighbour join by squared Euclidean distance.

Plan. The index (the big side) is never shuffled. The query vectors are counted, checked
against a byte bound and broadcast as one float32 block; each index partition runs
``mapInArrow`` with a NumPy kernel that multiplies its Arrow batches against the block and
keeps a running top-k per query. Only ``partitions x queries x k`` candidate rows leave
the tasks; a window over ``query id`` then takes the final top-k. When the query block is
over the bound, both sides are packed into blocks, one row each, and every pair of blocks
meets in a cross join of these rows. Queries with few values, as short texts have, skip
blocks of index rows whose largest values show that none can be near.

Scores are exact: the matrix product only selects candidates (with a margin), and every
kept distance is recomputed as a sum of squared differences in doubles. Ties are decided
on the score rounded to 9 decimals, then on the smaller id; the rounded key is computed
once in the kernel and reused by the merge, so the local cut and the final cut agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsearch.functions.encoders import from_list_array
from vecsearch.session import scratch_dir, ship_package

DEFAULT_K = 5
TIE_DECIMALS = 9
CANDIDATE_MARGIN = 1e-6
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: Vectors that a task reads of either side where both are too big to broadcast.
PART_BYTES = 128 * 1024 * 1024
#: Rows that the tasks of a search return together at most, unless there are fewer than two tasks a core.
MAX_CANDIDATES = 50_000_000
QUERY_CHUNK = 512
ROW_CHUNK = 8192
PAIR_CHUNK = 16384
#: A vector counts as sparse if at most one in this many of its values is not zero.
SPARSE_SHARE = 24
#: For queries with few values: rows of a block, of the first block, pairs compared at once, and the largest k.
SHORT_ROWS, FIRST_ROWS, SHORT_PAIRS, SHORT_K = 512, 4096, 1 << 18, 1000

CANDIDATE_SCHEMA = "qid BIGINT, nid BIGINT, score DOUBLE, tie BIGINT"


def tie_key(score: np.ndarray, decimals: int | None = TIE_DECIMALS) -> np.ndarray:
    """Score rounded half-up to ``decimals`` places, as an integer; ``None`` keeps every bit
    (a non-negative double's bit pattern orders like its value)."""
    if decimals is None:
        return np.ascontiguousarray(score, dtype=np.float64).view(np.int64)
    return np.floor(score * 10.0**decimals + 0.5).astype(np.int64)


def exact_sq_l2(a: np.ndarray, b: np.ndarray, ia: np.ndarray, ib: np.ndarray) -> np.ndarray:
    """Squared L2 distance of the row pairs ``(a[ia[j]], b[ib[j]])``, in doubles."""
    out = np.empty(len(ia), dtype=np.float64)
    for s in range(0, len(ia), PAIR_CHUNK):
        d = np.subtract(a[ia[s : s + PAIR_CHUNK]], b[ib[s : s + PAIR_CHUNK]], dtype=np.float64)
        out[s : s + PAIR_CHUNK] = np.einsum("ij,ij->i", d, d)
    return out


def single_slack(norm: np.ndarray, p_norm: float, dim: int) -> np.ndarray:
    """How far two half distances in single precision can be off together, for vectors of these squared lengths."""
    longest = np.sqrt(p_norm)
    return 2 * (dim + 8) * np.finfo(np.float32).eps * longest * (np.sqrt(norm) + longest)


def kth_score(best: tuple, ks: np.ndarray) -> np.ndarray:
    """Score of each query's k-th best row, infinite where it has fewer; ``best`` is sorted by query."""
    counts = np.bincount(best[0], minlength=len(ks))
    far = np.full(len(ks), np.inf)
    full = (counts >= ks) & (counts > 0)
    far[full] = best[2][np.cumsum(counts)[full] - 1]
    return far


def dot_products(q: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """``q @ turned`` in single precision. A row with few values, as a short text has, visits only these."""
    out = np.empty((len(q), turned.shape[1]), np.float32)
    row, at = np.nonzero(q)
    ends = np.searchsorted(row, np.arange(len(q) + 1))
    many = np.diff(ends) * SPARSE_SHARE > q.shape[1]
    if many.any():
        out[many] = q[many].astype(np.float32, copy=False) @ turned
    for i in np.flatnonzero(~many):
        used = at[ends[i]:ends[i + 1]]
        np.dot(q[i, used].astype(np.float32, copy=False), turned[used], out=out[i])
    return out


class IndexRows:
    """Index rows that many queries are compared with."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray):
        self.ids, self.mat = ids, mat
        norm = np.einsum("ij,ij->i", mat, mat)
        self.longest = norm.max()
        self.half, self.turned = (norm / 2).astype(np.float32), np.ascontiguousarray(mat.T, dtype=np.float32)

    def candidates(self, q_ids: np.ndarray, q: np.ndarray, norm: np.ndarray, far: np.ndarray, ks: np.ndarray,
                   exclude_self: bool, dots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)``: rows that may be among a query's k best, given the score ``far`` of its
        k-th best so far; ``norm`` holds the queries' squared lengths and ``dots``, if known, their products
        with the rows."""
        # half the squared distance, less the query's own part
        d = self.half - (dot_products(q, self.turned) if dots is None else dots)
        if exclude_self:
            own = np.flatnonzero(np.isin(self.ids, q_ids))
            qi, bj = np.nonzero(q_ids[:, None] == self.ids[own])
            d[qi, own[bj]] = np.inf
        limit = (far - norm) / 2
        new = np.flatnonzero(np.isinf(limit))
        if len(new):
            last = np.clip(ks[new], 1, len(self.ids)) - 1
            limit[new] = np.partition(d[new], np.unique(last), axis=1)[np.arange(len(new)), last]
        limit += single_slack(norm, self.longest, q.shape[1]) + CANDIDATE_MARGIN
        near = np.flatnonzero(d <= np.minimum(limit, np.finfo(np.float32).max).astype(np.float32)[:, None])
        qi, bj = np.divmod(near, len(self.ids))
        return qi, bj, exact_sq_l2(q, self.mat, qi, bj)


class TopK:
    """Running top-k of a fixed block of queries over a stream of index batches.

    Distances in single precision select the candidates: rows that may be as near as a query's k-th
    best so far. Only their distances are then computed in doubles."""

    def __init__(self, q_ids: np.ndarray, q_mat: np.ndarray, q_k: np.ndarray, exclude_self: bool = False,
                 tie_decimals: int | None = TIE_DECIMALS):
        self.tie_decimals = tie_decimals
        if (q_k[1:] < q_k[:-1]).any():
            order = np.argsort(q_k, kind="stable")
            q_ids, q_mat, q_k = q_ids[order], q_mat[order], q_k[order]
        # Kept as given and widened to doubles by the chunk: a worker holds single-precision queries once.
        self.q_ids, self.q_mat, self.q_k = q_ids, q_mat, q_k.astype(np.int64)
        self.dim = self.q_mat.shape[1] if self.q_mat.ndim == 2 else 0
        self.exclude_self = exclude_self
        n = len(self.q_ids)
        self.chunks = [(lo, min(lo + QUERY_CHUNK, n)) for lo in range(0, n, QUERY_CHUNK)]
        self.best: list[tuple | None] = [None] * len(self.chunks)
        self.norm = np.concatenate([np.einsum("ij,ij->i", q, q) for q in (q_mat[lo:hi].astype(np.float64) for lo, hi in self.chunks)] or [np.empty(0)])
        self.far = np.full(n, np.inf)

    def add(self, p_ids: np.ndarray, p_mat: np.ndarray) -> None:
        if len(p_ids) == 0 or len(self.q_ids) == 0:
            return
        if p_mat.shape[1] != self.dim:
            raise ValueError(f"index vectors have {p_mat.shape[1]} values, queries {self.dim}")
        for at in range(0, len(p_ids), ROW_CHUNK):
            self._add(p_ids[at:at + ROW_CHUNK], p_mat[at:at + ROW_CHUNK])

    def _add(self, p_ids: np.ndarray, p_mat: np.ndarray) -> None:
        rows = IndexRows(p_ids, p_mat)
        for c, (lo, hi) in enumerate(self.chunks):
            ks = self.q_k[lo:hi]
            if ks.max() <= 0:
                continue
            qi, bj, score = rows.candidates(self.q_ids[lo:hi], self.q_mat[lo:hi], self.norm[lo:hi], self.far[lo:hi], ks, self.exclude_self)
            if len(qi) == 0:
                continue
            cand = (qi, p_ids[bj], score, tie_key(score, self.tie_decimals))
            prev = self.best[c]
            if prev is not None:
                cand = tuple(np.concatenate([x, y]) for x, y in zip(prev, cand))
            self.best[c] = self._cut(cand, ks)
            self.far[lo:hi] = kth_score(self.best[c], ks)

    @staticmethod
    def _cut(cand: tuple, ks: np.ndarray) -> tuple:
        qi, nid, score, tie = cand
        order = np.lexsort((nid, tie, qi))
        qi, nid, score, tie = qi[order], nid[order], score[order], tie[order]
        if len(qi) == 0:
            return qi, nid, score, tie
        start = np.r_[0, np.nonzero(np.diff(qi))[0] + 1]
        group = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(qi)]))
        rank = np.arange(len(qi)) - start[group]
        keep = rank < ks[qi]
        return qi[keep], nid[keep], score[keep], tie[keep]

    def batches(self):
        for c, (lo, _hi) in enumerate(self.chunks):
            best = self.best[c]
            if best is None or len(best[0]) == 0:
                continue
            qi, nid, score, tie = best
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.q_ids[lo:][qi]), pa.array(nid), pa.array(score), pa.array(tie)],
                names=["qid", "nid", "score", "tie"],
            )


class HeldRows:
    """The best rows of each query so far, where any of the queries can meet a block of rows."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray, ks: np.ndarray, exclude_self: bool):
        self.ids, self.mat, self.ks, self.exclude_self = ids, mat, ks.astype(np.int64), exclude_self
        self.norm = np.einsum("ij,ij->i", mat, mat, dtype=np.float64)
        # The best rows of a query stand side by side, from its place in ``start``.
        self.start = np.cumsum(self.ks) - self.ks
        self.held, self.far = np.zeros(len(ids), np.int64), np.full(len(ids), np.inf)
        total = int(self.ks.sum())
        self.found, self.score, self.tie = np.empty(total, np.int64), np.empty(total), np.empty(total, np.int64)

    def _held(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``queries`` and places of the rows that these queries hold."""
        n = self.held[queries]
        turn = np.repeat(np.arange(len(queries)), n)
        return turn, self.start[queries][turn] + np.arange(len(turn)) - (np.cumsum(n) - n)[turn]

    def _meet(self, queries: np.ndarray, rows: IndexRows, dots: np.ndarray | None = None) -> None:
        qi, row, score = rows.candidates(self.ids[queries], self.mat[queries], self.norm[queries], self.far[queries], self.ks[queries],
                                         self.exclude_self, dots)
        if len(qi) == 0:
            return
        changed, qi = np.unique(qi, return_inverse=True)
        queries = queries[changed]
        turn, place = self._held(queries)
        both = (turn, self.found[place], self.score[place], self.tie[place]), (qi, rows.ids[row], score, tie_key(score))
        best = TopK._cut(tuple(np.concatenate(x) for x in zip(*both)), self.ks[queries])
        self.held[queries] = np.bincount(best[0], minlength=len(queries))
        self.far[queries] = kth_score(best, self.ks[queries])
        _, place = self._held(queries)
        self.found[place], self.score[place], self.tie[place] = best[1:]

    @property
    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        query, place = self._held(np.arange(len(self.ids)))
        return query, self.found[place], self.score[place], self.tie[place]

    def batches(self):
        query, found, score, tie = self.best
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(found), pa.array(score), pa.array(tie)],
                                             names=["qid", "nid", "score", "tie"])


class ShortTopK(HeldRows):
    """Running top-k of queries with few values that are not zero, as short texts have.

    Rows are met in blocks of similar texts, the shortest first. The largest values of a block bound how
    near any of its rows can be to a query, so most queries skip most blocks."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray, ks: np.ndarray, exclude_self: bool = False):
        order = np.argsort(np.count_nonzero(mat, axis=1), kind="stable")
        super().__init__(ids[order], mat[order], ks[order], exclude_self)
        row, at = np.nonzero(self.mat)
        self.used = np.bincount(row, minlength=len(ids))
        turn = np.arange(len(row)) - (np.cumsum(self.used) - self.used)[row]
        shape = len(ids), int(self.used.max(initial=0))
        self.at, self.value = np.zeros(shape, np.int16 if mat.shape[1] < 1 << 15 else np.int64), np.zeros(shape, np.float32)
        self.at[row, turn], self.value[row, turn] = at, self.mat[row, at]

    def add(self, ids: np.ndarray, mat: np.ndarray) -> None:
        order = np.argsort(np.count_nonzero(mat, axis=1), kind="stable")
        # Queries that hold too few rows yet meet many at once, so that rows without any of their words don't count.
        first = FIRST_ROWS if np.isinf(self.far).any() else SHORT_ROWS
        starts = np.r_[0, np.arange(first, len(ids), SHORT_ROWS)]
        sorted_rows = mat[order]
        high = np.maximum(np.maximum.reduceat(sorted_rows, starts), 0).T.astype(np.float32)
        low = np.minimum(np.minimum.reduceat(sorted_rows, starts), 0).T.astype(np.float32)
        most = self._products(slice(None), high, low)
        for b, (at, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            rows, step = IndexRows(ids[order[at:end]], sorted_rows[at:end]), max(1, SHORT_PAIRS // (end - at))
            slack = single_slack(self.norm, rows.longest, mat.shape[1]) + CANDIDATE_MARGIN
            near = np.flatnonzero(rows.half.min() - most[:, b] <= (self.far - self.norm) / 2 + slack)
            for lo in range(0, len(near), step):
                some = near[lo:lo + step]
                self._meet(some, rows, self._products(some, rows.turned))

    def _products(self, queries, turned: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
        """Products of queries with the columns of ``turned``; with ``low``, negative values meet that instead."""
        at, value = self.at[queries], self.value[queries]
        out = np.zeros((len(at), turned.shape[1]), np.float32)
        for j in range(int(self.used[queries].max(initial=0))):
            if low is None:
                out += turned[at[:, j]] * value[:, j, None]
            else:
                out += np.where(value[:, j, None] > 0, turned[at[:, j]], low[at[:, j]]) * value[:, j, None]
        return out


class NearestRows:
    """Running top-k of queries of any kind: those with few values skip what can't be near them."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray, ks: np.ndarray, exclude_self: bool = False):
        few = np.concatenate([np.count_nonzero(mat[lo:lo + ROW_CHUNK], axis=1) for lo in range(0, len(mat), ROW_CHUNK)] or [np.empty(0)])
        short = (few * SPARSE_SHARE <= mat.shape[1]) & (ks <= SHORT_K)
        self.dim = mat.shape[1]
        self.parts = [kind(ids[rows], mat[rows], ks[rows], exclude_self) for kind, rows in ((ShortTopK, short), (TopK, ~short)) if rows.any()]

    def add(self, ids: np.ndarray, mat: np.ndarray) -> None:
        if len(ids) and mat.shape[1] != self.dim:
            raise ValueError(f"index vectors have {mat.shape[1]} values, queries {self.dim}")
        for part in self.parts if len(ids) else []:
            part.add(ids, mat)

    def batches(self):
        for part in self.parts:
            yield from part.batches()


def _prepare_queries(queries: DataFrame, query_id: str, query_vec: str, k: int, k_col: str | None) -> DataFrame:
    kcol = F.coalesce(F.col(k_col).cast("int"), F.lit(k)) if k_col else F.lit(k)
    return queries.select(
        F.col(query_id).cast("bigint").alias("qid"),
        F.col(query_vec).alias("qvec"),
        kcol.alias("qk"),
    ).where(F.col("qvec").isNotNull() & (F.col("qk") > 0))


def _prepare_index(index: DataFrame, index_id: str, index_vec: str) -> DataFrame:
    return index.select(F.col(index_id).cast("bigint").alias("nid"), F.col(index_vec).alias("nvec")).where(
        F.col("nvec").isNotNull()
    )


def _spread(df: DataFrame) -> DataFrame:
    """Give a small scan at least one partition per core, so the kernel runs in parallel."""
    from vecsearch.session import spread

    return spread(df)


def _merge(cands: DataFrame, k: int, k_col_present: bool, qk: DataFrame | None, id_name: str, qid_name: str) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("tie", "nid")
    ranked = cands.withColumn("rank", F.row_number().over(w))
    if k_col_present and qk is not None:
        ranked = ranked.join(qk, "qid").where(F.col("rank") <= F.col("qk")).drop("qk")
    else:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(
        F.col("qid").alias(qid_name),
        F.col("rank").cast("int").alias("rank"),
        F.col("nid").alias(id_name),
        F.col("score"),
    )


def knn_join(
    queries: DataFrame,
    index: DataFrame,
    k: int = DEFAULT_K,
    *,
    query_id: str = "query_id",
    index_id: str = "product_id",
    query_vec: str = "embedding",
    index_vec: str = "embedding",
    k_col: str | None = None,
    exclude_self: bool = False,
    out_query_id: str | None = None,
    out_index_id: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_rows: int = 4096,
) -> DataFrame:
    """For every query row with a vector, its ``k`` nearest index rows.

    Returns ``(query id, rank INT, index id, score DOUBLE)``; ``k_col`` gives each query its
    own k (NULL means ``k``; 0 or less gives no rows). ``exclude_self`` drops the pair of a
    row with itself, for a self-join of a table with its own vectors.
    """
    spark = queries.sparkSession
    ship_package(spark)
    out_q = out_query_id or query_id
    out_n = out_index_id or index_id
    path = scratch_dir(spark, "knn-queries")
    _prepare_queries(queries, query_id, query_vec, k, k_col).write.parquet(path)
    q = spark.read.parquet(path)
    idx = _prepare_index(index, index_id, index_vec)
    qk = q.select("qid", "qk") if k_col else None

    stats = q.agg(F.count("*").alias("n"), F.max(F.size("qvec")).alias("d"), F.max("qk").alias("kmax")).first()
    n_q, dim = int(stats["n"]), int(stats["d"] or 0)
    if n_q == 0:
        return _merge(spark.createDataFrame([], CANDIDATE_SCHEMA), k, bool(k_col), qk, out_n, out_q)
    if n_q * max(dim, 1) * 4 <= max_broadcast_bytes:
        cands = _broadcast_candidates(q, idx, exclude_self)
    else:
        cands = _blocked_candidates(q, idx, exclude_self, block_rows)
    return _merge(cands, k, bool(k_col), qk, out_n, out_q)


def _broadcast_candidates(q: DataFrame, idx: DataFrame, exclude_self: bool) -> DataFrame:
    spark = q.sparkSession
    table = q.toArrow()
    q_ids = table.column("qid").to_numpy()
    q_mat, _ = from_list_array(table.column("qvec"))
    q_k = table.column("qk").to_numpy()
    payload = spark.sparkContext.broadcast((q_ids, q_mat.astype(np.float32), q_k))

    def kernel(batches):
        ids, mat, ks = payload.value
        acc = NearestRows(ids, mat, ks, exclude_self)
        for batch in batches:
            p_mat, _ = from_list_array(batch.column(1), acc.dim)
            acc.add(batch.column(0).to_numpy(), p_mat)
        yield from acc.batches()

    # Every task returns the best rows of each query, so many queries with a large k need fewer, longer tasks.
    tasks = max(2 * spark.sparkContext.defaultParallelism, MAX_CANDIDATES // max(1, int(q_k.sum())))
    return _spread(idx).coalesce(tasks).mapInArrow(kernel, CANDIDATE_SCHEMA)


BLOCK_SCHEMA = "ids BINARY, ks BINARY, dim INT, vectors BINARY"


def _packed(rows: DataFrame, path: str, block_rows: int) -> DataFrame:
    """Rows of ``(id, vector, k)`` packed into one row for each block of them, stored under ``path``."""
    def kernel(batches):
        for batch in batches:
            for part in (batch.slice(at, block_rows) for at in range(0, batch.num_rows, block_rows)):
                mat, _ = from_list_array(part.column(1))
                ids, ks = (part.column(c).to_numpy().astype(np.int64).tobytes() for c in (0, 2))
                vectors = pa.compress(mat.astype(np.float32).tobytes(), "lz4", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([ids]), pa.array([ks]), pa.array([mat.shape[1]], pa.int32()), pa.array([vectors])],
                                                 ["ids", "ks", "dim", "vectors"])

    rows.mapInArrow(kernel, BLOCK_SCHEMA).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _unpacked(ids: bytes, ks: bytes, dim: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    flat = np.frombuffer(pa.decompress(vectors, len(ids) * dim * 4, "lz4", asbytes=True), np.float32)
    return ids, flat.reshape(len(ids), dim), np.frombuffer(ks, np.int64)


def _blocked_candidates(q: DataFrame, idx: DataFrame, exclude_self: bool, block_rows: int) -> DataFrame:
    """Every block of queries meets every block of the index; for query sets too big to broadcast.

    Blocks are stored once. Each task takes some blocks of queries and reads one part of the index, so
    no vector is copied for the blocks of the other side."""
    spark = q.sparkSession
    path = scratch_dir(spark, "knn-blocks")
    asked = _packed(q.select("qid", "qvec", "qk"), f"{path}/queries", block_rows)
    rows = _packed(idx.select("nid", "nvec", F.lit(0)), f"{path}/index", block_rows)
    size = F.sum(F.length("ids") / 8 * F.col("dim") * 4)
    parts = [max(1, int((side.agg(size).first()[0] or 0) // PART_BYTES) + 1) for side in (asked, rows)]
    asked = asked.withColumn("block", F.monotonically_increasing_id()).repartition(max(parts[0], spark.sparkContext.defaultParallelism))
    rows = rows.toDF(*(f"row_{c}" for c in rows.columns)).repartition(parts[1])

    def kernel(batches):
        block, acc = None, None
        for batch in batches:
            number = batch.column("block").to_pylist()
            for i, row in enumerate(number):
                if row != block:
                    if acc:
                        yield from acc.batches()
                    block, acc = row, NearestRows(*_unpacked(*(batch.column(c)[i].as_py() for c in ("ids", "ks", "dim", "vectors"))), exclude_self)
                ids, mat, _ = _unpacked(*(batch.column(f"row_{c}")[i].as_py() for c in ("ids", "ks", "dim", "vectors")))
                acc.add(ids, mat.astype(np.float64))
        if acc:
            yield from acc.batches()

    return asked.hint("shuffle_replicate_nl").crossJoin(rows).mapInArrow(kernel, CANDIDATE_SCHEMA)


def block_keys(keys: list[str]) -> list[Column]:
    """Block columns as BIGINT. Both sides of a cogroup must hash their keys as one type:
    equal numbers of different types land in different partitions and never meet."""
    return [F.col(c).cast("bigint").alias(c) for c in keys]


def block_topk(q: DataFrame, idx: DataFrame, keys: list[str], exclude_self: bool = False) -> DataFrame:
    """Top-k candidates of each group of queries against the index rows of the same group.

    ``q`` has ``qid, qvec, qk`` and ``idx`` has ``nid, nvec``, both with the ``keys``
    columns; each group is bounded by construction (blocks or split cells).
    """

    def kernel(left: pa.Table, right: pa.Table):
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.table({"qid": pa.array([], pa.int64()), "nid": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64()), "tie": pa.array([], pa.int64())})
        q_mat, _ = from_list_array(left.column("qvec"))
        acc = NearestRows(left.column("qid").to_numpy(), q_mat, left.column("qk").to_numpy(), exclude_self)
        p_mat, _ = from_list_array(right.column("nvec"), acc.dim)
        acc.add(right.column("nid").to_numpy(), p_mat)
        out = list(acc.batches())
        if not out:
            return pa.table({"qid": pa.array([], pa.int64()), "nid": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64()), "tie": pa.array([], pa.int64())})
        return pa.Table.from_batches(out)

    left = q.select(*block_keys(keys), "qid", "qvec", "qk")
    right = idx.select(*block_keys(keys), "nid", "nvec")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(kernel, CANDIDATE_SCHEMA)
