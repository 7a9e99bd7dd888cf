"""Text encoders: text column in, ``ARRAY<FLOAT>`` embedding column out.

Every encoder is applied as an Arrow-batched UDF, a narrow per-partition map with no
shuffle: Spark hands each Python worker Arrow record batches, the worker turns a batch of
texts into a dense NumPy matrix and hands back one Arrow list array.

``HashingEncoder`` is the default and needs no model files: signed feature hashing of the
lower-cased word tokens (Weinberger et al., 2009). It is lexical, not semantic: texts are
close when they share words. ``TunedEncoder`` applies a learned linear map on top of it and
``ModelEncoder`` runs any supplied ``texts -> matrix`` function, loaded once per worker.
``SuppliedVectors`` stands for an external encoder given by its precomputed output.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
DEFAULT_DIM = 384
NORM_FLOOR = 1e-12

_TOKEN_RE = None
#: Tokens whose codes a worker keeps.
_CACHE_LIMIT = 500_000


class _TokenCodes(dict):
    """Token -> ``bucket * 2 + (sign < 0)``, computed on first sight and kept per worker."""

    def __init__(self, dim: int):
        super().__init__()
        self.dim = dim

    def __missing__(self, token: str) -> int:
        b, s = token_code(token, self.dim)
        code = b * 2 + (0 if s > 0 else 1)
        self[token] = code
        return code


_CODE_CACHE: dict[int, _TokenCodes] = {}


def _token_re():
    global _TOKEN_RE
    if _TOKEN_RE is None:
        import regex

        _TOKEN_RE = regex.compile(TOKEN_PATTERN)
    return _TOKEN_RE


def tokenize(text: str) -> list[str]:
    """Lower-case ``text`` and return its letter-and-digit runs; no Unicode normalisation."""
    return _token_re().findall(text.lower())


def token_code(token: str, dim: int = DEFAULT_DIM) -> tuple[int, float]:
    """Bucket and sign of one token.

    With ``h`` the hex MD5 of the token's UTF-8 bytes, the bucket is ``int(h[0:8], 16) mod dim``
    and the sign is +1 when ``h[8] < '8'``, else -1.
    """
    h = hashlib.md5(token.encode("utf-8")).hexdigest()
    return int(h[:8], 16) % dim, (1.0 if h[8] < "8" else -1.0)


def hashing_matrix(texts: list, dim: int = DEFAULT_DIM) -> tuple[np.ndarray, np.ndarray]:
    """Embed a batch of texts: returns (matrix of shape (n, dim) in float64, NULL mask).

    Signs are summed per bucket and each row is divided by its L2 norm. A text without
    tokens gives the zero row; a NULL text is flagged in the mask.
    """
    n = len(texts)
    cache = _CODE_CACHE.get(dim)
    if cache is None or len(cache) > _CACHE_LIMIT:
        cache = _CODE_CACHE[dim] = _TokenCodes(dim)
    null = np.zeros(n, dtype=bool)
    counts = np.zeros(n, dtype=np.int64)
    codes: list[int] = []
    findall = _token_re().findall
    lookup = cache.__getitem__
    for i, t in enumerate(texts):
        if t is None:
            null[i] = True
            continue
        toks = findall(t.lower())
        counts[i] = len(toks)
        codes.extend(map(lookup, toks))
    mat = np.zeros((n, dim), dtype=np.float64)
    if codes:
        code_arr = np.asarray(codes, dtype=np.int64)
        rows = np.repeat(np.arange(n, dtype=np.int64), counts)
        signs = 1.0 - 2.0 * (code_arr & 1)
        flat = np.bincount(rows * dim + (code_arr >> 1), weights=signs, minlength=n * dim)
        mat = flat.reshape(n, dim)
    return normalize_rows(mat), null


def normalize_rows(mat: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm; zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    nz = norms > 0
    out = mat.copy()
    out[nz] /= norms[nz, None]
    return out


def to_list_array(mat: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    """Dense float matrix to an Arrow ``list<float>`` array, with NULL rows where flagged."""
    n, d = mat.shape
    values = pa.array(np.ascontiguousarray(mat, dtype=np.float32).reshape(-1))
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32))
    mask = pa.array(null) if null is not None and null.any() else None
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def from_list_array(arr: pa.Array, dim: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Arrow list array of vectors to (float64 matrix, NULL mask); lengths must agree."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    null = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    if n == 0:
        return np.zeros((0, dim or 0)), null
    lengths = arr.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    valid_lengths = lengths[~null]
    if dim is None:
        dim = int(valid_lengths[0]) if valid_lengths.size else 0
    if valid_lengths.size and (valid_lengths != dim).any():
        raise ValueError(f"vectors of unequal length: expected {dim}, found {sorted(set(valid_lengths.tolist()))}")
    flat = arr.flatten()
    if flat.null_count:
        raise ValueError("vector with a NULL element")
    if null.any():
        mat = np.zeros((n, dim), dtype=np.float64)
        mat[~null] = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    else:
        mat = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, dim)
    return mat, null


def _sliced(texts: list, batch_size: int | None) -> Iterable[list]:
    if not batch_size or batch_size >= len(texts):
        yield texts
        return
    for start in range(0, len(texts), batch_size):
        yield texts[start : start + batch_size]


class Encoder:
    """Base class: an encoder maps a text column to an embedding column."""

    kind = "encoder"
    dim = DEFAULT_DIM

    def config(self) -> dict:
        return {"kind": self.kind, "dim": self.dim}

    def fingerprint(self) -> str:
        """Stable identity of the encoder; an index records it and rejects any other."""
        return hashlib.sha256(json.dumps(self.config(), sort_keys=True).encode()).hexdigest()[:32]

    def matrix(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def column(self, text: Column | str, batch_size: int | None = None) -> Column:
        """Embedding column for ``text``; at most ``batch_size`` texts are embedded at a time, and
        texts that repeat among them once."""
        from vecsearch.session import ship_active

        ship_active()
        encoder = self

        @F.arrow_udf(T.ArrayType(T.FloatType()))
        def embed(texts: pa.Array) -> pa.Array:
            items = texts.to_pylist()
            parts = []
            for chunk in _sliced(items, batch_size):
                number = {t: i for i, t in enumerate(dict.fromkeys(chunk))}
                mat, null = encoder.matrix(list(number))
                if len(number) < len(chunk):
                    rows = np.fromiter(map(number.__getitem__, chunk), np.int64, len(chunk))
                    mat, null = mat[rows], null[rows]
                parts.append(to_list_array(mat, null))
            if not parts:
                return pa.array([], type=pa.list_(pa.float32()))
            return pa.concat_arrays(parts) if len(parts) > 1 else parts[0]

        return embed(F.col(text) if isinstance(text, str) else text)

    def transform(self, df: DataFrame, text_col: str, out_col: str = "embedding", batch_size: int | None = None) -> DataFrame:
        """Add the embedding of ``text_col``; an input with fewer partitions than cores (a
        small file scans as one) is spread first, so the encoding runs on every core."""
        from vecsearch.session import spread

        return spread(df).withColumn(out_col, self.column(text_col, batch_size))


class HashingEncoder(Encoder):
    """Default encoder: signed feature hashing of lower-cased letter-and-digit tokens."""

    kind = "hashing"

    def __init__(self, dim: int = DEFAULT_DIM):
        self.dim = dim

    def config(self) -> dict:
        return {"kind": self.kind, "dim": self.dim, "tokens": TOKEN_PATTERN, "hash": "md5", "sign_digit": 8}

    def matrix(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        return hashing_matrix(texts, self.dim)


class TunedEncoder(Encoder):
    """``normalise(E(t) W)``: a learned ``d x d`` matrix over a frozen base encoder."""

    kind = "tuned"

    def __init__(self, base: Encoder, weights: np.ndarray):
        self.base = base
        self.weights = np.asarray(weights, dtype=np.float64)
        self.dim = self.weights.shape[1]

    def config(self) -> dict:
        digest = hashlib.sha256(np.ascontiguousarray(self.weights).tobytes()).hexdigest()
        return {"kind": self.kind, "base": self.base.config(), "weights": digest, "dim": self.dim}

    def matrix(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        mat, null = self.base.matrix(texts)
        return normalize_rows(mat @ self.weights), null


_MODEL_CACHE: dict[str, Callable] = {}


class ModelEncoder(Encoder):
    """Runs a supplied text model: ``factory()`` returns a ``list[str] -> matrix`` function.

    The factory runs once per Python worker and the loaded function is reused for every
    batch, which is how a sentence model (for example an ONNX export with mean pooling)
    plugs in. Rows are L2-normalised when ``normalize`` is set.
    """

    kind = "model"

    def __init__(self, factory: Callable[[], Callable[[list], np.ndarray]], name: str, dim: int, normalize: bool = True):
        self.factory = factory
        self.name = name
        self.dim = dim
        self.normalize = normalize

    def config(self) -> dict:
        return {"kind": self.kind, "name": self.name, "dim": self.dim, "normalize": self.normalize}

    def matrix(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        key = self.fingerprint()
        fn = _MODEL_CACHE.get(key)
        if fn is None:
            fn = self.factory()
            _MODEL_CACHE[key] = fn
        null = np.array([t is None for t in texts], dtype=bool)
        mat = np.zeros((len(texts), self.dim), dtype=np.float64)
        present = [t for t in texts if t is not None]
        if present:
            out = np.asarray(fn(present), dtype=np.float64)
            if out.shape != (len(present), self.dim):
                raise ValueError(f"model returned shape {out.shape}, expected ({len(present)}, {self.dim})")
            mat[~null] = out
        return (normalize_rows(mat) if self.normalize else mat), null


class SuppliedVectors:
    """An external encoder represented by its precomputed output, keyed by an id column.

    A vector is usable when it is not NULL and has exactly ``dim`` values; all-zero vectors
    are usable. ``lookup`` joins the vectors to a keyed DataFrame, a shuffle join that
    Catalyst turns into a broadcast when the vector table is small.
    """

    kind = "supplied"

    def __init__(self, vectors: DataFrame, key: str, dim: int = 64, vector_col: str = "embedding", name: str = "supplied"):
        self.vectors = vectors
        self.key = key
        self.dim = dim
        self.vector_col = vector_col
        self.name = name

    def config(self) -> dict:
        return {"kind": self.kind, "name": self.name, "dim": self.dim}

    def fingerprint(self) -> str:
        return hashlib.sha256(json.dumps(self.config(), sort_keys=True).encode()).hexdigest()[:32]

    def usable(self) -> DataFrame:
        v = F.col(self.vector_col)
        return self.vectors.select(F.col(self.key), v.alias("embedding")).where(v.isNotNull() & (F.size(v) == self.dim))

    def wrong_length(self) -> DataFrame:
        """Vectors that are present but do not have ``dim`` values."""
        v = F.col(self.vector_col)
        return self.vectors.where(v.isNotNull() & (F.size(v) != self.dim)).select(
            F.col(self.key), F.size(v).alias("length")
        )

    def checksum(self) -> str:
        """A number that changes with the usable vectors and not with their order."""
        total = F.sum(F.xxhash64(self.key, "embedding").cast("decimal(38,0)"))
        return str(self.usable().agg(total).first()[0])

    def lookup(self, df: DataFrame, df_key: str, out_col: str = "embedding", how: str = "left") -> DataFrame:
        vec = self.usable().withColumnRenamed(self.key, "__vkey").withColumnRenamed("embedding", out_col)
        joined = df.join(vec, df[df_key] == vec["__vkey"], how)
        return joined.drop("__vkey")


def save_encoder(spark: SparkSession, encoder: Encoder | SuppliedVectors, path: str) -> None:
    """Save an encoder under ``path``: its description with the weights of a tuned one, the
    pickled factory of a model, or the vectors of a supplied one."""
    meta = {"kind": encoder.kind, "fingerprint": encoder.fingerprint(), "config": json.dumps(encoder.config())}
    if isinstance(encoder, TunedEncoder):
        save_encoder(spark, encoder.base, f"{path}/base")
        rows = [(i, [float(x) for x in encoder.weights[i]]) for i in range(encoder.weights.shape[0])]
        schema = "row INT, weights ARRAY<DOUBLE>"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/weights")
    elif isinstance(encoder, ModelEncoder):
        factory = bytearray(cloudpickle.dumps(encoder.factory))
        spark.createDataFrame([(factory,)], "factory BINARY").write.mode("overwrite").parquet(f"{path}/model")
    elif isinstance(encoder, SuppliedVectors):
        encoder.usable().write.mode("overwrite").parquet(f"{path}/vectors")
    # Last, so that a saved description means a complete encoder.
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/meta")


def read_fingerprint(spark: SparkSession, path: str) -> str:
    return spark.read.json(f"{path}/meta").first()["fingerprint"]


def load_encoder(spark: SparkSession, path: str) -> Encoder | SuppliedVectors:
    """Reopen an encoder saved by ``save_encoder`` and check its fingerprint. A model's factory
    is unpickled, which runs code: open only models from a source you trust."""
    meta = spark.read.json(f"{path}/meta").first()
    cfg = json.loads(meta["config"])
    if meta["kind"] == "hashing":
        enc: Encoder | SuppliedVectors = HashingEncoder(int(cfg["dim"]))
    elif meta["kind"] == "tuned":
        base = load_encoder(spark, f"{path}/base")
        rows = spark.read.parquet(f"{path}/weights").orderBy("row").collect()
        enc = TunedEncoder(base, np.array([r["weights"] for r in rows], dtype=np.float64))
    elif meta["kind"] == "model":
        factory = cloudpickle.loads(bytes(spark.read.parquet(f"{path}/model").first()["factory"]))
        enc = ModelEncoder(factory, cfg["name"], cfg["dim"], cfg["normalize"])
    elif meta["kind"] == "supplied":
        vectors = spark.read.parquet(f"{path}/vectors")
        enc = SuppliedVectors(vectors, vectors.columns[0], cfg["dim"], name=cfg["name"])
    else:
        raise ValueError(f"unknown kind of encoder: {meta['kind']!r}")
    if enc.fingerprint() != meta["fingerprint"]:
        raise ValueError("saved encoder does not match its fingerprint")
    return enc
