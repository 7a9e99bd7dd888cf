"""Vector functions over ``ARRAY<FLOAT>`` columns, computed in doubles.

``pair_cosine`` and ``pair_sq_l2`` are Arrow UDFs that handle many rows at once with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsearch.functions.encoders import NORM_FLOOR, from_list_array


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pairs(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    am, an = from_list_array(a)
    bm, bn = from_list_array(b, am.shape[1] if am.size else None)
    if am.shape[1] != bm.shape[1] and len(a) and len(b):
        raise ValueError("vectors of unequal length")
    return am, bm, an | bn


def cosine_matrix_rows(am: np.ndarray, bm: np.ndarray) -> np.ndarray:
    """Row-wise ``a.b / (max(|a|, 1e-12) * max(|b|, 1e-12))``; a zero vector gives 0."""
    dot = np.einsum("ij,ij->i", am, bm)
    na = np.maximum(np.sqrt(np.einsum("ij,ij->i", am, am)), NORM_FLOOR)
    nb = np.maximum(np.sqrt(np.einsum("ij,ij->i", bm, bm)), NORM_FLOOR)
    return dot / (na * nb)


def _cosine_batch(a: pa.Array, b: pa.Array) -> pa.Array:
    if len(a) == 0:
        return pa.array([], pa.float64())
    am, bm, null = _pairs(a, b)
    return pa.array(cosine_matrix_rows(am, bm), mask=null)


def _sq_l2_batch(a: pa.Array, b: pa.Array) -> pa.Array:
    if len(a) == 0:
        return pa.array([], pa.float64())
    am, bm, null = _pairs(a, b)
    d = am - bm
    return pa.array(np.einsum("ij,ij->i", d, d), mask=null)


def pair_cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of row i of ``a`` with row i of ``b`` (Arrow-batched); NULL if either is NULL."""
    from vecsearch.session import ship_active

    ship_active()

    @F.arrow_udf(T.DoubleType())
    def cosine(x: pa.Array, y: pa.Array) -> pa.Array:
        return _cosine_batch(x, y)

    return cosine(_c(a), _c(b))


def pair_sq_l2(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance of row i of ``a`` and ``b`` (Arrow-batched); NULL if either is NULL."""
    from vecsearch.session import ship_active

    ship_active()

    @F.arrow_udf(T.DoubleType())
    def sq_l2(x: pa.Array, y: pa.Array) -> pa.Array:
        return _sq_l2_batch(x, y)

    return sq_l2(_c(a), _c(b))
