"""Quality of documents by ordinal regression on graded ratings.

One set of weights over hashed text features gives each document a score; ordered thresholds
turn the score into probabilities of reaching each grade (a cumulative-link model). Grades:
0 toxic, 1 poor, 2 good. A document is kept when it more likely than not reaches ``KEEP_GRADE``.

Features are the words a document holds and the shares of its words with certain shapes
(capitals, symbols at the end, a repeat of the word before). The model is fitted in NumPy on
a bounded sample of rated documents; scoring runs over whole texts on Spark.

Null texts count as empty and are scored like any other. Rows are independent, so repeated
rows get equal results. Ratings without a document or with nulls are ignored.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.session import ship_package

GRADES = 3
KEEP_GRADE = 2
SAMPLE_ROWS = 6_000
FEATURE_BITS = 18
MIN_DOCUMENTS = 4
WORD = re.compile(r"(\W*)(.*?)(\W*)\Z", re.S)
CACHE_WORDS = 300_000


def features(text: str, cache: dict[str, tuple[int, int]]) -> dict[int, float]:
    """Sparse features of a text: 1 for each word it holds, and the share of each word shape."""
    size = (1 << FEATURE_BITS) - 1
    words = text.split()
    if len(cache) > CACHE_WORDS:
        cache.clear()
    shapes: dict[int, int] = {}
    found: dict[int, float] = {}
    before = None
    for word in words:
        pair = cache.get(word)
        if pair is None:
            lead, core, tail = WORD.match(word).groups()
            case = "A" if len(core) > 1 and core.isupper() else "1" if core.isdigit() else "a" if core else "-"
            pair = (zlib.crc32(core.lower().encode()) & size, zlib.crc32(f"{lead[:3]} {case} {tail[:3]}".encode()) & size)
            cache[word] = pair
        found[pair[0]] = 1.0
        shape = pair[1] if word != before else 1
        shapes[shape] = shapes.get(shape, 0) + 1
        before = word
    for shape, n in shapes.items():
        found[shape] = found.get(shape, 0.0) + 4.0 * n / len(words)
    return found


def rated_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, *, id_col: str = "doc_id",
                 text: str = "text") -> list[tuple[str, int]]:
    """At most ``rows`` rated texts with their grades, chosen by a hash of the id."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    rated = labels.select(F.col(id_col).alias("rated"), grade.alias("grade")).where("rated IS NOT NULL AND grade IS NOT NULL")
    # Ids whose hash is low enough for somewhat more than ``rows`` of them, so that sorting gets few.
    share = (rows + 10 * math.sqrt(rows)) / max(1, rated.count())
    few = rated.where(F.shiftrightunsigned(F.xxhash64("rated"), 33) < int(min(1.0, share) * 2**31))
    chosen = few.orderBy(F.xxhash64("rated"), "rated", "grade").limit(rows)
    sample = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("rated"))
    return [(r["text"], r["grade"]) for r in sample.select("text", "grade", "id").orderBy("id", "grade", "text").toLocalIterator()]


class OrdinalModel:
    """Cumulative-link model: P(grade >= g) = sigmoid(score - threshold[g - 1])."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, texts: list[str | None], cache: dict) -> np.ndarray:
        """Row per text, column per grade from 1 up: probability of that grade or better."""
        score = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = features(text or "", cache)
            at = np.fromiter(found, np.int64, len(found))
            score[i] = self.weights[at] @ np.fromiter(found.values(), np.float64, len(found))
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_ordinal(sample: list[tuple[str, int]], *, rounds: int = 300, rate: float = 0.05, penalty: float = 3e-4) -> OrdinalModel:
    """Fit weights and ordered thresholds by full-batch Adam on the log-likelihood.

    Grades count by the inverse root of their frequency, so rare ones are learnt too. The
    ``penalty`` on absolute weights silences words that say nothing, whose sum would otherwise
    drown a few telling words in a long text."""
    cache: dict = {}
    rows = [features(text, cache) for text, _ in sample]
    grade = np.array([g for _, g in sample], np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at = np.fromiter((i for r in rows for i in r), np.int64, len(row))
    value = np.fromiter((v for r in rows for v in r.values()), np.float64, len(row))
    common = np.bincount(at, minlength=1 << FEATURE_BITS) >= MIN_DOCUMENTS
    column = np.cumsum(common) - 1
    row, value, at = row[common[at]], value[common[at]], column[at[common[at]]]
    n = int(common.sum())
    share = np.bincount(grade, minlength=GRADES) / max(1, len(grade))
    weight = 1 / np.sqrt(np.maximum(share[grade], 1e-9))
    weight /= weight.sum() or 1
    # thresholds: the first, then positive steps kept as logarithms, so they stay ordered
    p = np.concatenate([np.zeros(n), [-1.0], np.zeros(GRADES - 2)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for t in range(1, rounds + 1 if len(grade) else 1):
        cut = np.cumsum(np.r_[p[n], np.exp(p[n + 1:])])
        score = np.bincount(row, value * p[at], len(grade))
        tail = np.concatenate([np.ones((len(grade), 1)), sigmoid(score[:, None] - cut), np.zeros((len(grade), 1))], 1)
        line = np.arange(len(grade))
        upper, lower = tail[line, grade], tail[line, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_score = -weight * (d_upper - d_lower)
        d_cut = np.zeros(GRADES + 1)
        np.add.at(d_cut, grade, weight * d_upper)
        np.add.at(d_cut, grade + 1, -weight * d_lower)
        d_cut = d_cut[1:GRADES]
        later = np.cumsum(d_cut[::-1])[::-1]
        g = np.concatenate([np.bincount(at, value * d_score[row], n), [later[0]], later[1:] * np.exp(p[n + 1:])])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        scale = rate / (np.sqrt(v / (1 - 0.999**t)) + 1e-6)
        p -= scale * m / (1 - 0.9**t)
        p[:n] = np.sign(p[:n]) * np.maximum(np.abs(p[:n]) - scale[:n] * penalty, 0)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[common] = p[:n]
    return OrdinalModel(weights, np.cumsum(np.r_[p[n], np.exp(p[n + 1:])]))


def score_quality(docs: DataFrame, model: OrdinalModel, *, id_col: str = "doc_id", text: str = "text",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """``(id, *carry, expected_grade, p_at_least_1, p_at_least_2, kept)`` for every row."""
    spark = docs.sparkSession
    ship_package(spark)
    payload = spark.sparkContext.broadcast(model)
    columns = list(dict.fromkeys([id_col, *carry]))
    source = columns if text in columns else [*columns, text]
    tails = [f"p_at_least_{g}" for g in range(1, GRADES)]

    def kernel(batches):
        cache: dict = {}
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                tail = payload.value.tails(part.column(source.index(text)).to_pylist(), cache)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(columns)], pa.array(tail.sum(1)), *(pa.array(x.copy()) for x in tail.T),
                     pa.array(tail[:, KEEP_GRADE - 1] >= 0.5)], [*columns, "expected_grade", *tails, "kept"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*source).mapInArrow(
        kernel, f"{kinds}, expected_grade DOUBLE, {', '.join(f'{t} DOUBLE' for t in tails)}, kept BOOLEAN")
