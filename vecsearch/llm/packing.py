"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them, so the plan is
made on the histogram of lengths and its size does not grow with the corpus:

1. list the patterns of one to three lengths that fill a sequence exactly;
2. fit how often to use each by non-negative least squares against the histogram;
3. round down, and pack what is left over best-fit, largest first, again as patterns; of several
   shares of the fitted repeats, keep the one that needs the fewest sequences.

Each planned pattern repeats many times. A piece finds its place from its rank among the
pieces of its length: ranks come from counts per task, so no length is gathered anywhere.

A document is its token ids and an end token. A longer one than a sequence is cut into full
pieces after a first piece that may be shorter. A null text is just the end token; repeated
rows are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsearch.llm.bpe import ByteBPE
from vecsearch.session import scratch_dir, ship_package

CAPACITY = 1024
END_TOKEN = 2
FIT_ROUNDS = 200
#: Shares of the fitted repeats that are planned as patterns; the rest is packed best-fit.
SHARES = (1.0, 0.75, 0.5, 0.25)


def cut_pieces(docs: DataFrame, bpe: ByteBPE, *, capacity: int = CAPACITY, end_token: int = END_TOKEN,
               id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32, task, nth)``: the pieces of every document.

    ``nth`` numbers the pieces of one length within their task."""
    ship_package(docs.sparkSession)
    payload = docs.sparkSession.sparkContext.broadcast(bpe)
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32", "task", "nth"]

    def kernel(batches):
        seen = np.zeros(capacity + 1, np.int64)
        end = end_token.to_bytes(4, "little")
        for batch in batches:
            rows, out = [], []
            for i, doc in enumerate(batch.column(1)):
                ids = payload.value.merge_text(doc.as_py() or "") + end
                total = len(ids) // 4
                start, length, piece = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append(i)
                    out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), seen[length]))
                    seen[length] += 1
                    start, length, piece = start + length, capacity, piece + 1
            piece, start, length, crc, nth = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length), pa.array(crc), pa.array(np.full(len(out), TaskContext.get().partitionId(), np.int32)),
                pa.array(nth)], names)

    return docs.select(id_col, text).mapInArrow(
        kernel, f"`{id_col}` {kind}, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, task INT, nth BIGINT")


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every pattern of two or three of ``lengths`` that adds up to ``capacity``; 0 marks a gap."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(lengths, np.r_[0, lengths], indexing="ij")
    c = capacity - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    ok[ok] &= present[c[ok]]
    return np.stack([a[ok], b[ok], c[ok]], 1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Repeats ``x >= 0`` that minimise ``|A x - histogram|``, by multiplicative updates."""
    def used(x):
        counts = np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram))
        counts[0] = 0
        return counts

    target = histogram.astype(np.float64)
    target[0] = 0
    x = np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    top = target[patterns].sum(1)
    for _ in range(rounds):
        x *= top / np.maximum(used(x)[patterns].sum(1), 1e-12)
    return x


def fill_sequences(left: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Use each pattern up to its repeats, most used first, then pack what is left best-fit, largest first."""
    left, capacity, plan = left.copy(), len(left) - 1, []

    def take(pattern: tuple[int, ...], most: int) -> None:
        need = {n: pattern.count(n) for n in pattern}
        repeats = min(most, *(int(left[n]) // m for n, m in need.items()))
        if repeats > 0:
            plan.append((pattern, repeats))
            for n, m in need.items():
                left[n] -= m * repeats

    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        take(tuple(int(n) for n in patterns[i] if n), int(repeats[i]))
    while left.any():
        pattern, room, spare = [], capacity, left.copy()
        while room and len(fits := np.nonzero(spare[:room + 1])[0]):
            n = int(fits[-1])
            if pattern and n < room:  # two pieces that fill the gap exactly beat one that doesn't
                pair = fits[(spare[room - fits] > (fits * 2 == room)) & (fits < room)]
                n = int(pair[-1]) if len(pair) else n
            pattern.append(n)
            spare[n] -= 1
            room -= n
        take(tuple(pattern), int(left.max()))
    return plan


def plan_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of a sequence, repeats)`` runs that use up ``histogram[length]`` exactly.

    Exact patterns can use up the short pieces that long ones need. So the fitted repeats are
    rounded down at several ``SHARES`` of their size, and the plan with the fewest sequences is kept."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    full = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(np.nonzero(left)[0], capacity)
    repeats = fit_repeats(patterns, left) if len(patterns) else np.empty(0)
    plans = [fill_sequences(left, patterns, np.floor(share * repeats)) for share in SHARES]
    return full + min(plans, key=lambda plan: sum(n for _, n in plan))


def place_table(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first rank, sequence of the first rank, offset)`` sorted by length and rank:
    the pieces from one rank to the next row's take the same offset in consecutive sequences."""
    rows, used, sequence = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for n in pattern:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, bpe: ByteBPE, *, capacity: int = CAPACITY, end_token: int = END_TOKEN,
                   id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)``: every piece and its place."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "pieces")
    cut_pieces(docs, bpe, capacity=capacity, end_token=end_token, id_col=id_col, text=text).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    payload = spark.sparkContext.broadcast(place_table(plan_patterns(histogram)))
    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def kernel(batches):
        table = payload.value
        starts = table[:, 0] << 48 | table[:, 1] if len(table) else table[:, 0]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = table[np.searchsorted(starts, batch.column("length").to_numpy() << 48 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names[:5]), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], names)

    ranked = pieces.join(first, ["length", "task"]).select(*names[:5], (F.col("first") + F.col("nth")).alias("rank"))
    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(kernel, f"`{id_col}` {kind}, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
                                     "sequence_id BIGINT, offset BIGINT")
