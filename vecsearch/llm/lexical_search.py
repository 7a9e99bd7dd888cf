"""Ranked keyword search of a table of items over all documents, scoring equal documents once.

To an item's terms a document is its bag: how often each of those terms occurs in it, and the
length penalty ``m``. Documents with equal bags have equal scores for every item, so

1. each document is cut to the terms that items use, as a packed bag with a hash;
2. equal bags with equal ``m`` form a class, found by hash and verified by content;
3. every class is scored once and each item keeps its ``k`` best classes;
4. only those classes are expanded to their documents, smallest ids first.

At most ``k - 1`` classes rank before that of a document among an item's ``k`` best, so keeping
``k`` classes and ``k`` documents of each loses nothing, however many copies a text has.

Items are handled in blocks of about ``block_bytes`` of text, which bounds the vocabulary that
tasks hold; every block is compared with every document. A null text has no terms. Repeated rows
are ranked one by one, rows without an id after those with one. Items without terms, and all
items of an empty table, have no results.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsearch.session import scratch_dir, ship_package

TOP_K = 10
#: Text of the items that are searched together.
BLOCK_BYTES = 16 * 1024 * 1024
#: Scores that a task holds at once: classes times items.
SCORE_CELLS = 2_000_000
NO_ID = np.iinfo(np.int64).max

# Every ASCII byte but digits and letters ends a term; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def pack_bag(counts: dict[int, int]) -> bytes:
    """Term numbers in ascending order, then their counts, as 32-bit integers."""
    numbers = sorted(counts)
    return np.array([*numbers, *(counts[n] for n in numbers)], "<i4").tobytes()


def unpack_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, count)`` of every entry of a column of packed bags."""
    packed = [np.frombuffer(b.as_buffer(), "<i4") for b in bags]
    sizes = np.array([len(p) // 2 for p in packed], np.int64)
    halves = [(p[:n], p[n:]) for p, n in zip(packed, sizes)]
    number, count = (np.concatenate([h[i] for h in halves]) if halves else np.empty(0, "<i4") for i in (0, 1))
    return np.repeat(np.arange(len(packed)), sizes), number, count.astype(np.int64)


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int], *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_terms, bag)``: all terms of each row counted, those of ``vocabulary`` in the bag."""
    payload = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(batches):
        number = payload.value.get
        for batch in batches:
            lengths, bags = [], []
            for value in batch.column(1):
                found = terms(value.as_buffer().to_pybytes()) if value.is_valid else []
                counts = Counter(map(number, found))
                counts.pop(None, None)
                lengths.append(len(found))
                bags.append(pack_bag(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())],
                                             ["id", "n_terms", "bag"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), text).mapInArrow(kernel, "id BIGINT, n_terms BIGINT, bag BINARY")


def document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many rows hold each term; counted in every task, then summed."""
    def kernel(batches):
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(unpack_bags(batch.column(0))[1], minlength=n_terms)
        seen = np.nonzero(held)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "held"])

    found = np.zeros(n_terms, np.int64)
    parts = bags.select("bag").mapInArrow(kernel, "term BIGINT, held BIGINT")
    for row in parts.groupBy("term").agg(F.sum("held").alias("held")).collect():
        found[row["term"]] = row["held"]
    return found


class Postings:
    """For each term its weight and the items that use it, with their repeats."""

    def __init__(self, bags: list[Counter], weights: np.ndarray):
        uses = sorted((term, item, repeats) for item, bag in enumerate(bags) for term, repeats in bag.items())
        table = np.array(uses, np.int64).reshape(-1, 3)
        self.n_items, self.weights, self.item, self.repeats = len(bags), weights, table[:, 1], table[:, 2]
        self.start = np.searchsorted(table[:, 0], np.arange(len(weights) + 1))

    def scores(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of all items (columns) for the given bag entries; ``m`` is one value a row."""
        gain = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
        n = self.start[term + 1] - self.start[term]
        entry = np.repeat(np.arange(len(term)), n)
        use = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n) + self.start[term][entry]
        out = np.zeros(len(m) * self.n_items, np.int64)
        np.add.at(out, row[entry] * self.n_items + self.item[use], gain[entry] * self.repeats[use])
        return out.reshape(len(m), self.n_items)


def best_of(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each item: highest score, then smallest id."""
    order = np.lexsort((first, -score, item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return order[rank < k]


def best_classes(classes: DataFrame, postings: Postings, k: int) -> DataFrame:
    """``(item, score, signature, m, first)``: candidates for every item's ``k`` best classes."""
    payload = classes.sparkSession.sparkContext.broadcast(postings)
    names = ["item", "score", "signature", "m", "first"]

    def kernel(batches):
        index = payload.value
        best = [np.empty(0, np.int64) for _ in names]
        worst = np.ones(index.n_items, np.int64)
        step = max(1, SCORE_CELLS // max(1, index.n_items))
        for whole in batches:
            for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                signature, m, first = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("signature", "m", "first"))
                score = index.scores(*unpack_bags(batch.column("bag")), m)
                row, item = np.nonzero(score >= worst)
                found = [item, score[row, item], signature[row], m[row], first[row]]
                best = [np.concatenate(x) for x in zip(best, found)]
                kept = best_of(best[0], best[1], best[4], k)
                best = [x[kept] for x in best]
                full = np.nonzero(np.bincount(best[0], minlength=index.n_items) == k)[0]
                last = np.searchsorted(best[0], full, side="right") - 1
                worst[full] = best[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names)

    return classes.select("bag", "signature", "m", "first").mapInArrow(
        kernel, "item BIGINT, score BIGINT, signature BIGINT, m BIGINT, first BIGINT")


def _search_block(docs: DataFrame, block: list[tuple], k: int, id_col: str, text: str) -> DataFrame:
    """Best documents ``(item, rank, id, score)`` for one block of ``(id, text)`` items."""
    spark = docs.sparkSession
    item_terms = [terms((t or "").encode()) for _, t in block]
    vocabulary = {t: i for i, (t, _) in enumerate(Counter(t for ts in item_terms for t in ts).most_common())}
    path = scratch_dir(spark, "bags")
    document_bags(docs, vocabulary, id_col=id_col, text=text).write.parquet(path)
    rows = spark.read.parquet(path)
    n_docs, n_all = rows.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = document_frequencies(rows, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    postings = Postings([Counter(vocabulary[t] for t in ts) for ts in item_terms], weights)

    scaled = F.lit(75).cast("decimal(20,0)") * F.col("n_terms") * F.lit(n_docs)
    rows = rows.where(F.octet_length("bag") > 0).withColumn("m", F.lit(25) + F.floor(scaled / F.lit(max(1, n_all))).cast("bigint"))
    rows = rows.select("id", "m", "bag", F.xxhash64("bag", "m").alias("signature"))
    classes = rows.groupBy("signature", "m", "bag").agg(F.coalesce(F.min("id"), F.lit(int(NO_ID))).alias("first"))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "first", "signature", "m")
    ranked = best_classes(classes, postings, k).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
    best_path = scratch_dir(spark, "best-classes")
    ranked.drop("place").write.parquet(best_path)
    best = spark.read.parquet(best_path)

    # Rows that share a hash with a wanted class are told apart by content. Each task keeps the k
    # smallest ids of a class before they are shuffled, so a large class is no large group.
    alike = rows.join(best.select("signature", "m").distinct(), ["signature", "m"])
    by_id = Window.partitionBy("signature", "m", "bag").orderBy(F.asc_nulls_last("id"))
    members = alike.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k).withColumn(
        "first", F.coalesce(F.min("id").over(Window.partitionBy("signature", "m", "bag")), F.lit(int(NO_ID))))
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = best.join(members.select("signature", "m", "first", "id"), ["signature", "m", "first"]).withColumn("rank", F.row_number().over(by_rank))
    return found.where(F.col("rank") <= k).select("item", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K, *, id_col: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item id, rank, document id, score)``: each item's ``k`` best documents with a score above
    0, ranked from 1, equal scores by ascending id."""
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema[item_id].dataType.simpleString()
    items = items.select(F.col(item_id).alias("item_key"), F.col(item_text).alias("words"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    results = []
    for b in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_key", "words"), F.lit(blocks)) == b).collect()]
        keys = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"item BIGINT, item_key {kind}")
        results.append(_search_block(docs, block, k, id_col, text).join(keys, "item"))
    return reduce(DataFrame.union, results).select(
        F.col("item_key").alias(item_id), "rank", F.col("id").alias(id_col), "score")
