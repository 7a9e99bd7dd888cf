"""Search by words, and the fusion of its ranking with another one.

The words of the queries are broadcast and every task scores its own texts for all queries: a text's
gain from each word is computed once, and a query's scores are the sum of the gains of its words.
Only a task's best texts for each query travel to the final ranking, never the matches of a query and a text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsearch.operators.knn import TIE_DECIMALS, TopK, kth_score, tie_key
from vecsearch.operators.relevance import word_list
from vecsearch.session import scratch_dir, ship_package

#: How fast repeats of a word lose weight, and how much a text's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75
FUSION_OFFSET = 60
#: Queries that meet the texts together, those scored at once, and gains that a task holds at once.
BLOCK_QUERIES, SCORED_QUERIES, GAIN_CELLS = 32_768, 128, 4_000_000


def _best(scored: DataFrame, k: int, query_id: str, index_id: str) -> DataFrame:
    order = Window.partitionBy(query_id).orderBy(F.round("score", TIE_DECIMALS).desc(), index_id)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class BestTexts:
    """The ``k`` best texts of each query so far. A query is a list of places in ``rarity``, one for each word."""

    def __init__(self, queries: list[np.ndarray], words: pa.Array, rarity: np.ndarray, mean_length: float, k: int):
        self.words, self.rarity, self.mean_length = words, rarity, mean_length
        sizes = np.array([len(q) for q in queries])
        self.order = np.argsort(sizes, kind="stable")
        self.chunks = []
        for at in range(0, len(queries), SCORED_QUERIES):
            some = [queries[i] for i in self.order[at:at + SCORED_QUERIES]]
            # short lists are filled up with a place that no text gains from
            self.chunks.append(np.array([np.pad(q, (0, len(some[-1]) - len(q)), constant_values=len(rarity)) for q in some]))
        self.ks = np.full(SCORED_QUERIES, k)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)) for _ in self.chunks]
        self.far = [np.full(len(c), np.inf) for c in self.chunks]

    def gains(self, texts: pa.ListArray) -> np.ndarray:
        """What each text (column) gains from each word (row)."""
        length = pc.list_value_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        word = pc.fill_null(pc.index_in(texts.flatten(), value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(texts)), length)[word >= 0]
        place, f = np.unique(word[word >= 0] * len(texts) + row, return_counts=True)
        word, row = np.divmod(place, len(texts))
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / self.mean_length)
        out = np.zeros((len(self.rarity) + 1, len(texts)))
        out[word, row] = self.rarity[word] * (SATURATION + 1) * f / (f + norm[row])
        return out

    def add(self, ids: np.ndarray, texts: pa.ListArray) -> None:
        step = max(1, GAIN_CELLS // (len(self.rarity) + 1))
        for at in range(0, len(ids), step):
            self._add(ids[at:at + step], self.gains(texts.slice(at, step)))

    def _add(self, ids: np.ndarray, gains: np.ndarray) -> None:
        for c, words in enumerate(self.chunks):
            score = gains[words[:, 0]]
            for j in range(1, words.shape[1]):
                score += gains[words[:, j]]
            # scores that round to that of the last one kept may win by their id
            least = np.maximum(-self.far[c] - 2 * 10.0**-TIE_DECIMALS, np.nextafter(0, 1))
            near = np.flatnonzero(score >= least[:, None])
            if len(near):
                query, row = np.divmod(near, len(ids))
                found = query, ids[row], -score.ravel()[near], -tie_key(score.ravel()[near])
                self.best[c] = TopK._cut(tuple(np.concatenate(x) for x in zip(self.best[c], found)), self.ks)
                self.far[c] = kth_score(self.best[c], self.ks[:len(words)])

    def rows(self):
        """``(query, id, score)`` of the texts kept, for some queries at a time."""
        for c, (query, found, score, _) in enumerate(self.best):
            yield self.order[c * SCORED_QUERIES + query], found, -score


def keyword_search(queries: DataFrame, texts: DataFrame, k: int, *, query_id: str = "query_id", query: str = "query",
                   index_id: str = "product_id", text: str = "product_text") -> DataFrame:
    """``(query id, rank, index id, score)``: the ``k`` texts that match each query's words best.

    ``texts`` has one row per id with a non-null text. Rare words weigh more, repeats count less and
    less, and long texts need more of them. Texts without a word of the query are not found."""
    spark = queries.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "text-words")
    texts.select(F.col(index_id).cast("bigint").alias(index_id), word_list(text).alias("words")).write.parquet(f"{path}/texts")
    listed = spark.read.parquet(f"{path}/texts")
    n, length = listed.agg(F.count("*"), F.avg(F.size("words"))).first()
    asked = queries.select(query_id, F.explode(F.array_distinct(word_list(query))).alias("word"))
    holding = listed.select(F.explode(F.array_distinct("words")).alias("word")).join(
        asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked.join(holding, "word").groupBy(query_id).agg(F.sort_array(F.collect_list(F.struct("word", rarity.alias("rarity")))).alias("words")).write.parquet(
        f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    scored = [_score_block(asked.where(F.pmod(F.xxhash64(query_id), F.lit(blocks)) == b), listed, length or 1.0, k, query_id, index_id) for b in range(blocks)]
    return _best(reduce(DataFrame.union, scored), k, query_id, index_id).select(query_id, "rank", index_id, "score")


def _score_block(asked: DataFrame, listed: DataFrame, length: float, k: int, query_id: str, index_id: str) -> DataFrame:
    """``(query id, index id, score)``: every task's ``k`` best texts for each of some queries."""
    table = asked.select(query_id, "words").toArrow().combine_chunks()
    kind = f"`{query_id}` {asked.schema[query_id].dataType.simpleString()}, `{index_id}` BIGINT, score DOUBLE"
    if not table.num_rows:
        return asked.sparkSession.createDataFrame([], kind)
    lists = table.column("words").chunk(0)
    uses = lists.flatten()
    number = uses.field("word").dictionary_encode()
    places = number.indices.to_numpy().astype(np.int64)
    rarity = np.zeros(len(number.dictionary))
    rarity[places] = uses.field("rarity").to_numpy()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]
    payload = asked.sparkSession.sparkContext.broadcast((table.column(query_id).chunk(0), np.split(places, ends), number.dictionary, rarity))

    def kernel(batches):
        ids, queries, words, weights = payload.value
        best = BestTexts(queries, words, weights, length, k)
        for batch in batches:
            best.add(batch.column(0).to_numpy(), batch.column(1))
        for query, found, score in best.rows():
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(found), pa.array(score)], [query_id, index_id, "score"])

    return listed.select(index_id, "words").mapInArrow(kernel, kind)


def fuse_rankings(a: DataFrame, b: DataFrame, k: int, a_rank: str, b_rank: str, *, query_id: str = "query_id", index_id: str = "product_id") -> DataFrame:
    """The ``k`` best rows of two rankings together, by the sum of their reciprocal ranks.

    ``(query id, rank, index id, a_rank, b_rank, score)``; a rank is null where its list lacks the row."""
    both = a.select(query_id, index_id, F.col("rank").alias(a_rank)).join(
        b.select(query_id, index_id, F.col("rank").alias(b_rank)), [query_id, index_id], "full")
    score = sum(F.coalesce(1 / (FUSION_OFFSET + F.col(r)), F.lit(0.0)) for r in (a_rank, b_rank))
    return _best(both.withColumn("score", score), k, query_id, index_id).select(query_id, "rank", index_id, a_rank, b_rank, "score")
