"""Encode a table of texts to token ids and back.

The most frequent words of the whole table are counted on Spark and compiled into a lexicon
that is memory-mapped by every Python worker. A batch looks its distinct words up there and
merges only the unseen ones, so results never depend on what the lexicon holds.

A null text encodes to no ids. Rows are independent: repeated rows and extra columns pass.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.bpe import ByteBPE
from vecsearch.llm.lexicon import Lexicon, compile_lexicon
from vecsearch.session import scratch_dir, ship_package

LEXICON_WORDS = 50_000


def frequent_words(docs: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent space-separated words over all rows, ties in word order."""
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where(F.col("word").rlike(r"^[!-~¡-ɏ]{1,40}$"))
    path = scratch_dir(docs.sparkSession, "word-counts")
    words.groupBy("word").agg(F.count("*").alias("n"), F.floor(8 * F.log2(F.count("*"))).alias("size")).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    # Only words of the sizes that the most frequent ones have are sorted and sent to the driver.
    least, seen = 0, 0
    for size, n in sorted(map(tuple, counted.groupBy("size").count().collect()), reverse=True):
        least, seen = size, seen + n
        if seen >= limit:
            break
    return [r["word"] for r in counted.where(F.col("size") >= least).orderBy(F.desc("n"), "word").limit(limit).collect()]


def ship_lexicon(docs: DataFrame, bpe: ByteBPE, text: str = "text") -> str:
    """Compile the table's frequent words and hand the file to every executor; its name."""
    words = [w for w in frequent_words(docs, text) if not any(s in w for s in bpe.special)]
    lexicon = compile_lexicon({w.encode(): ids for w, ids in zip(words, bpe.merge_units(words))})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="vecsearch-lexicon-"), name)
    np.save(path, lexicon)
    docs.sparkSession.sparkContext.addFile(path)
    return name


class LexiconEncoder:
    """Encodes batches with a shipped lexicon in front of the exact merges."""

    def __init__(self, bpe: ByteBPE, name: str):
        self.bpe = bpe
        self.lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))

    def learn(self, units: list[str]) -> list[bytes]:
        ids = self.lexicon.find([u.encode() for u in units])
        unseen = [i for i, x in enumerate(ids) if x is None]
        for i, merged in zip(unseen, self.bpe.merge_units([units[i] for i in unseen])):
            ids[i] = merged
        return ids

    def encode(self, texts: list[str | None]):
        return self.bpe.encode_batch(texts, self.learn)


def encode_texts(docs: DataFrame, bpe: ByteBPE, *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, ids ARRAY<INT>)``: the token ids of every whole text."""
    ids = pa.list_(pa.int32())
    return _map_ids(docs, bpe, id_col, text, "ids ARRAY<INT>",
                    lambda _, rows: [pa.array([np.frombuffer(r, "<i4") for r in rows], ids)])


def decode_ids(encoded: DataFrame, bpe: ByteBPE, *, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(id, text)``: the text of every row's ids; null ids give an empty text."""
    ship_package(encoded.sparkSession)
    payload = encoded.sparkSession.sparkContext.broadcast(bpe)

    def kernel(batches):
        for batch in batches:
            texts = [payload.value.decode(np.array(x or [], np.int64)).decode() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return encoded.select(id_col, ids).mapInArrow(kernel, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, text STRING")


def encoding_digests(docs: DataFrame, bpe: ByteBPE, *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: encode every text, decode its ids again
    and keep digests of both: of the decimal ids joined by commas, and of the decoded text."""
    names = None

    def digests(codec: ByteBPE, rows: list[bytes]):
        nonlocal names
        names = names or list(map(str, range(len(codec.token_bytes))))
        n, a, b = [], [], []
        for row in rows:
            ids = np.frombuffer(row, "<u4")
            n.append(len(ids))
            a.append(hashlib.sha256(",".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest())
            b.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return [pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())]

    return _map_ids(docs, bpe, id_col, text, "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING", digests)


def _map_ids(docs: DataFrame, bpe: ByteBPE, id_col: str, text: str, schema: str, columns) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    name = ship_lexicon(docs, bpe, text)
    payload = spark.sparkContext.broadcast(bpe)
    fields = [id_col, *(f.split(" ")[0] for f in schema.split(", "))]

    def kernel(batches):
        encoder = LexiconEncoder(payload.value, name)
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                rows = list(encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(payload.value, rows)], fields)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(kernel, f"`{id_col}` {kind}, {schema}")
