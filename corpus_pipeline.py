"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents kept so far and the folder of the corpus tables.
Stages are written as Parquet and read again, so a lost executor repeats at most one stage.
Documents without an id cannot be dropped as copies; all other rows follow the stages' rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecsearch.llm import packing, personal_data, quality, simhash
from vecsearch.llm.exact_copies import exact_copies
from vecsearch.llm.queries import byte_bpe
from vecsearch.session import scratch_dir


def _renamed(docs: DataFrame) -> DataFrame:
    """The documents with ``given_`` before each name, so that no column meets one of a stage's own."""
    return docs.toDF(*(f"given_{c}" for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic and poor documents, judged by a model fitted on the rated ones."""
    model = quality.fit_ordinal(quality.rated_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    given = _renamed(docs)
    scored = quality.score_quality(given, model, id_col="given_doc_id", text="given_text", carry=tuple(given.columns))
    return scored.where("kept").select(given.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id, and one of repeated rows."""
    copies = exact_copies(docs).where("NOT kept").select(F.col("doc_id").alias("copy"))
    left = _renamed(docs).join(copies, F.col("given_doc_id") == F.col("copy"), "left_anti")
    repeats = Window.partitionBy("given_doc_id", F.xxhash64("given_text")).orderBy("given_doc_id")
    return left.withColumn("nth", F.row_number().over(repeats)).where("nth = 1").drop("nth").toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    copies = simhash.near_copies(docs, shingle_words=3, max_bits=2).where("doc_id != component_id")
    copies = copies.select(F.col("doc_id").alias("copy"))
    return _renamed(docs).join(copies, F.col("given_doc_id") == F.col("copy"), "left_anti").toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace emails, IP addresses, payment cards and phone numbers by their kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1,024."""
    return packing.pack_documents(docs, byte_bpe())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
