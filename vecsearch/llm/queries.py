"""Named jobs over a folder of corpus tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes the session and the folder and returns one row per document, page or piece.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsearch.llm import (bbit_minhash, encoding, exact_copies, html_text, lexical_search, packing, personal_data, quality,
                          repeated_text, simhash, token_counts)
from vecsearch.llm.bpe import ByteBPE, load_bpe


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe(folder: str | None = None) -> ByteBPE:
    """The 50k byte-level vocabulary of a tokenizer folder."""
    return load_bpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    return encoding.encoding_digests(_table(spark, folder, "documents"), byte_bpe())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur again anywhere."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), byte_bpe())


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts and whether it is the one that stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"), digest=True)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    found = simhash.near_copies(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), byte_bpe())


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers in every document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_ordinal(quality.rated_sample(docs, _table(spark, folder, "labels")))
    return quality.score_quality(docs, model)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share most of their five-word shingles, and whether it stays."""
    found = bbit_minhash.near_copies(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
