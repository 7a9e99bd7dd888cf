"""Exact duplicates by progressive refinement.

Rows are grouped by length and by a hash of their first characters, which one scan yields
together. Only groups with several rows are compared by a hash of the full content; the rest
are known to be unique. The rows of a large group are spread over tasks. Everything runs as
DataFrame operations.

Null texts are equal to empty ones. Of equal texts, the row with the largest id stays; rows
that share text and id are the same document and share its fate. A row without an id stays
only if no equal row has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.skew import join_spread
from vecsearch.session import scratch_dir

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, *, digest: bool = False, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept)`` for every row, and with ``digest`` also
    ``text_sha256``, the content hash of unique rows too."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", "text", F.octet_length("text").alias("size"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("head"))
    alike = rows.groupBy("size", "head").agg(F.count("*").alias("alike")).where("alike > 1")
    full = F.sha2("text", 256)
    hashed = join_spread(rows, alike, ["size", "head"], "id").select(
        "id", "size", F.when(F.col("alike").isNotNull(), full).alias("full"), *([full.alias("text_sha256")] if digest else []))
    path = scratch_dir(spark, "content-hashes")
    hashed.write.parquet(path)
    hashed = spark.read.parquet(path)
    copies = hashed.where("full IS NOT NULL").groupBy("size", "full").agg(
        F.max("id").alias("keep"), F.count("*").alias("copies")).where("copies > 1")
    found = join_spread(hashed, copies, ["size", "full"], "id")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), *(["text_sha256"] if digest else []))
