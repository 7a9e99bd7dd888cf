"""Streaming ingest of relevance judgments, one stored row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsearch.functions.grades import label_score
from vecsearch.session import committed_versions, path_exists
from vecsearch.streaming.common import file_stream, run_to_end

STORED_SCHEMA = "id BIGINT, query_id BIGINT, product_id BIGINT, label STRING, label_score DOUBLE"


def judgment_ingest_stream(spark: SparkSession, judgments_path: str, table: str, checkpoint: str, schema,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Grade arriving judgments and append those whose id is not stored yet.

    Batch ``b`` writes ``table/batch=<b>`` after an anti join with the batches before it,
    so a replayed batch rewrites its own rows and never drops them as already stored.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["id"]).select("id", "query_id", "product_id", "label")
        earlier = [b for b in committed_versions(spark, table, "batch") if b < batch_id]
        if earlier:
            stored = spark.read.parquet(*[f"{table}/batch={b}" for b in earlier]).select("id")
            fresh = fresh.join(stored, "id", "left_anti")
        fresh.withColumn("label_score", label_score("label")).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    stream = file_stream(spark, judgments_path, schema, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint))
    if not path_exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.parquet(table).select("id", "query_id", "product_id", "label", "label_score")
