"""Streaming merge of the catalogue change feed, and index maintenance from it.

Catalogue and index are stored in buckets of product ids. A micro-batch reads the buckets that
its products fall in, merges its changes and writes those buckets again; the others stay. The
merge keeps the latest image per product by (``updated_at``, ``update_id``), so late and
re-delivered updates never overwrite a newer image, and a batch that is run again after a stop
changes nothing that it had stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsearch.functions.encoders import Encoder
from vecsearch.operators import catalog as C
from vecsearch.operators.buckets import BucketedTable
from vecsearch.operators.index_sync import sync_index
from vecsearch.session import ship_package
from vecsearch.streaming.common import file_stream, run_to_end


def upsert_stream(spark: SparkSession, updates_path: str, products: DataFrame, table: str, checkpoint: str,
                  schema, max_files_per_trigger: int = 1, index_path: str | None = None,
                  encoder: Encoder | None = None) -> DataFrame:
    """Merge the change feed at ``updates_path`` into the catalogue at ``table``.

    With ``index_path`` and ``encoder`` every batch also updates the index: changed
    texts are re-embedded, unchanged rows keep their vectors, NULL texts are dropped.
    """
    ship_package(spark)
    delivered = C.catalog_images(products)
    catalog = BucketedTable(spark, table, "product_id", delivered.schema)
    if not catalog.commits():
        catalog.sync(delivered)
    indexed = index_path is not None and encoder is not None
    if indexed:
        sync_index(spark, index_path, catalog.read(), encoder, n_buckets=catalog.buckets)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        buckets = [r.bucket for r in batch.select(catalog.bucket().alias("bucket")).distinct().collect()]
        if buckets:
            catalog.sync(C.latest_images(catalog.read(buckets).unionByName(C.update_images(batch))), buckets=buckets)
            if indexed:
                sync_index(spark, index_path, catalog.read(buckets), encoder, buckets)

    stream = file_stream(spark, updates_path, schema, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    return catalog.read()
