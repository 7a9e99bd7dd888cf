"""An index stored in buckets of product ids, kept in line with the catalogue bucket by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsearch.functions.encoders import Encoder
from vecsearch.operators.buckets import BucketedTable
from vecsearch.operators.catalog import with_product_text
from vecsearch.operators.index import INDEX_SCHEMA, embed_rows, ensure_encoder
from vecsearch.session import ship_package


def index_table(spark: SparkSession, path: str, n_buckets: int | None = None) -> BucketedTable:
    return BucketedTable(spark, path, "product_id", INDEX_SCHEMA, n_buckets)


def sync_index(spark: SparkSession, path: str, images: DataFrame, encoder: Encoder, buckets: list[int] | None = None,
               n_buckets: int | None = None) -> BucketedTable:
    """Bring the index at ``path`` in line with current product images: only new and changed texts
    are embedded and only their buckets, and those of products that are gone, are written.

    With ``buckets``, the images are all those of these buckets, and no other bucket is read. A new
    index gets ``n_buckets``, which lets it share the buckets of another table."""
    ship_package(spark)
    ensure_encoder(spark, path, encoder)
    index = index_table(spark, path, n_buckets)
    texts = with_product_text(images).where("product_text IS NOT NULL").select("product_id", "product_name", "product_text")
    index.sync(texts, lambda rows: embed_rows(rows, encoder), buckets)
    return index
