"""Keep the catalogue and its index up to date with the change and removal feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsearch.functions.encoders import Encoder, HashingEncoder
from vecsearch.operators import catalog as C
from vecsearch.operators.buckets import BucketedTable
from vecsearch.operators.index_sync import sync_index
from vecsearch.session import scratch_dir
from vecsearch.sources import tables


def sync_catalog(spark: SparkSession, path: str, products: DataFrame, updates: DataFrame, removals: DataFrame, encoder: Encoder) -> DataFrame:
    """Merge both feeds into the stored catalogue under ``path`` and follow with its index; returns
    the index rows. The feeds may be delivered in any order and more than once."""
    current = C.withdraw(C.merge_catalog(products, updates), removals)
    catalog = BucketedTable(spark, f"{path}/catalog", "product_id", current.schema)
    catalog.sync(current)
    return sync_index(spark, f"{path}/index", catalog.read(), encoder).read()


def catalog_sync_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the delivered catalogue and its index, then apply the change and removal feeds."""
    path = path or scratch_dir(spark, "catalog_sync")
    products, updates = tables.products(spark, folder), tables.catalog_updates(spark, folder)
    removals = tables.catalog_removals(spark, folder)
    sync_catalog(spark, path, products, updates.limit(0), removals.limit(0), HashingEncoder())
    return sync_catalog(spark, path, products, updates, removals, HashingEncoder())


def index_incremental_refresh(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Index the delivered catalogue, then follow the change feed: only new and changed texts are
    embedded, and products whose text became NULL leave."""
    path = path or scratch_dir(spark, "index_incremental_refresh")
    products, encoder = tables.products(spark, folder), HashingEncoder()
    sync_index(spark, path, C.catalog_images(products), encoder)
    return sync_index(spark, path, C.merge_catalog(products, tables.catalog_updates(spark, folder)), encoder).read()
