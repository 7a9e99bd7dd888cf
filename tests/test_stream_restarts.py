"""Streams that stop between or within batches end with the rows of one that doesn't."""

from __future__ import annotations

import datetime as dt

import pytest

from vecsearch.functions.encoders import HashingEncoder
from vecsearch.operators import catalog as C
from vecsearch.operators.buckets import BucketedTable
from vecsearch.operators.index import index_rows
from vecsearch.operators.index_sync import index_table
from vecsearch.sources.tables import PRODUCT_COLUMNS
from vecsearch.streaming.catalog import upsert_stream

PRODUCT = "product_id BIGINT, product_name STRING, product_class STRING, category_hierarchy STRING, product_description STRING, " \
          "product_features STRING, rating_count FLOAT, average_rating FLOAT, review_count FLOAT"


def stop_once(monkeypatch, owner, name, at):
    """Make the ``at``-th call of a method fail, as a lost driver would."""
    whole, calls = getattr(owner, name), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == at:
            raise RuntimeError("stopped")
        return whole(*args, **kwargs)

    monkeypatch.setattr(owner, name, failing)


def test_catalogue_and_index_after_stops(spark, tmp_dir, monkeypatch):
    rows = [(i, f"chair {i}", *[None] * 7) for i in range(30)]
    products = spark.createDataFrame(rows, PRODUCT)
    # Made-up changes: every file renames some products, late ones among them.
    files = [[(10 * f + i, dt.datetime(2026, 3, 1 + (f * 2) % 5, i), 3 * i, f"lamp {f} {i}", *[None] * 7) for i in range(8)] for f in range(3)]
    schema = f"update_id BIGINT, updated_at TIMESTAMP, {PRODUCT}"
    for f in files:
        spark.createDataFrame(f, schema).select("update_id", "updated_at", *PRODUCT_COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    changes = spark.read.parquet(f"{tmp_dir}/in")

    def run():
        return upsert_stream(spark, f"{tmp_dir}/in", products, f"{tmp_dir}/catalog", f"{tmp_dir}/checkpoint", changes.schema,
                             index_path=f"{tmp_dir}/index", encoder=HashingEncoder())

    stop_once(monkeypatch, BucketedTable, "write", 4)  # after the first batch's catalogue, before its index
    with pytest.raises(Exception, match="stopped"):
        run()
    found = run()
    merged = C.merge_catalog(products, changes)
    assert found.exceptAll(merged.select(found.columns)).isEmpty() and found.count() == merged.count() == 30
    index, rebuilt = index_table(spark, f"{tmp_dir}/index").read(), index_rows(merged, HashingEncoder())
    assert index.exceptAll(rebuilt).isEmpty() and index.count() == 30
