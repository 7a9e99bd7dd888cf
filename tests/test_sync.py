"""Catalogue and index follow their feeds, and only touched buckets are written."""

from __future__ import annotations

import datetime as dt

import pytest

from vecsearch.functions.encoders import HashingEncoder
from vecsearch.operators.buckets import BucketedTable
from vecsearch.operators.index_sync import index_table
from vecsearch.plans import sync
from vecsearch.sources.tables import PRODUCT_COLUMNS

PRODUCT = "product_id BIGINT, product_name STRING, product_class STRING, category_hierarchy STRING, product_description STRING, " \
          "product_features STRING, rating_count FLOAT, average_rating FLOAT, review_count FLOAT"
DAY = dt.datetime(2026, 3, 1)


def product(i, name, text=None):
    return (i, name, None, None, text, None, None, None, None)


def feed(spark, rows):
    """Made-up changes ``(update_id, day, product row)``."""
    table = spark.createDataFrame([(u, DAY + dt.timedelta(d), *p) for u, d, p in rows], f"update_id BIGINT, updated_at TIMESTAMP, {PRODUCT}")
    return table.select("update_id", "updated_at", *PRODUCT_COLUMNS)


def removed(spark, rows):
    return spark.createDataFrame([(n, DAY + dt.timedelta(d), i) for n, (d, i) in enumerate(rows)], "removal_id BIGINT, removed_at TIMESTAMP, product_id BIGINT")


def test_feeds_in_any_order_and_repeated(spark, tmp_dir):
    products = spark.createDataFrame([product(i, f"chair {i}") for i in range(8)] + [product(3, "chair 3")], PRODUCT)
    changes = [(1, 1, product(1, "red chair")), (2, 5, product(2, "blue chair")), (3, 5, product(2, "green chair")), (4, 9, product(5, None)),
               (5, 3, product(20, "new lamp", " ")), (6, 7, product(6, "back again"))]
    gone = [(0, 0), (1, 1), (4, 2), (5, 6), (2, 20), (9, 99), (9, 99)]  # 1 and 20: 1 at its change's time, 20 before
    expected = {2: "green chair", 3: "chair 3", 4: "chair 4", 6: "back again", 7: "chair 7", 20: " "}
    for n, (c, g) in enumerate([(changes, gone), (changes[::-1] + changes[:2], gone[::-1] + gone)]):
        found = sync.sync_catalog(spark, f"{tmp_dir}/{n}", products, feed(spark, c), removed(spark, g), HashingEncoder())
        assert {r.product_id: r.product_text for r in found.collect()} == expected
        assert found.count() == len(expected)


def test_one_change_rewrites_one_bucket(spark, tmp_dir):
    products = spark.createDataFrame([product(i, f"chair {i}") for i in range(200)], PRODUCT)
    none = removed(spark, [(0, 999)])

    class Counting(HashingEncoder):
        """Fails on texts that are already indexed."""

        def matrix(self, texts):
            assert not [t for t in texts if t and t.startswith("chair")]
            return super().matrix(texts)

    sync.sync_catalog(spark, tmp_dir, products, feed(spark, []), none, HashingEncoder())
    before = set(index_table(spark, f"{tmp_dir}/index").folders())
    changed = [(1, 1, product(7, "one new text"))]
    rows = sync.sync_catalog(spark, tmp_dir, products, feed(spark, changed), none, Counting())
    after = set(index_table(spark, f"{tmp_dir}/index").folders())
    assert rows.count() == 200 and len(before - after) == len(after - before) == 1
    sync.sync_catalog(spark, tmp_dir, products, feed(spark, changed), none, Counting())
    assert set(index_table(spark, f"{tmp_dir}/index").folders()) == after
    # withdrawn, then listed again
    rows = sync.sync_catalog(spark, tmp_dir, products, feed(spark, changed), removed(spark, [(2, 7)]), Counting())
    assert rows.count() == 199 and rows.where("product_id = 7").isEmpty()
    back = changed + [(2, 3, product(7, "listed again"))]
    rows = sync.sync_catalog(spark, tmp_dir, products, feed(spark, back), removed(spark, [(2, 7)]), Counting())
    assert [r.product_text for r in rows.where("product_id = 7").collect()] == ["listed again"]


def test_a_stopped_commit_is_not_read(spark, tmp_dir):
    table = BucketedTable(spark, tmp_dir, "id", spark.createDataFrame([], "id BIGINT, x STRING").schema, buckets=4)
    table.sync(spark.createDataFrame([(i, "a") for i in range(20)], "id BIGINT, x STRING"))
    spark.createDataFrame([(1, "lost")], "id BIGINT, x STRING").write.parquet(f"{tmp_dir}/data/commit=1/bucket=0")
    again = BucketedTable(spark, tmp_dir, "id", table.schema)
    assert again.buckets == 4 and again.read().where("x = 'lost'").isEmpty()
    assert again.sync(spark.createDataFrame([], table.schema)) == [0, 1, 2, 3] and again.read().isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refreshed_index_equals_a_rebuild(spark, which, request):
    folder = request.getfixturevalue(which)
    from vecsearch.operators import catalog as C
    from vecsearch.operators.index import index_rows
    from vecsearch.sources import tables

    merged = C.merge_catalog(tables.products(spark, folder), tables.catalog_updates(spark, folder))
    rebuilt = index_rows(merged, HashingEncoder())
    refreshed = sync.index_incremental_refresh(spark, folder)
    assert refreshed.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(refreshed).isEmpty()
