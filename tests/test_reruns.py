"""Jobs that run again into the same folder, or after a stop, leave each product once."""

from __future__ import annotations

import os

import pytest

from vecsearch.operators import index as I
from vecsearch.functions.encoders import HashingEncoder
from vecsearch.sources.tables import PRODUCT_COLUMNS


@pytest.fixture
def catalogue(spark):
    floats = ("rating_count", "average_rating", "review_count")
    kinds = ", ".join(f"{c} {'BIGINT' if c == 'product_id' else 'FLOAT' if c in floats else 'STRING'}" for c in PRODUCT_COLUMNS)
    products = [(i, f"desk {i}", None, None, f"oak desk number {i}", None, None, None, None) for i in range(1, 7)]
    queries = spark.createDataFrame([(1, "oak desk", None), (2, "number 3", None)], "query_id BIGINT, query STRING, query_class STRING")
    judgments = [(10 * q + p, q, p, "Exact" if p % 2 else "Irrelevant") for q in (1, 2) for p in range(1, 7)]
    return spark.createDataFrame(products, kinds), queries, spark.createDataFrame(judgments, "id BIGINT, query_id BIGINT, product_id BIGINT, label STRING")


def saved_ids(spark, path):
    return sorted(r.product_id for r in I.read_rows(spark, path).collect())


def test_build_stopped_while_describing_its_encoder_resumes(spark, catalogue, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "encoder", "meta"))
    assert I.create_or_append(spark, tmp_dir, catalogue[0], HashingEncoder()).count() == 6
