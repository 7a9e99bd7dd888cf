"""Every query that has reference SQL returns the same rows as DuckDB at the 0.01 scale."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck
from vecsearch.plans import catalog, evaluation, search, sync
from vecsearch.plans.reference_sql import ORACLES

QUERIES = {
    "catalog_ingest": catalog.catalog_ingest,
    "label_grades": catalog.label_grades,
    "product_texts": catalog.product_texts,
    "judged_pairs": catalog.judged_pairs,
    "judgment_quarantine": catalog.judgment_quarantine,
    "catalog_validation": catalog.catalog_validation,
    "duplicate_product_texts": catalog.duplicate_product_texts,
    "conflicting_judgments": catalog.conflicting_judgments,
    "unjudged_products": catalog.unjudged_products,
    "judgment_summary_by_query": catalog.judgment_summary_by_query,
    "catalog_upsert": catalog.catalog_upsert,
    "index_incremental_refresh": sync.index_incremental_refresh,
    "query_embedding": search.query_embedding,
    "document_embedding": search.document_embedding,
    "product_search_top5": search.product_search_top5,
    "document_search": search.document_search,
    "batch_query_search": search.batch_query_search,
    "request_batch_search": search.request_batch_search,
    "similar_products_top5": search.similar_products_top5,
    "embeddings_knn_top5": search.embeddings_knn_top5,
    "pair_distances": search.pair_distances,
    "supplied_vector_lookup": search.supplied_vector_lookup,
    "supplied_vector_index": search.supplied_vector_index,
    "supplied_vector_search": search.supplied_vector_search,
    "pair_cosines": evaluation.pair_cosines,
    "mean_cosine": evaluation.mean_cosine,
    "relevance_correlation": evaluation.relevance_correlation,
    "encoder_evaluation": evaluation.encoder_evaluation,
    "evaluation_by_query_class": evaluation.evaluation_by_query_class,
    "evaluation_by_label": evaluation.evaluation_by_label,
    "cosine_loss": evaluation.cosine_loss,
    "search_quality_at_5": evaluation.search_quality_at_5,
    "supplied_vector_evaluation": evaluation.supplied_vector_evaluation,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    got = QUERIES[name](spark, sf001)
    expected = con.execute(ORACLES[name]).fetchall()
    assert got.columns == [d[0] for d in con.execute(ORACLES[name]).description]
    assert_same_rows(got.collect(), expected)
