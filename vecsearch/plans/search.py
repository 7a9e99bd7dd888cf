"""Named search queries over a folder of delivered tables.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; the index is built on the fly from the catalogue with the default encoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsearch.functions.encoders import HashingEncoder, SuppliedVectors
from vecsearch.operators.catalog import distinct_products, with_product_text
from vecsearch.operators.evaluation import judged_vectors, with_distance
from vecsearch.operators.index import index_rows
from vecsearch.operators.keywords import fuse_rankings, keyword_search
from vecsearch.operators.knn import knn_join
from vecsearch.operators.replay import image_periods, replay_requests
from vecsearch.operators.search import batch_search, search
from vecsearch.sources import tables

from vecsearch.plans.reference_sql import DOCUMENT_QUERY, PRODUCT_QUERY


def catalog_index(spark: SparkSession, folder: str, encoder=None) -> DataFrame:
    return index_rows(tables.products(spark, folder), encoder or HashingEncoder())


def product_search_top5(spark: SparkSession, folder: str, text: str = PRODUCT_QUERY, k: int = 5) -> DataFrame:
    """The five catalogue products nearest one free-text query."""
    enc = HashingEncoder()
    return search(spark, catalog_index(spark, folder, enc), enc, text, k)


def batch_query_search(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five nearest products for every stored query, as one kNN join."""
    enc = HashingEncoder()
    return batch_search(tables.queries(spark, folder), catalog_index(spark, folder, enc), enc, k)


def request_batch_search(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every logged request (once per request_id) answered with its own result count."""
    enc = HashingEncoder()
    reqs = tables.requests(spark, folder).dropDuplicates(["request_id"])
    return batch_search(reqs, catalog_index(spark, folder, enc), enc, k, query_id="request_id", k_col="k")


def request_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request answered from the catalogue as it stood at that moment, following the
    change and removal feeds; ``update_id`` names the change that made the image found."""
    images = image_periods(tables.products(spark, folder), tables.catalog_updates(spark, folder), tables.catalog_removals(spark, folder))
    return replay_requests(tables.requests(spark, folder).dropDuplicates(["request_id"]), images, HashingEncoder(), k_col="k")


def similar_products_top5(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every indexed product, the five most similar other products."""
    idx = catalog_index(spark, folder)
    return knn_join(idx, idx, k, query_id="product_id", index_id="product_id", exclude_self=True,
                    out_index_id="neighbor_id")


def embeddings_knn_top5(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exact five nearest neighbours (itself included) of every shared embedding."""
    emb = tables.embeddings(spark, folder).where(F.col("embedding").isNotNull())
    return knn_join(emb, emb, k, query_id="vec_id", index_id="vec_id", out_index_id="neighbor_id")


def document_index(spark: SparkSession, folder: str, encoder=None) -> DataFrame:
    enc = encoder or HashingEncoder()
    docs = tables.documents(spark, folder).select(F.col("doc_id"), F.col("text")).where(F.col("text").isNotNull())
    return enc.transform(docs, "text", "embedding")


def document_search(spark: SparkSession, folder: str, text: str = DOCUMENT_QUERY, k: int = 5) -> DataFrame:
    """The five documents nearest a free-text query."""
    enc = HashingEncoder()
    idx = document_index(spark, folder, enc)
    if text is None:
        return spark.createDataFrame([], "rank INT, doc_id BIGINT, score DOUBLE")
    q = enc.transform(spark.createDataFrame([(0, text)], "qid BIGINT, q STRING"), "q")
    return knn_join(q, idx, k, query_id="qid", index_id="doc_id").select("rank", "doc_id", "score")


def document_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document embedded with the default encoder (whole texts)."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    return HashingEncoder().transform(docs, "text", "embedding").select("doc_id", "embedding")


def query_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored query embedded with the default encoder."""
    q = tables.queries(spark, folder).select("query_id", "query")
    return HashingEncoder().transform(q, "query", "embedding").select("query_id", "embedding")


def pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Search distance between the query and product text of every judged pair."""
    pairs = judged_vectors(tables.judgments(spark, folder), tables.queries(spark, folder), tables.products(spark, folder), HashingEncoder())
    return with_distance(pairs).select("id", "query_id", "product_id", "distance")


def supplied_products(spark: SparkSession, folder: str) -> SuppliedVectors:
    return SuppliedVectors(tables.product_vectors(spark, folder), "product_id", dim=64)


def supplied_queries(spark: SparkSession, folder: str) -> SuppliedVectors:
    return SuppliedVectors(tables.query_vectors(spark, folder), "query_id", dim=64)


def searchable_products(spark: SparkSession, folder: str) -> DataFrame:
    return (
        with_product_text(distinct_products(tables.products(spark, folder)))
        .where(F.col("product_text").isNotNull())
        .select("product_id", "product_name", "product_text")
    )


def supplied_vector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Products embedded by the supplied encoder: its usable vector, or NULL."""
    prods = searchable_products(spark, folder).select("product_id")
    return supplied_products(spark, folder).lookup(prods, "product_id", how="left").select("product_id", "embedding")


def supplied_index_rows(spark: SparkSession, folder: str) -> DataFrame:
    prods = searchable_products(spark, folder)
    return supplied_products(spark, folder).lookup(prods, "product_id", how="inner").select(
        "product_id", "product_name", "product_text", "embedding"
    )


def supplied_vector_search(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top five products for every query, with the supplied query and product vectors."""
    qs = supplied_queries(spark, folder).lookup(tables.queries(spark, folder).select("query_id"), "query_id", how="inner")
    return knn_join(qs, supplied_index_rows(spark, folder), k, query_id="query_id", index_id="product_id")


def hybrid_search(spark: SparkSession, folder: str, k: int = 5, depth: int = 100) -> DataFrame:
    """The ``k`` products that rank best for every query by its words and by its supplied vector,
    out of the ``depth`` best of either; rare words such as brands then count beside meaning."""
    by_words = keyword_search(tables.queries(spark, folder), searchable_products(spark, folder), depth)
    return fuse_rankings(by_words, supplied_vector_search(spark, folder, depth), k, "keyword_rank", "vector_rank")


def supplied_vector_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Index the catalogue with the supplied vectors; vectors of the wrong length are
    written to a report table next to the index instead of being indexed."""
    from vecsearch.operators.index import append_rows, open_index
    from vecsearch.session import scratch_dir

    path = path or scratch_dir(spark, "supplied_vector_index")
    sup = supplied_products(spark, folder)
    sup.wrong_length().write.mode("overwrite").parquet(f"{path}/wrong_length")
    append_rows(spark, path, supplied_index_rows(spark, folder), sup, new_only=True)
    return open_index(spark, path, sup)
