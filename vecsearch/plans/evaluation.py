"""Named evaluation queries: pair cosines, overall and grouped metrics, search quality,
the supplied encoder's metrics and the metrics history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsearch.functions.encoders import Encoder, HashingEncoder
from vecsearch.operators import catalog as C
from vecsearch.operators import evaluation as E
from vecsearch.operators.index import index_rows
from vecsearch.operators.search import batch_search
from vecsearch.plans.search import supplied_products, supplied_queries
from vecsearch.session import scratch_dir
from vecsearch.sources import tables


def pairs_of(spark: SparkSession, folder: str) -> DataFrame:
    return C.judged_pairs(tables.judgments(spark, folder), tables.queries(spark, folder), tables.products(spark, folder))


def pair_cosine_table(spark: SparkSession, folder: str, encoder: Encoder | None = None) -> DataFrame:
    return E.with_cosine(E.judged_vectors(tables.judgments(spark, folder), tables.queries(spark, folder),
                                          tables.products(spark, folder), encoder or HashingEncoder()))


def pair_cosines(spark: SparkSession, folder: str) -> DataFrame:
    return pair_cosine_table(spark, folder).select("id", "query_id", "product_id", "cosine", "score")


def mean_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return pair_cosine_table(spark, folder).agg(F.avg("cosine").alias("cos_sim"), F.count(F.lit(1)).alias("n_pairs"))


def relevance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pair_cosine_table(spark, folder).agg(
        E.pearson("cosine", "score").alias("corr_coef"), F.count(F.lit(1)).alias("n_pairs")
    )


def encoder_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return E.evaluate(pair_cosine_table(spark, folder))


def evaluation_by_query_class(spark: SparkSession, folder: str) -> DataFrame:
    return E.evaluate(pair_cosine_table(spark, folder), by=["query_class"])


def evaluation_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return E.by_grade(pair_cosine_table(spark, folder))


def cosine_loss(spark: SparkSession, folder: str) -> DataFrame:
    return E.cosine_loss(pair_cosine_table(spark, folder))


def search_quality(hits: DataFrame, judgments: DataFrame) -> DataFrame:
    """Per query: number of hits, hits with a judgment, and mean grade over hits (0 when
    a hit is unjudged); a hit's grade is the mean over that pair's judgments."""
    grades = (
        C.graded_judgments(judgments)
        .groupBy("query_id", "product_id")
        .agg(F.avg("label_score").alias("grade"))
    )
    return (
        hits.join(grades, ["query_id", "product_id"], "left")
        .groupBy("query_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("hits"),
            F.count("grade").cast("int").alias("judged_hits"),
            F.avg(F.coalesce(F.col("grade"), F.lit(0.0))).alias("mean_grade"),
        )
    )


def search_quality_at_5(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    enc = HashingEncoder()
    idx = index_rows(tables.products(spark, folder), enc)
    hits = batch_search(tables.queries(spark, folder), idx, enc, k)
    return search_quality(hits, tables.judgments(spark, folder))


def supplied_cosine_table(spark: SparkSession, folder: str) -> DataFrame:
    pairs = pairs_of(spark, folder)
    vecs = E.supplied_pair_vectors(pairs, supplied_queries(spark, folder), supplied_products(spark, folder))
    return E.with_cosine(vecs)


def supplied_vector_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return E.evaluate(supplied_cosine_table(spark, folder))


def metrics_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append the base and supplied runs to an append-only metrics table; return it."""
    path = path or scratch_dir(spark, "metrics_history")
    E.record_metrics(spark, path, "base", "default", encoder_evaluation(spark, folder))
    return E.record_metrics(spark, path, "supplied", "supplied", supplied_vector_evaluation(spark, folder))
