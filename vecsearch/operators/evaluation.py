"""Agreement of an encoder with the relevance grades: mean cosine, Pearson correlation and
cosine loss over judged pairs, overall or per group, plus a metrics history table.

Every product is embedded once and its vector joined to the judgments by id. Judgments bring the
short query text to that join and it is embedded there, as a vector for each judgment would be
many times larger to shuffle. The cosine is an Arrow UDF and the metrics are one aggregate
(grouped or global) with partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsearch.functions.encoders import Encoder, SuppliedVectors
from vecsearch.functions.vectors import pair_cosine, pair_sq_l2
from vecsearch.operators.catalog import graded_judgments, product_texts
from vecsearch.session import ship_package


def judged_vectors(judgments: DataFrame, queries: DataFrame, products: DataFrame, encoder: Encoder) -> DataFrame:
    """``(id, query_id, query_class, product_id, score, qvec, pvec)`` of every judged pair whose
    query and product both have a text; ``score`` is the grade."""
    ship_package(judgments.sparkSession)
    q = queries.select("query_id", "query_class", "query").where(F.col("query").isNotNull())
    p = product_texts(products).select("product_id", "product_text").where(F.col("product_text").isNotNull())
    graded = graded_judgments(judgments).select("id", "query_id", "product_id", F.col("label_score").alias("score"))
    vectors = encoder.transform(p, "product_text", "pvec").drop("product_text")
    # A sort-merge join: the size of vectors made from texts is estimated too low, and all would be broadcast.
    pairs = graded.join(q, "query_id").join(vectors.hint("merge"), "product_id")
    return pairs.withColumn("qvec", encoder.column("query")).select(
        "product_id", "query_id", "id", "score", "query_class", "qvec", "pvec")


def supplied_pair_vectors(pairs: DataFrame, query_vectors: SuppliedVectors, product_vectors: SuppliedVectors) -> DataFrame:
    """Pairs whose query and product both have a usable supplied vector."""
    with_q = query_vectors.lookup(pairs, "query_id", "qvec", how="inner")
    return product_vectors.lookup(with_q, "product_id", "pvec", how="inner")


def with_cosine(pairs_with_vectors: DataFrame) -> DataFrame:
    return pairs_with_vectors.withColumn("cosine", pair_cosine("qvec", "pvec"))


def with_distance(pairs_with_vectors: DataFrame) -> DataFrame:
    return pairs_with_vectors.withColumn("distance", pair_sq_l2("qvec", "pvec"))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation; NULL for fewer than two rows or a constant side."""
    defined = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(defined, r)


def metric_columns(cos: str = "cosine", grade: str = "score") -> list[Column]:
    return [
        F.avg(cos).alias("cos_sim"),
        pearson(cos, grade).alias("corr_coef"),
        F.count(F.lit(1)).alias("n_pairs"),
    ]


def loss_column(cos: str = "cosine", grade: str = "score") -> Column:
    return F.avg(F.pow(F.col(cos) - F.col(grade), 2)).alias("loss")


def evaluate(pairs_with_cosine: DataFrame, by: list[str] | None = None, with_loss: bool = False) -> DataFrame:
    """One metrics row (or one per group of ``by``): cos_sim, corr_coef, n_pairs [, loss]."""
    cols = metric_columns()
    if with_loss:
        cols.append(loss_column())
    if by:
        return pairs_with_cosine.groupBy(*by).agg(*cols)
    return pairs_with_cosine.agg(*cols)


def by_grade(pairs_with_cosine: DataFrame) -> DataFrame:
    return pairs_with_cosine.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("cosine").alias("mean_cosine")
    )


def cosine_loss(pairs_with_cosine: DataFrame) -> DataFrame:
    return pairs_with_cosine.agg(loss_column(), F.count(F.lit(1)).alias("n_pairs"))


METRICS_SCHEMA = "run_name STRING, encoder STRING, cos_sim DOUBLE, corr_coef DOUBLE, n_pairs BIGINT, recorded_at TIMESTAMP"


def record_metrics(spark: SparkSession, table_path: str, run_name: str, encoder_name: str, metrics: DataFrame) -> DataFrame:
    """Append one row for a run to the metrics table at ``table_path`` (never rewritten)."""
    row = metrics.select(
        F.lit(run_name).alias("run_name"),
        F.lit(encoder_name).alias("encoder"),
        "cos_sim",
        "corr_coef",
        "n_pairs",
        F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp").alias("recorded_at"),
    )
    row.coalesce(1).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
