"""Named catalogue queries: ingest, grades, texts, pairs and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsearch.operators import catalog as C
from vecsearch.session import scratch_dir
from vecsearch.sources import tables
from vecsearch.sources.tables import JUDGMENT_SCHEMA, PRODUCT_SCHEMA, QUERY_SCHEMA, bind_by_position


def ingest(spark: SparkSession, products: DataFrame, queries: DataFrame, judgments: DataFrame, out: str) -> DataFrame:
    """Store the three inputs as delivered, bound by position to their fixed schemas, with
    graded judgments; each table replaces earlier contents. Returns the stored judgments."""
    p = bind_by_position(products, PRODUCT_SCHEMA)
    q = bind_by_position(queries, QUERY_SCHEMA)
    j = bind_by_position(judgments, JUDGMENT_SCHEMA)
    j = j.withColumn("label_score", C.label_score_col())
    p.write.mode("overwrite").parquet(f"{out}/products")
    q.write.mode("overwrite").parquet(f"{out}/queries")
    j.write.mode("overwrite").parquet(f"{out}/judgments")
    return spark.read.parquet(f"{out}/judgments")


def catalog_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the delivered tables; running it again leaves the same stored tables."""
    out = out or scratch_dir(spark, "catalog_ingest")
    return ingest(spark, tables.products(spark, folder), tables.queries(spark, folder), tables.judgments(spark, folder), out)


def label_grades(spark: SparkSession, folder: str) -> DataFrame:
    return C.graded_judgments(tables.judgments(spark, folder))


def product_texts(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_texts(tables.products(spark, folder))


def judged_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = C.judged_pairs(tables.judgments(spark, folder), tables.queries(spark, folder), tables.products(spark, folder))
    return pairs.select("id", "query_id", "query", "product_id", "product_name", "product_text", "score")


def judgment_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable and quarantined judgments; return the quarantined ones with reasons."""
    out = out or scratch_dir(spark, "judgment_quarantine")
    usable, quarantined = C.split_judgments(tables.judgments(spark, folder), tables.queries(spark, folder), tables.products(spark, folder))
    usable.write.mode("overwrite").parquet(f"{out}/usable")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id", "query_id", "product_id", "label", "reason")


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_problems(tables.products(spark, folder))


def duplicate_product_texts(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_texts(tables.products(spark, folder))


def conflicting_judgments(spark: SparkSession, folder: str) -> DataFrame:
    return C.conflicting_judgments(tables.judgments(spark, folder))


def unjudged_products(spark: SparkSession, folder: str) -> DataFrame:
    return C.unjudged_products(tables.products(spark, folder), tables.judgments(spark, folder), tables.queries(spark, folder))


def judgment_summary_by_query(spark: SparkSession, folder: str) -> DataFrame:
    pairs = C.judged_pairs(tables.judgments(spark, folder), tables.queries(spark, folder), tables.products(spark, folder))
    return C.judgment_summary(pairs)


def catalog_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the catalogue and store it; a rerun gives the same rows."""
    out = out or scratch_dir(spark, "catalog_upsert")
    merged = C.merge_catalog(tables.products(spark, folder), tables.catalog_updates(spark, folder))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
