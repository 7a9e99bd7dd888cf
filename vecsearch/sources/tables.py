"""Readers for the delivered tables and their fixed schemas.

Every reader takes the folder that holds the tables, so a job can point at any copy of
the data. Parquet scans keep projection and filter pushdown: callers select the columns
they need and Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("category hierarchy", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_features", T.StringType()),
        T.StructField("rating_count", T.FloatType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("review_count", T.FloatType()),
    ]
)

QUERY_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("query_class", T.StringType()),
    ]
)

JUDGMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_class",
    "category_hierarchy",
    "product_description",
    "product_features",
    "rating_count",
    "average_rating",
    "review_count",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the columns of ``df`` to ``schema`` by position, casting each to its type.

    Missing trailing columns become NULL and extra columns are dropped, as a positional
    reader does with short and long records.
    """
    cols = df.columns
    out = []
    for i, field in enumerate(schema.fields):
        if i < len(cols):
            out.append(F.col(f"`{cols[i]}`").cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows as delivered (copies of a product are identical rows)."""
    return read_table(spark, folder, "product_catalog")


def queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_queries")


def judgments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "relevance_judgments")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_updates")


def catalog_removals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_removals")


def product_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_vectors")


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_vectors")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
