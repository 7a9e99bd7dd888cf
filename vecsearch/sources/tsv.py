"""Tab-separated inputs with a header row, bound by position to a fixed schema.

Header names are ignored; an empty field reads as NULL; an unparsable number becomes NULL
and the record survives; short records are padded with NULL and extra fields dropped.
Quoted fields may hold tabs, newlines and doubled quotes (``escape='"'``, ``multiLine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vecsearch.sources.tables import JUDGMENT_SCHEMA, PRODUCT_SCHEMA, QUERY_SCHEMA


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, *, multi_line: bool = True) -> DataFrame:
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def read_products_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, PRODUCT_SCHEMA)


def read_queries_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, QUERY_SCHEMA)


def read_judgments_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, JUDGMENT_SCHEMA)
