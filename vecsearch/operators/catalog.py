"""Relational preparation of the catalogue: one row per key, searchable texts, graded
judgments, judged pairs, data-quality reports and the merge of the change feed.

All of it is plain DataFrame work that Catalyst plans: de-duplication is a hash aggregate
on the key (partial aggregation before the shuffle), joins are equi-joins that Spark
broadcasts when a side is small and otherwise sort-merges, with AQE splitting skewed
partitions such as the one hot query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.functions.grades import is_known_label, label_score
from vecsearch.functions.text import is_blank, product_text
from vecsearch.sources.tables import PRODUCT_COLUMNS


def label_score_col(label: str = "label"):
    return label_score(label)


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product_id; delivered copies of a product are identical rows.

    Hash-partitioned by product_id into the session's shuffle partitions (or one per core,
    if more) and de-duplicated within each partition. The explicit count keeps the
    following encoding and search steps, which are CPU-heavy per byte, spread over that
    many tasks instead of being merged into a few by size.
    """
    spark = products.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return products.repartition(n, "product_id").dropDuplicates(["product_id"])


def distinct_judgments(judgments: DataFrame) -> DataFrame:
    """One row per judgment id; re-delivered rows are identical copies."""
    return judgments.dropDuplicates(["id"])


def with_product_text(products: DataFrame, out_col: str = "product_text") -> DataFrame:
    return products.withColumn(out_col, product_text("product_description", "product_name"))


def product_texts(products: DataFrame) -> DataFrame:
    """``(product_id, product_name, product_text)``, one row per product_id."""
    return with_product_text(distinct_products(products)).select("product_id", "product_name", "product_text")


def graded_judgments(judgments: DataFrame) -> DataFrame:
    """Judgments once per id with ``label_score``; keys and labels as stored."""
    return distinct_judgments(judgments).select(
        "id", "query_id", "product_id", "label", label_score("label").alias("label_score")
    )


def judged_pairs(judgments: DataFrame, queries: DataFrame, products: DataFrame) -> DataFrame:
    """Graded ``(query, product text)`` pairs with their ids; unknown or NULL keys drop out.

    Bag semantics: every judgment id is a pair, so a pair judged twice counts twice.
    """
    j = graded_judgments(judgments)
    q = queries.select("query_id", "query", "query_class")
    p = product_texts(products)
    return (
        j.join(q, "query_id", "inner")
        .join(p, "product_id", "inner")
        .select(
            "id",
            "query_id",
            "query",
            "query_class",
            "product_id",
            "product_name",
            "product_text",
            F.col("label_score").alias("score"),
        )
    )


def usable_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose query and product text are both present, as evaluation and training need."""
    return pairs.where(F.col("query").isNotNull() & F.col("product_text").isNotNull())


QUARANTINE_REASONS = ("null_key", "unknown_query", "unknown_product", "bad_label")


def split_judgments(judgments: DataFrame, queries: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split judgments into (usable, quarantined); a quarantined row carries its first reason.

    Reasons, in order: a NULL key, a query_id no query has, a product_id no product has,
    a label that is not exactly 'exact', 'partial' or 'irrelevant' once lower-cased.
    """
    j = distinct_judgments(judgments).select("id", "query_id", "product_id", "label")
    qk = queries.select(F.col("query_id").alias("__q")).distinct().withColumn("__qhit", F.lit(True))
    pk = products.select(F.col("product_id").alias("__p")).distinct().withColumn("__phit", F.lit(True))
    flagged = (
        j.join(qk, j["query_id"] == qk["__q"], "left")
        .join(pk, j["product_id"] == pk["__p"], "left")
        .withColumn(
            "reason",
            F.when(F.col("query_id").isNull() | F.col("product_id").isNull(), F.lit("null_key"))
            .when(F.col("__qhit").isNull(), F.lit("unknown_query"))
            .when(F.col("__phit").isNull(), F.lit("unknown_product"))
            .when(~is_known_label("label"), F.lit("bad_label")),
        )
        .drop("__q", "__qhit", "__p", "__phit")
    )
    usable = flagged.where(F.col("reason").isNull()).drop("reason").withColumn("label_score", label_score("label"))
    quarantined = flagged.where(F.col("reason").isNotNull())
    return usable, quarantined


def catalog_problems(products: DataFrame) -> DataFrame:
    """Products delivered more than once, or whose searchable text is missing or blank."""
    per_id = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(product_text("product_description", "product_name"), ignorenulls=False).alias("product_text"),
    )
    return (
        per_id.select(
            "product_id",
            "n_rows",
            F.col("product_text").isNull().alias("text_missing"),
            F.coalesce(is_blank("product_text"), F.lit(False)).alias("text_blank"),
        )
        .where((F.col("n_rows") > 1) | F.col("text_missing") | F.col("text_blank"))
    )


def duplicate_texts(products: DataFrame) -> DataFrame:
    """Searchable texts held by two or more distinct products, compared exactly."""
    return (
        product_texts(products)
        .where(F.col("product_text").isNotNull())
        .groupBy("product_text")
        .agg(F.count(F.lit(1)).alias("n_products"), F.min("product_id").alias("min_product_id"))
        .where(F.col("n_products") >= 2)
    )


def conflicting_judgments(judgments: DataFrame) -> DataFrame:
    """(query, product) pairs judged with two or more distinct grades."""
    return (
        graded_judgments(judgments)
        .where(F.col("query_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("query_id", "product_id")
        .agg(
            F.countDistinct("id").alias("n_judgments"),
            F.min("label_score").alias("min_grade"),
            F.max("label_score").alias("max_grade"),
        )
        .where(F.col("min_grade") < F.col("max_grade"))
    )


def unjudged_products(products: DataFrame, judgments: DataFrame, queries: DataFrame) -> DataFrame:
    """Indexed products that no judgment of a known query covers."""
    covered = (
        judgments.select("query_id", "product_id")
        .join(queries.select("query_id"), "query_id", "left_semi")
        .select("product_id")
    )
    prods = with_product_text(distinct_products(products)).where(F.col("product_text").isNotNull())
    return prods.join(covered, "product_id", "left_anti").select("product_id", "product_name", "product_class")


def judgment_summary(pairs: DataFrame) -> DataFrame:
    """Per query: pairs, distinct products and counts by grade."""
    return pairs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.countDistinct("product_id").alias("n_products"),
        F.count(F.when(F.col("score") == 1.0, 1)).alias("n_exact"),
        F.count(F.when(F.col("score") == 0.75, 1)).alias("n_partial"),
        F.count(F.when(F.col("score") == 0.0, 1)).alias("n_zero"),
    )


UPSERT_COLUMNS = PRODUCT_COLUMNS + ["updated_at", "update_id"]


def catalog_images(products: DataFrame) -> DataFrame:
    """Catalogue rows as images older than any update (NULL time and update id)."""
    return distinct_products(products).select(
        *PRODUCT_COLUMNS,
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("update_id"),
    )


def update_images(updates: DataFrame) -> DataFrame:
    """Change-feed rows once per update_id, as images."""
    return updates.dropDuplicates(["update_id"]).select(*UPSERT_COLUMNS)


def latest_images(images: DataFrame) -> DataFrame:
    """The current image of each product: latest ``updated_at``, ties to the larger update_id.

    An image with NULL time (the delivered catalogue) is older than any update. Computed
    with ``max_by`` over a struct ordering key, a hash aggregate with partial aggregation,
    so it does not depend on delivery order and applying images twice changes nothing.
    """
    order_key = F.struct(
        F.col("updated_at").isNotNull().alias("has_time"),
        F.col("updated_at"),
        F.coalesce(F.col("update_id"), F.lit(-(2**63))).alias("uid"),
    )
    packed = F.struct(*[F.col(c) for c in UPSERT_COLUMNS])
    return (
        images.groupBy("product_id")
        .agg(F.max_by(packed, order_key).alias("img"))
        .select(*[F.col(f"img.{c}").alias(c) for c in UPSERT_COLUMNS])
    )


def merge_catalog(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged catalogue: one current image per product_id in either table."""
    return latest_images(catalog_images(products).unionByName(update_images(updates)))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Latest change-feed image per product_id (by ``updated_at``, ties to the larger update_id)."""
    return latest_images(update_images(updates))


def withdraw(images: DataFrame, removals: DataFrame) -> DataFrame:
    """Current images without withdrawn products: those removed at or after their image's time, or
    at any time where the image is the delivered one. A later change has relisted its product."""
    last = removals.groupBy("product_id").agg(F.max("removed_at").alias("removed_at"))
    gone = F.col("removed_at").isNotNull() & (F.col("updated_at").isNull() | (F.col("removed_at") >= F.col("updated_at")))
    return images.join(last, "product_id", "left").where(~gone).drop("removed_at")
