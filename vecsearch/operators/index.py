"""The vector index: a Parquet table of ``(product_id, product_name, product_text, embedding)``.

Layout under an index folder::

    encoder/meta/                     JSON row with the encoder's kind and fingerprint
    data/version=<n>/part=<id>/       Parquet files of one write to version n

Every write goes to a new ``part`` folder and counts only once Spark has committed it
(``_SUCCESS``); a write that stops part-way is never read, so a rerun that skips ids
already present finishes a build without losing or duplicating rows. Saving an index again
writes the next version. An index whose rows change is kept in buckets, see ``index_sync``.
Opening an index with an encoder whose fingerprint differs from the recorded one fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsearch.functions.encoders import Encoder, read_fingerprint, save_encoder
from vecsearch.operators.catalog import distinct_products, with_product_text
from vecsearch.session import _fs, path_exists, ship_package

INDEX_COLUMNS = ["product_id", "product_name", "product_text", "embedding"]
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)


def to_documents(products: DataFrame) -> DataFrame:
    """Products as documents: ``id``, the ``text`` to embed and the rest as ``metadata``.

    One document per product_id with a searchable text; NULL texts are left out.
    """
    p = with_product_text(distinct_products(products)).where(F.col("product_text").isNotNull())
    return p.select(
        F.col("product_id").alias("id"),
        F.col("product_text").alias("text"),
        F.struct(F.col("product_id"), F.col("product_name")).alias("metadata"),
    )


def documents_to_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("id").alias("product_id"), F.col("metadata.product_name").alias("product_name"), F.col("text").alias("product_text")
    )


def index_rows(products: DataFrame, encoder: Encoder, batch_size: int | None = None) -> DataFrame:
    """Embedded index rows, one per product with a searchable text (lazy)."""
    rows = documents_to_rows(to_documents(products))
    return encoder.transform(rows, "product_text", "embedding", batch_size).select(*INDEX_COLUMNS)


def embed_rows(rows: DataFrame, encoder: Encoder, batch_size: int | None = None) -> DataFrame:
    """Embed ``(product_id, product_name, product_text)`` rows into index rows."""
    return encoder.transform(rows.select("product_id", "product_name", "product_text"), "product_text", "embedding", batch_size).select(
        *INDEX_COLUMNS
    )


# ---------------------------------------------------------------- file system helpers


def _parts(spark: SparkSession, path: str, version: int) -> list[str]:
    """Folders of the committed writes (``_SUCCESS`` present) of one version."""
    root = version_path(path, version)
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("part=") and fs.exists(_fs(spark, f"{root}/{name}/_SUCCESS")[1]):
            out.append(f"{root}/{name}")
    return sorted(out)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of an index that hold at least one committed write."""
    fs, p = _fs(spark, f"{path}/data")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and _parts(spark, path, int(name.split("=", 1)[1])):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    v = _versions(spark, path)
    return v[-1] if v else None


def version_path(path: str, version: int) -> str:
    return f"{path}/data/version={version}"


def new_part_path(path: str, version: int) -> str:
    """A fresh folder for one write; it counts only once the write has committed."""
    return f"{version_path(path, version)}/part={uuid.uuid4().hex}"


# ---------------------------------------------------------------- reading


def read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the current version, or None when there is no readable index."""
    v = current_version(spark, path)
    if v is None:
        return None
    parts = _parts(spark, path, v)
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(*parts).select(*INDEX_COLUMNS)
    except AnalysisException:
        return None


def index_exists(spark: SparkSession, path: str) -> bool:
    """An index exists only if it holds a row; a missing or empty one does not."""
    rows = read_rows(spark, path)
    return rows is not None and not rows.isEmpty()


def check_encoder(spark: SparkSession, path: str, encoder: Encoder) -> None:
    if not path_exists(spark, f"{path}/encoder/meta"):
        return
    saved = read_fingerprint(spark, f"{path}/encoder")
    if saved != encoder.fingerprint():
        raise ValueError(f"index at {path} was built with another encoder (fingerprint {saved})")


def open_index(spark: SparkSession, path: str, encoder: Encoder) -> DataFrame:
    """Open an index for search with the encoder that built it; another encoder fails."""
    if not path_exists(spark, f"{path}/encoder/meta"):
        raise ValueError(f"no index at {path}")
    check_encoder(spark, path, encoder)
    rows = read_rows(spark, path)
    if rows is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return rows


# ---------------------------------------------------------------- writing


def _write(rows: DataFrame, target: str, mode: str, max_rows_per_file: int | None) -> None:
    w = rows.select(*INDEX_COLUMNS).write.mode(mode)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    w.parquet(target)


def ensure_encoder(spark: SparkSession, path: str, encoder: Encoder) -> None:
    """Record the encoder of a new index; refuse another one for an index that has one."""
    if path_exists(spark, f"{path}/encoder/meta/_SUCCESS"):
        check_encoder(spark, path, encoder)
    else:
        save_encoder(spark, encoder, f"{path}/encoder")


def append_rows(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    encoder: Encoder,
    *,
    new_only: bool = True,
    chunks: int = 1,
    max_rows_per_file: int | None = None,
    stop_after: int | None = None,
) -> int:
    """Append embedded ``rows`` to the index at ``path``; returns the number of writes done.

    With ``new_only`` (the default) ids already indexed are skipped with a left anti join,
    so a repeated or resumed append adds nothing twice; ``new_only=False`` appends every
    row as given. ``chunks`` splits the work into that many writes by a hash of the id;
    each write is one Spark job that commits or leaves nothing. ``stop_after`` ends the
    build after that many writes, as an interruption would.
    """
    ship_package(spark)
    ensure_encoder(spark, path, encoder)
    v = current_version(spark, path)
    if v is None:
        v = 0
    done = 0
    for c in range(chunks):
        if stop_after is not None and done >= stop_after:
            break
        part = rows if chunks == 1 else rows.where(F.pmod(F.xxhash64("product_id"), F.lit(chunks)) == c)
        if new_only:
            existing = read_rows(spark, path)
            if existing is not None:
                part = part.join(existing.select("product_id"), "product_id", "left_anti")
        _write(part, new_part_path(path, v), "overwrite", max_rows_per_file)
        done += 1
    return done


def create_or_append(
    spark: SparkSession,
    path: str,
    products: DataFrame,
    encoder: Encoder,
    *,
    batch_size: int | None = None,
    max_rows_per_file: int | None = None,
    chunks: int = 1,
    stop_after: int | None = None,
) -> DataFrame:
    """Create the index if none exists, otherwise add the products it lacks.

    Products already indexed are not embedded again: the anti join runs before the encoder.
    """
    docs = documents_to_rows(to_documents(products))
    existing = read_rows(spark, path) if index_exists(spark, path) else None
    if existing is not None:
        docs = docs.join(existing.select("product_id"), "product_id", "left_anti")
    rows = embed_rows(docs, encoder, batch_size)
    append_rows(spark, path, rows, encoder, new_only=True, chunks=chunks,
                max_rows_per_file=max_rows_per_file, stop_after=stop_after)
    return open_index(spark, path, encoder)
