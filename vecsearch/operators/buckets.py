"""A table stored in buckets of its key, so that a change rewrites only the buckets it falls in.

Layout under the table's folder::

    data/commit=<n>/bucket=<b>/    rows of the buckets that commit n wrote
    commits/commit=<n>/            for every bucket, the commit that holds its rows

The list of a commit is written last: a commit that stopped before is never read and its number
is used again. Files of buckets without a change stay as they are, and readers of an earlier
commit keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsearch.session import committed_versions, path_exists, scratch_dir


#: Rows of a bucket when a table is created, and its fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 50_000, 8


class BucketedTable:
    """Rows with one ``key`` each in a number of ``buckets`` that is fixed when the table is created:
    as given, or by the number of its first rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int | None = None):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self.columns = schema.fieldNames()
        held = self.commits()
        self.buckets = self._list(held[-1]).count() if held else buckets

    def commits(self) -> list[int]:
        return committed_versions(self.spark, f"{self.path}/commits", "commit")

    def _list(self, commit: int) -> DataFrame:
        return self.spark.read.schema("bucket INT, held INT").parquet(f"{self.path}/commits/commit={commit}")

    def bucket(self, key: str | None = None):
        return F.pmod(F.xxhash64(F.col(key or self.key)), F.lit(self.buckets)).cast("int")

    def folders(self, buckets: list[int] | None = None) -> list[str]:
        """Folders of the current rows, of all buckets or of some."""
        held = self.commits()
        if not held:
            return []
        rows = self._list(held[-1]).where("held IS NOT NULL").collect()
        return sorted(f"{self.path}/data/commit={r.held}/bucket={r.bucket}" for r in rows if buckets is None or r.bucket in buckets)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, of all buckets or of some."""
        folders = self.folders(buckets)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, buckets: list[int]) -> None:
        """Replace the rows of ``buckets`` by ``rows``, which all belong to them, as one commit."""
        held = self.commits()
        commit = held[-1] + 1 if held else 0
        data = f"{self.path}/data/commit={commit}"
        dealt = rows.select(*self.columns, self.bucket().alias("bucket"))
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
        before = {r.bucket: r.held for r in self._list(held[-1]).collect()} if held else dict.fromkeys(range(self.buckets))
        before |= {b: commit if path_exists(self.spark, f"{data}/bucket={b}") else None for b in buckets}
        self.spark.createDataFrame(sorted(before.items()), "bucket INT, held INT").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/commits/commit={commit}")

    def sync(self, wanted: DataFrame, build=None, buckets: list[int] | None = None) -> list[int]:
        """Bring the table in line with ``wanted``, one row for each key; returns the rewritten buckets.

        Rows are compared in the columns that ``wanted`` has. ``build`` turns new and changed rows
        of ``wanted`` into rows of the table; the others are kept as stored. With ``buckets``,
        ``wanted`` has all rows of these buckets, and the others are neither read nor changed."""
        if self.buckets is None:
            self.buckets = max(LEAST_BUCKETS, -(-wanted.count() // BUCKET_ROWS))
        given = [c for c in wanted.columns if c != self.key]
        new = wanted.select(F.col(self.key), F.struct(*given).alias("new"))
        old = self.read(buckets).select(F.col(self.key), F.struct(*given).alias("old"))
        joined = new.join(old, self.key, "full").where(~F.col("new").eqNullSafe(F.col("old")))
        path = scratch_dir(self.spark, "table-changes")
        joined.select(self.key, "new", self.bucket().alias("bucket")).write.parquet(path)
        changes = self.spark.read.parquet(path)
        touched = sorted(r.bucket for r in changes.select("bucket").distinct().collect())
        if not touched and self.commits():
            return []
        rows = changes.where("new IS NOT NULL").select(self.key, "new.*")
        kept = self.read(touched).join(changes.select(self.key), self.key, "left_anti")
        self.write(kept.select(*self.columns).unionByName((build(rows) if build else rows).select(*self.columns)), touched)
        return touched
