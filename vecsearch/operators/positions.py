"""Positions of rows in an order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsearch.session import scratch_dir


def with_positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``position`` (from 0 in each ``group``, which is never null, by ``order``) and ``size``.

    Rows are sorted over all tasks and numbered within their task; the rows that a group has in
    earlier tasks are added from a table of counts."""
    spark = rows.sparkSession
    path = scratch_dir(spark, "ordered")
    ordered = rows.orderBy(group, *order).withColumn("slot", F.monotonically_increasing_id())
    ordered.withColumn("task", F.shiftright("slot", 33)).write.parquet(path)
    ordered = spark.read.parquet(path)
    counts = ordered.groupBy(group, "task").agg(F.min("slot").alias("first_slot"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_slot")).alias("shift"),
                           F.sum("n").over(Window.partitionBy(group)).alias("size"))
    return ordered.join(counts, [group, "task"]).withColumn("position", F.col("slot") + F.col("shift")).drop("slot", "task", "shift")
