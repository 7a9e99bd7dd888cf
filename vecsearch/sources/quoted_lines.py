"""Read one large tab-separated file with quoted line breaks by many tasks.

A line break belongs to a field if an odd number of quotes comes before it in the file. So every
task counts the quotes of its byte range, the counts of earlier ranges tell whether a range
starts inside a field, and each task then joins the lines of its own records. Only the pieces of
records that cross the end of a range are brought together.

Quotes must stand only around fields, doubled inside them, as writers of such files do. Columns
bind by position; empty fields are NULL and all other text is unchanged. The header, which must
lie in the first range, is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsearch.session import ship_package

PIECES = "file STRING, block BIGINT, place INT, record STRING"
#: Places of a piece in its range: ends a record of an earlier range, is whole, starts an unfinished one.
ENDS, WHOLE, STARTS, PASSES = -1, 0, 1, 2


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block, value)``: the lines of each byte range that Spark reads, in file order."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """Lines by file and byte range; a task may read several ranges one after another."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        file = batch.column("file")
        turn = np.flatnonzero((np.diff(block) != 0) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)) + 1
        for lo, hi in zip([0, *turn], [*turn, batch.num_rows]):
            yield file[lo].as_py(), int(block[lo]), batch.column("value").slice(lo, hi - lo)


def count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, int], int] = {}
    for file, block, lines in range_batches(batches):
        counts[file, block] = counts.get((file, block), 0) + pc.sum(pc.count_substring(lines, '"')).as_py()
    files, blocks = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(blocks, pa.int64()), pa.array(counts.values(), pa.int64())],
                                     ["file", "block", "quotes"])


def join_lines(inside: dict[tuple[str, int], bool]):
    """A kernel that joins lines to records; ``inside`` tells which ranges start in a quoted field."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frame(file, block, places, records):
            n = len(records)
            return pa.RecordBatch.from_arrays([pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()),
                                               pa.array(places, pa.int32()), pa.array(records, pa.string())], ["file", "block", "place", "record"])

        at, open_, held, place = None, False, [], WHOLE

        def rest():
            # Lines held at the end of a range go on in the next one.
            return frame(*at, [PASSES if place == ENDS else STARTS], ["\n".join(held)]) if at and held else None

        for file, block, lines in range_batches(batches):
            first = (file, block) != at
            if first:
                if (left := rest()) is not None:
                    yield left
                at, held, open_ = (file, block), [], inside.get((file, block), False)
                place = ENDS if open_ else WHOLE
            after = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + open_ & 1
            records, places = [], []
            header = first and block == 0
            for line, still in zip(lines.to_pylist(), after.tolist()):
                held.append(line)
                if not still:
                    records.append("\n".join(held).removesuffix("\r"))
                    places.append(place)
                    held, place = [], WHOLE
            open_ = bool(after[-1])
            yield frame(*at, places[header:], records[header:])
        if (left := rest()) is not None:
            yield left

    return kernel


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block, record)``: every record of the files at ``path`` as text, without their headers."""
    ship_package(spark)
    lines = file_lines(spark, path)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.mapInArrow(count_quotes, "file STRING, block BIGINT, quotes BIGINT").groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    starts = counts.withColumn("earlier", F.coalesce(F.sum("quotes").over(before), F.lit(0))).where("earlier % 2 = 1")
    inside = {(r.file, r.block): True for r in starts.select("file", "block").collect()}
    pieces = lines.mapInArrow(join_lines(inside), PIECES)
    if not inside:
        return pieces.select("file", "block", "record")
    # A record that crosses ranges: its start, the ranges it passes whole, its end, in file order.
    cut = pieces.where(F.col("place") != WHOLE)
    step = Window.partitionBy("file").orderBy("block", "place")
    cut = cut.withColumn("nth", F.sum(F.when(F.col("place") == STARTS, 1).otherwise(0)).over(step))
    joined = cut.groupBy("file", "nth").agg(F.min("block").alias("block"), F.sort_array(F.collect_list(F.struct("block", "place", "record"))).alias("pieces"))
    return pieces.where(F.col("place") == WHOLE).select("file", "block", "record").unionByName(
        joined.select("file", "block", F.array_join("pieces.record", "\n").alias("record")))


def read_quoted_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of tab-separated files with a header row each, bound by position to ``schema``."""
    fields = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema.fields)])
    parsed = F.from_csv("record", fields.simpleString()[7:-1].replace(":", " "), {"sep": "\t", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1"})
    return read_records(spark, path).select(parsed.alias("row")).select("row.*").toDF(*schema.fieldNames())
