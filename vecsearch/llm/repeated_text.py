"""Remove passages that occur more than once, by sorting suffixes of the whole corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else. Such
strings are suffixes cut to ``length``, so sorting them puts equal ones side by side. Sorting
one suffix per byte would move hundreds of times the corpus; instead three sorts narrow down:

1. one entry per run of suffixes that share an anchor (see ``suffixes``);
2. blocks of ``BLOCK`` suffixes, only where a run shares its anchor with a different run;
3. single suffixes, only in blocks whose common middle occurs in a different block.

Each sort deals the entries to ranges by sampled splitters on the hash of their leading bytes,
sorts every range on its own and compares neighbours, across the ends of ranges too. Ties are
dealt by document and place, so a passage in a third of all documents spreads over many tasks.

Null and short texts have nothing to remove. Equal rows are copies of each other, so their
texts go if long enough. Offsets count UTF-8 bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.suffixes import Hashes, anchored_runs, mix
from vecsearch.session import scratch_dir, ship_package

LENGTH = 400
BLOCK = 12
KEYS = ["outer", "inner", "inner2"]
KEY_SCHEMA = "outer BIGINT, inner BIGINT, inner2 BIGINT, known BOOLEAN"


def _frame(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def neighbour_states(rows: pa.RecordBatch, place: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted entries: ``repeats`` where the whole key occurs again (or is known to), and
    ``open`` where an entry with the same outer key but another inner one stands beside it.
    Entries that agree in all ``place`` columns are one stretch of text, not a repeat."""
    def same(names):
        out = np.zeros(rows.num_rows + 1, bool)
        out[1:-1] = True
        for n in names:
            values = rows.column(n).to_numpy(zero_copy_only=False)
            out[1:-1] &= values[1:] == values[:-1]
        return out

    whole = same(KEYS)
    differ = same(KEYS[:1]) & ~whole
    if place:
        whole &= ~same(place)
    known = rows.column("known").to_numpy(zero_copy_only=False)
    return known | whole[:-1] | whole[1:], differ[:-1] | differ[1:]


def compare_sorted(entries: DataFrame, places: list[str], name: str, place: list[str] = []) -> DataFrame:
    """Sort ``entries`` by their keys over all tasks and add ``repeats`` and ``open`` (see
    ``neighbour_states``); entries with neither are dropped. ``places`` tell entries apart."""
    spark = entries.sparkSession
    # Written first: choosing splitters reads a sample, which would compute all entries twice.
    path = scratch_dir(spark, f"{name}-entries")
    entries.select(*KEYS, "known", *places).write.parquet(path)
    entries = spark.read.parquet(path)
    dealt = entries.repartitionByRange(*KEYS, *places).sortWithinPartitions(*KEYS, *places)
    names = [*entries.columns, "repeats", "open", "range", "end"]

    def kernel(batches):
        held, first = None, 1
        part = TaskContext.get().partitionId()

        def out(rows: pa.RecordBatch, repeats, open_, end):
            keep = repeats | open_ | (end > 0)
            return _frame(dict(zip(names, [*rows.columns, repeats, open_, np.full(len(end), part, np.int32), end]))).filter(pa.array(keep))

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            repeats, open_ = neighbour_states(rows, place)
            # the last two rows wait: one for its next neighbour, one as that one's last neighbour
            lo = 0 if held is None or held.num_rows < 2 else 1
            hi = rows.num_rows - 1
            if hi > lo:
                end = np.zeros(hi - lo, np.int32)
                end[0] = first
                first = 0
                yield out(rows.slice(lo, hi - lo), repeats[lo:hi], open_[lo:hi], end)
            held = rows.slice(max(0, hi - 1))
        if held is not None:
            repeats, open_ = neighbour_states(held, place)
            yield out(held.slice(held.num_rows - 1), repeats[-1:], open_[-1:], np.array([2 + first], np.int32))

    kinds = ", ".join(f"{p} {entries.schema[p].dataType.simpleString()}" for p in places)
    schema = f"{KEY_SCHEMA}, {kinds}, repeats BOOLEAN, open BOOLEAN, range INT, end INT"
    path = scratch_dir(spark, name)
    dealt.mapInArrow(kernel, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    # Two rows of each range, its first and last, still have to meet those of the ranges beside it.
    ends = [r.asDict() for r in found.where("end > 0").orderBy("range", "end").collect()]
    for a, b in zip(ends, ends[1:]):
        if a["range"] != b["range"] and a["outer"] == b["outer"]:
            same = all(a[k] == b[k] for k in KEYS)
            apart = not place or any(a[k] != b[k] for k in place)
            for r in (a, b):
                r["repeats"], r["open"] = r["repeats"] or same and apart, r["open"] or not same
    ends = spark.createDataFrame([tuple(r.values()) for r in ends if r["repeats"] or r["open"]], schema)
    return found.where("end = 0").union(ends).drop("range", "end")


def run_entries(docs: DataFrame, length: int) -> DataFrame:
    """One entry per run of suffixes with one anchor; ``first, count, anchor`` are its place."""
    def kernel(batches):
        for batch in batches:
            texts = [t.encode() for t in batch.column(2).to_pylist()]
            for text, first, count, anchor, outer, inner, inner2 in anchored_runs(texts, length):
                own = pa.array(text)
                yield _frame({"outer": outer, "inner": inner, "inner2": inner2, "known": np.zeros(len(text), bool), "id": batch.column(0).take(own),
                              "row": batch.column(1).take(own), "first": first, "count": count, "anchor": anchor})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_gathered(kernel), f"{KEY_SCHEMA}, id {kind}, row BIGINT, first BIGINT, count BIGINT, anchor BIGINT")


def _gathered(kernel, rows: int = 50_000):
    """The same kernel with its small batches joined to larger ones."""
    def joined(batches):
        held, n = [], 0
        for batch in kernel(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return joined


def passages(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The text around each run to look into, with ``base``, its place in the document."""
    lists = runs.groupBy("id", "row").agg(F.collect_set(F.struct("first", "count", "anchor", "known")).alias("runs"))
    joined = docs.join(lists, ["id", "row"]).select("id", "row", "text", "runs")
    kind = docs.schema["id"].dataType.simpleString()

    def kernel(batches):
        for batch in batches:
            for id_, row, text, runs in zip(batch.column(0), batch.column(1), batch.column(2), batch.column(3).to_pylist()):
                data = text.as_py().encode()
                base = [max(0, r["first"] - BLOCK + 1) for r in runs]
                n = len(runs)
                yield _frame({"id": pa.array([id_.as_py()] * n, id_.type), "row": pa.array([row.as_py()] * n, pa.int64()),
                              **{c: pa.array([r[c] for r in runs], pa.int64()) for c in ("first", "count", "anchor")},
                              "known": [r["known"] for r in runs], "base": pa.array(base, pa.int64()), "size": np.full(n, len(data)),
                              "part": pa.array([data[b:r["first"] + r["count"] + length + BLOCK - 2] for b, r in zip(base, runs)], pa.binary())})

    return joined.mapInArrow(_gathered(kernel, 5_000), f"id {kind}, row BIGINT, first BIGINT, count BIGINT, anchor BIGINT, "
                                                       "known BOOLEAN, base BIGINT, size BIGINT, part BINARY")


def block_entries(parts: DataFrame, length: int) -> DataFrame:
    """Entries of ``BLOCK`` suffixes, counted from the anchor so that equal text gives equal
    blocks. Outer key: the bytes all of them share and their place beside the anchor, which tells
    apart the entries of two runs that meet in one block; inner key: the bytes any of them has."""
    def kernel(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                c = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("first", "count", "anchor", "known", "base", "size")}
                texts = [p.as_py() for p in batch.column("part")]
                hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8))
                sizes = np.array(list(map(len, texts)))
                last = c["first"] + c["count"] - 1
                lowest = (c["anchor"] - last) // BLOCK
                blocks = (c["anchor"] - c["first"]) // BLOCK - lowest + 1
                own = np.repeat(np.arange(len(texts)), blocks)
                nth = np.arange(len(own)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                first, last, move = c["first"][own], last[own], (np.cumsum(sizes) - sizes - c["base"])[own]
                top = c["anchor"][own] - (lowest[own] + nth) * BLOCK  # a block's last start
                lo, hi = np.maximum(top - BLOCK + 1, 0), np.minimum(top + length, c["size"][own])
                clipped = ((lo - top + BLOCK - 1) * 64 + top + length - hi).astype(np.uint64)
                inner = [mix(hashes.of(lo + move, hi - lo, j) + clipped).view(np.int64) for j in (0, 1)]
                inside = (lo >= first) & (hi <= last + length)
                shared = mix(hashes.of(top + move, length - BLOCK + 1, 0) + (c["anchor"][own] - top).astype(np.uint64))
                yield _frame({"outer": shared.view(np.int64), "inner": inner[0], "inner2": inner[1],
                              "known": inside & c["known"][own], "id": batch.column("id").take(pa.array(own)),
                              "row": batch.column("row").take(pa.array(own)), "first": first, "lo": lo, "hi": hi})

    kind = parts.schema["id"].dataType.simpleString()
    return parts.mapInArrow(_gathered(kernel), f"{KEY_SCHEMA}, id {kind}, row BIGINT, first BIGINT, lo BIGINT, hi BIGINT")


def suffix_entries(parts: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """One entry for every suffix of the given blocks that belongs to the block's run, so that
    none is entered twice; blocks known to repeat enter all of theirs."""
    lists = blocks.groupBy("id", "row", "first").agg(F.collect_set(F.struct("lo", "hi", "known")).alias("blocks"))
    joined = parts.dropDuplicates(["id", "row", "first"]).select("id", "row", "first", "count", "base", "part").join(lists, ["id", "row", "first"])
    kind = parts.schema["id"].dataType.simpleString()

    def kernel(batches):
        for batch in batches:
            for id_, row, first, count, base, part, blocks in zip(*(batch.column(n) for n in ("id", "row", "first", "count", "base", "part", "blocks"))):
                blocks, base = blocks.as_py(), base.as_py()
                hashes = Hashes(np.frombuffer(part.as_py(), np.uint8))
                start = np.concatenate([np.arange(b["lo"], b["hi"] - length + 1) for b in blocks])
                known = np.repeat([b["known"] for b in blocks], [b["hi"] - length + 1 - b["lo"] for b in blocks])
                own = known | (start >= first.as_py()) & (start < first.as_py() + count.as_py())
                start, known = start[own], known[own]
                a, b = (hashes.of(start - base, length, j).view(np.int64) for j in (0, 1))
                yield _frame({"outer": a, "inner": b, "inner2": np.zeros_like(b), "known": known,
                              "id": pa.array([id_.as_py()] * len(a), id_.type), "row": np.full(len(a), row.as_py()), "start": start})

    return joined.mapInArrow(_gathered(kernel), f"{KEY_SCHEMA}, id {kind}, row BIGINT, start BIGINT")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(id, row, lo, hi)``: byte spans made only of strings that occur again; they may overlap."""
    found = compare_sorted(run_entries(docs, length), ["id", "row", "first", "count", "anchor"], "sorted-runs")
    path = scratch_dir(docs.sparkSession, "passages")
    passages(docs, found.where("open").withColumn("known", F.col("repeats")), length).write.parquet(path)
    parts = docs.sparkSession.read.parquet(path)
    blocks = compare_sorted(block_entries(parts, length), ["id", "row", "lo", "hi", "first"], "sorted-blocks", ["id", "row", "lo"])
    single = suffix_entries(parts, blocks.where("open").withColumn("known", F.col("repeats")), length)
    suffixes = compare_sorted(single, ["id", "row", "start"], "sorted-suffixes")
    return (
        found.where("repeats").select("id", "row", F.col("first").alias("lo"), (F.col("first") + F.col("count") + length - 1).alias("hi"))
        .union(blocks.where("repeats").select("id", "row", "lo", "hi"))
        .union(suffixes.where("repeats").select("id", "row", F.col("start").alias("lo"), (F.col("start") + length).alias("hi")))
    )


def remove_repeats(docs: DataFrame, *, length: int = LENGTH, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row."""
    return _cut(docs, length, id_col, text, "n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING",
                lambda data, spans, kept: (len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()))


def without_repeats(docs: DataFrame, *, length: int = LENGTH, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, kept BINARY)`` for every row: the bytes that remain. A cut may fall inside a character."""
    return _cut(docs, length, id_col, text, "kept BINARY", lambda data, spans, kept: (kept,))


def _cut(docs: DataFrame, length: int, id_col: str, text: str, schema: str, values) -> DataFrame:
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    whole = F.coalesce(text, F.lit(""))
    # The spans of a text don't depend on its id, so a missing id may share the key of id 0.
    rows = docs.select(F.coalesce(id_col, F.lit(0).cast(kind)).alias("id"), F.xxhash64(whole).alias("row"), whole.alias("text"), F.col(id_col).alias("own"))
    spans = repeated_spans(rows.drop("own"), length).groupBy("id", "row").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    names = [id_col, *(f.split(" ")[0] for f in schema.split(", "))]
    types = {"BIGINT": pa.int64(), "STRING": pa.string(), "BINARY": pa.binary()}
    kinds = [types[f.split(" ")[1]] for f in schema.split(", ")]

    def kernel(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, merged = text.as_py().encode(), []
                for s in sorted((s["lo"], s["hi"]) for s in found.as_py() or ()):
                    if merged and s[0] <= merged[-1][1]:
                        merged[-1] = merged[-1][0], max(merged[-1][1], s[1])
                    else:
                        merged.append(s)
                cuts = [0, *(x for s in merged for x in s), len(data)]
                out.append(values(data, merged, b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))))
            columns = zip(*out) if out else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return rows.join(spans, ["id", "row"], "left").select("own", "text", "spans").mapInArrow(kernel, f"`{id_col}` {kind}, {schema}")
