"""Order MinHash: fingerprints that follow the edit distance of texts.

The elements of a text are its word k-mers, each numbered by how often it has occurred, so
repeats count. Elements are hashed and dealt to ``SLOTS`` slots by their leading bits. Each slot
selects its ``TUPLE`` smallest elements, puts them back in text order and hashes the tuple. A slot
matches between two texts when both selected the same elements in the same order, so moved
text lowers the likeness as well as changed text. Everything runs as DataFrame operations.

Words stand between white space. A longer stretch without any, as in Chinese or Japanese, counts
as overlapping pieces of four characters, one from each character on, so an edit changes only
the pieces around it.

Null texts count as empty, and empty texts are alike. A text of fewer words than a k-mer is
one element. Very long texts need only a sort of their own words.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER_WORDS = 2
#: A whole word of up to 20 characters, or one character of a longer stretch; group 1 is the word or piece.
WORD = r"(?<!\S)\S{1,20}+(?!\S)"
WORD_OR_PIECE = rf"(?=({WORD}|\S{{1,4}}))(?:{WORD}|\S)"
SLOT_BITS = 6
TUPLE = 2
BUCKET_ROWS = 4_000
#: Most id ranges for each shuffle partition; beyond it ranges grow, as their sort can spill.
RANGES_PER_PARTITION = 4


def _slot(element: Column) -> Column:
    return F.shiftright(element["hash"], 64 - SLOT_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name ARRAY<BIGINT>``: one value for each slot that has elements, slot bits first."""
    w, s, e, t = (f"{name}_{x}" for x in ("words", "sorted", "elements", "selected"))
    df = df.withColumn(w, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_OR_PIECE), F.lit(1)))
    last = F.greatest(F.size(w) - KMER_WORDS, F.lit(0))
    kmer = lambda i: F.struct(F.xxhash64(*(F.get(w, i + j) for j in range(KMER_WORDS))).alias("hash"), i.alias("at"))
    df = df.withColumn(s, F.sort_array(F.transform(F.sequence(F.lit(0), last), kmer))).drop(w)
    # Equal k-mers now stand together in text order: number them from the start of their run.
    starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                      lambda i: (i == 0) | (F.get(s, i)["hash"] != F.get(s, i - 1)["hash"]))
    df = df.withColumn(e, starts)
    numbered = lambda first, j: F.transform(
        F.slice(s, first + 1, F.coalesce(F.get(e, j + 1), F.size(s)) - first),
        lambda x, n: F.struct(F.xxhash64(x["hash"], n).alias("hash"), x["at"].alias("at")))
    df = df.withColumn(t, F.sort_array(F.flatten(F.transform(e, numbered)))).drop(s, e)
    df = df.withColumn(s, F.filter(t, lambda x, i: (i < TUPLE) | (_slot(F.get(t, i - TUPLE)) != _slot(x)))).drop(t)
    df = df.withColumn(e, F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                                   lambda i: (i == 0) | (_slot(F.get(s, i)) != _slot(F.get(s, i - 1)))))

    def value(first: Column, j: Column) -> Column:
        chosen = F.slice(s, first + 1, F.coalesce(F.get(e, j + 1), F.size(s)) - first)
        ordered = F.sort_array(F.transform(chosen, lambda x: F.struct(x["at"].alias("at"), x["hash"].alias("hash"))))
        tuple_hash = F.xxhash64(F.transform(ordered, lambda x: x["hash"])).bitwiseAND(F.lit(0xFFFFFFFF))
        slot = _slot(F.get(s, first)) + (1 << SLOT_BITS - 1)
        return F.shiftleft(slot, 32).bitwiseOR(tuple_hash)

    return df.withColumn(name, F.transform(e, value)).drop(s, e)


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of matching slots among those that
    either uses, with the root that turns agreement of tuples into agreement of elements."""
    slots = lambda c: F.transform(c, lambda x: F.shiftright(x, 32))
    return F.pow(F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b))), F.lit(1 / TUPLE))


def as_text(fingerprint: str) -> Column:
    """The fingerprint as hexadecimal text, ten digits a slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def with_next_row(df: DataFrame, id_col: str, columns: dict[str, str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``columns`` (new name: column) of the next row by descending id, the first row after the last.

    Ids are dealt to ranges of about ``bucket_rows`` or, in a table too large for that, to a fixed
    number for each shuffle partition. Each range is sorted on its own and ends with a copy of the
    row that opens the next one, so no sort or window spans the table."""
    ids = df.select(F.col(id_col).cast("double").alias("at"))
    most = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, min(ids.count() // bucket_rows, most))
    cuts = sorted(set(ids.where("at IS NOT NULL").approxQuantile("at", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    lowest = -float(2**63)
    dealt = Bucketizer(splits=splits, inputCol="next_at", outputCol="next_range").transform(
        df.withColumn("next_at", F.coalesce(F.col(id_col).cast("double"), F.lit(lowest))))
    heads = dealt.groupBy("next_range").agg(F.max(id_col).alias("head")).orderBy("next_range").collect()
    # The head of a range also closes the range above it; the topmost head closes the lowest range.
    above = [(r["head"], heads[(i + 1) % len(heads)]["next_range"]) for i, r in enumerate(heads)]
    kind = df.schema[id_col].dataType.simpleString()
    above = df.sparkSession.createDataFrame(above, f"next_head {kind}, next_end DOUBLE")
    dealt = dealt.join(F.broadcast(above), F.col(id_col).eqNullSafe(F.col("next_head")), "left")
    own, end = (F.struct(F.col(c).alias("range"), F.lit(x).alias("end")) for c, x in (("next_range", 0), ("next_end", 1)))
    dealt = dealt.withColumn("next_in", F.explode(F.when(F.col("next_end").isNull(), F.array(own)).otherwise(F.array(own, end))))
    # Plain columns, both windows at once: else each would shuffle the texts for itself.
    dealt = dealt.select(*df.columns, F.col("next_in.range").alias("next_range"), F.col("next_in.end").alias("next_end"))
    order = Window.partitionBy("next_range").orderBy("next_end", F.desc_nulls_last(id_col), *columns.values())
    leads = [F.lead(old).over(order).alias(new) for new, old in columns.items()]
    return dealt.select("*", *leads).where("next_end = 0").drop("next_range", "next_end")
