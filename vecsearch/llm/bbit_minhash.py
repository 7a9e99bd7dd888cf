"""Near-duplicate documents by b-bit MinHash (Li and König, 2010), confirmed on full shingle sets.

1. Every document's word shingles are hashed ``ROWS * BANDS`` ways. The minima of a band make its
   key; of each minimum only ``BITS`` bits are kept, packed as bit planes.
2. Equal shingle sets form one class, found by a hash of the set.
3. Classes that share the key of a band are candidates. Counting equal bits of two packed
   signatures and correcting for bits that agree by chance estimates their similarity.
4. Candidates whose estimate is within ``MARGIN`` standard errors of the threshold are joined
   into clusters, and the clusters' full shingle sets decide which documents are linked.

At a similarity of 0.85, a pair shares no band with a chance of 4e-7. Large groups are dealt to
blocks of bounded size that meet in pairs, and a block returns links that connect its members,
never all pairs: links between members that are connected anyway add nothing to a component.

Null and empty texts and texts without words have empty sets and are linked with nothing; with
fewer words than a shingle has, all words are one. Rows with one id are one document. A row
without an id takes part through its set: it gets the smallest id linked to it, or null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.skew import join_groups
from vecsearch.operators.components import connected_components
from vecsearch.session import scratch_dir, ship_package

SHINGLE_WORDS = 5
PERCENT = 85
ROWS, BANDS = 5, 25
BITS = 4
MARGIN = 5
SEED = 42
#: Signatures of a block; documents and shingles of a block whose full sets are compared.
BLOCK_SIGNATURES = 2048
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 500_000
HASH_CHUNK = 16_384

MULTIPLIERS = np.random.default_rng(SEED).integers(0, 2**63, ROWS * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text (A-Z lower-cased)."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    shingles = set(map(b" ".join, zip(*(found[i:] for i in range(min(words, len(found)))))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    parts = [(shingles[at:at + HASH_CHUNK] * MULTIPLIERS[:, None]).min(1) for at in range(0, len(shingles), HASH_CHUNK)]
    return np.minimum.reduce(parts)


def low_bits(smallest: np.ndarray) -> bytes:
    """``BITS`` bits of each minimum, one packed plane for each bit, padded to whole words."""
    bits = (smallest * MIX >> np.uint64(64 - BITS)).astype(np.uint8)
    planes = np.zeros((BITS, -(-len(bits) // 64) * 64), bool)
    planes[:, :len(bits)] = bits >> np.arange(BITS)[:, None] & 1
    return np.packbits(planes).tobytes()


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, of all its minima and its number."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in smallest.reshape(BANDS, ROWS).T:
        key = (key ^ column) * MIX
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def sketches(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, content, signature, bands)``: a 128-bit hash of the row's shingle set, its
    packed signature and its band keys; the last three are null for an empty set."""
    kind = docs.schema[id_col].dataType.simpleString()

    def kernel(batches):
        import xxhash

        for batch in batches:
            rows = []
            for value in batch.column(1):
                shingles = shingle_set(value.as_py() or "", shingle_words)
                if len(shingles):
                    smallest = minima(shingles)
                    rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), low_bits(smallest), band_keys(smallest)))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows)) or [()] * 4
            types = pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["id", "n_shingles", "content", "signature", "bands"])

    return docs.select(id_col, text).mapInArrow(
        kernel, f"id {kind}, n_shingles BIGINT, content BINARY, signature BINARY, bands ARRAY<BIGINT>")


def estimate(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of every pair of packed signatures (rows of 64-bit words): the share of minima
    whose kept bits all agree, less what agrees by chance."""
    planes = (signatures[:, None] ^ others[None]).reshape(len(signatures), len(others), BITS, -1)
    agree = 1 - np.bitwise_count(np.bitwise_or.reduce(planes, 2)).sum(2) / (ROWS * BANDS)
    return (agree - 0.5**BITS) / (1 - 0.5**BITS)


def least_estimate(similarity: float) -> float:
    """Estimate that lies ``MARGIN`` standard errors below ``similarity``."""
    agree = similarity + (1 - similarity) * 0.5**BITS
    return similarity - MARGIN * (agree * (1 - agree) / (ROWS * BANDS)) ** 0.5 / (1 - 0.5**BITS)


def connect(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Few links with the components of the links ``a[i] - b[i]`` among ``n`` members: one from each
    member to the first one of its component."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            member = np.nonzero(label != np.arange(n))[0]
            return member, label[member]
        label = new


def alike_signatures(signatures: np.ndarray, least: float, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose estimated similarity is at least ``least``."""
    pairs = []
    for at in range(0, len(signatures), step):
        a, b = np.nonzero(estimate(signatures[at:at + step], signatures[at:]) >= least)
        pairs.append((a[a < b] + at, b[a < b] + at))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def alike_sets(sets: list[np.ndarray], percent: int, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` hundredths of their union."""
    sizes = np.array([len(s) for s in sets])
    _, number, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    column = (np.cumsum(shared) - 1)[number]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared[number]], column[shared[number]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), step):
        lo, hi = np.searchsorted(column, (at, at + step))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[lo:hi], column[lo:hi] - at] = 1
        common += holds @ holds.T
    a, b = np.nonzero(np.triu((100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0), 1))
    return a, b


def block_links(members: DataFrame, key: str, parts, value: str, find) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` values of each ``key``, found by ``find(values)`` on
    blocks of bounded size: a key's members are dealt to ``parts`` and every two parts meet."""
    kind = members.schema["node"].dataType.simpleString()
    dealt = members.withColumn("parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("parts") - 1))))
    blocks = dealt.groupBy(key, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).agg(
        F.collect_list(F.struct("node", value)).alias("block")).where(F.size("block") > 1)

    def kernel(batches):
        for batch in batches:
            for nodes, values in zip(batch.column(0), batch.column(1)):
                a, b = connect(*find(values.values), len(nodes))
                if len(a):
                    yield pa.RecordBatch.from_arrays([nodes.values.take(pa.array(a)), nodes.values.take(pa.array(b))], ["a", "b"])

    return blocks.select("block.node", f"block.{value}").mapInArrow(kernel, f"a {kind}, b {kind}")


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a band and whose signatures look alike."""
    least = least_estimate(percent / 100)

    def find(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(s.as_buffer() for s in signatures), np.uint64)
        return alike_signatures(words.reshape(len(signatures), -1), least)

    keyed = classes.select("node", F.explode("bands").alias("band"))
    counts = keyed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    # A sort-merge join: the size of exploded rows is estimated too low, and they would be broadcast.
    found = keyed.hint("merge").join(counts, "band").join(classes.select("node", "signature"), "node")
    return block_links(found, "band", F.ceil(F.col("members") / BLOCK_SIGNATURES), "signature", find)


def confirmed_links(clusters: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links between documents of a cluster whose full shingle sets are alike enough."""
    def find(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return alike_sets([shingle_set(t.as_py() or "", shingle_words) for t in values], percent)

    sizes = clusters.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = clusters.join(sizes, "component").join(texts, "node")
    return block_links(members, "component", F.col("blocks"), "text", find)


def near_copies(docs: DataFrame, *, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row. Documents whose shingle sets have at least
    ``percent`` hundredths of their union in common are linked; ``component_id`` is the smallest
    id reachable over links, the row's own included."""
    spark = docs.sparkSession
    ship_package(spark)

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(sketches(docs, shingle_words=shingle_words, id_col=id_col, text=text), "sketches")
    firsts = rows.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = stored(rows.join(firsts, ["content", "id"]).dropDuplicates(["content"]).withColumnRenamed("id", "node"), "shingle-classes")
    clusters = connected_components(candidate_links(classes, percent)).join(classes.select("node", "n_shingles"), "node")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text).alias("text"))
    found = connected_components(confirmed_links(clusters, texts, percent, shingle_words))
    groups = classes.join(found, "node", "left").where("copies > 1 OR component IS NOT NULL").select(
        "content", "copies", F.coalesce("component", "node").alias("component"))
    return join_groups(rows.select("id", "n_shingles", "content"), groups, "content", "copies").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
