"""Merkle manifest of a table: one root that fixes every row, and for each row its proof.

Rows are leaves, in order of their ids within a group. Two neighbours hash to a node of the next
level, a last node without a neighbour hashes alone, until one is left: the group's subroot.
Subroots in order of their groups give the root the same way.

Proofs grow while the tree is built. Leaves are appended in order; complete subtrees stay open
with the siblings their leaves have met so far, and whenever a subtree's sibling completes, the
proofs of both sides are extended by it. Appends run in aligned blocks of ``2 ** BLOCK_BITS``
leaves, one group of bounded size each, all in parallel. The roots of the blocks are leaves to
append in the next round, so each round leaves a ``2 ** BLOCK_BITS``th of the nodes.

A proof is the row's position, the size of its tree and the siblings from bottom to top; which
side a sibling is on, and where there is none, follow from position and size.

Nulls are marked in the leaf, so they differ from empty values. Null groups come first, null ids
first in their group; rows with one id are ordered by their digests and stay leaves of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsearch.operators.positions import with_positions
from vecsearch.session import scratch_dir, ship_package

BLOCK_BITS = 12
DIGEST = 32


def leaf_hash(*values: Column | str) -> Column:
    """SHA-256 of a row: every value as its byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def node_hash(*children: bytes) -> bytes:
    """Digest of a node from the digests of one or two children, which enter as hex text."""
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def tree_levels(size: int) -> int:
    """Levels above the leaves of a tree."""
    return max(0, int(size) - 1).bit_length()


def append_leaves(leaves: list[bytes], levels: int) -> tuple[list[bytes], bytes]:
    """Append leaves one by one to an aligned subtree of ``levels`` levels.

    Returns each leaf's siblings within the subtree, from bottom to top, and its root."""
    witness = np.zeros((len(leaves), levels, DIGEST), np.uint8)
    met = np.zeros((len(leaves), levels), bool)
    open_trees: list[tuple[int, int, int, bytes]] = []  # level, first leaf, end, root; levels fall

    def close_pairs() -> None:
        while len(open_trees) > 1 and open_trees[-1][0] == open_trees[-2][0]:
            level, middle, end, right = open_trees.pop()
            _, start, _, left = open_trees.pop()
            for lo, hi, sibling in ((start, middle, right), (middle, end, left)):
                witness[lo:hi, level] = np.frombuffer(sibling, np.uint8)
                met[lo:hi, level] = True
            open_trees.append((level + 1, start, end, node_hash(left, right)))

    for i, leaf in enumerate(leaves):
        open_trees.append((0, i, i + 1, leaf))
        close_pairs()
    while open_trees[-1][0] < levels:  # no leaf follows: the last subtree goes up alone
        level, start, end, root = open_trees.pop()
        open_trees.append((level + 1, start, end, node_hash(root)))
        close_pairs()
    return [w[m].tobytes() for w, m in zip(witness, met)], open_trees[0][3]


def fold(leaf: bytes, position: int, size: int, siblings: bytes, at: int = 0) -> tuple[bytes, int]:
    """Root that a leaf and its siblings (from byte ``at`` on) lead to, and the bytes used."""
    while size > 1:
        if position ^ 1 < size:
            sibling = siblings[at:at + DIGEST]
            at += DIGEST
            leaf = node_hash(sibling, leaf) if position & 1 else node_hash(leaf, sibling)
        else:
            leaf = node_hash(leaf)
        position, size = position >> 1, size + 1 >> 1
    return leaf, at


def build_trees(leaves: DataFrame, tree: str, *, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``(tree, position, size, siblings, root)`` for rows ``(tree, position, size, digest)``."""
    spark = leaves.sparkSession
    names = [tree, "position", "size", "siblings", "root"]
    schema = f"`{tree}` STRING, position BIGINT, size BIGINT, siblings BINARY, root BINARY"

    def kernel(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        levels = min(block_bits, tree_levels(table.column("size")[0].as_py()))
        siblings, root = append_leaves(table.column("digest").to_pylist(), levels)
        return pa.table([table.column(tree), table.column("position"), table.column("size"), pa.array(siblings, pa.binary()),
                         pa.array([root] * len(siblings), pa.binary())], names)

    blocks = leaves.select(tree, "position", "size", "digest", F.shiftright("position", block_bits).alias("block"))
    path = scratch_dir(spark, "tree-blocks")
    blocks.groupBy(tree, "block").applyInArrow(kernel, schema).write.parquet(path)
    built = spark.read.parquet(path)
    if built.where(F.col("size") > 1 << block_bits).isEmpty():
        return built
    width = F.lit(1 << block_bits)
    roots = built.where(F.col("position") % width == 0).select(
        tree, F.shiftright("position", block_bits).alias("position"), F.ceil(F.col("size") / width).alias("size"), F.col("root").alias("digest"))
    above = build_trees(roots, tree, block_bits=block_bits).select(
        tree, F.col("position").alias("block"), F.col("siblings").alias("further"), F.col("root").alias("tree_root"))
    return built.withColumn("block", F.shiftright("position", block_bits)).join(above, [tree, "block"]).select(
        tree, "position", "size", F.concat("siblings", "further").alias("siblings"), F.col("tree_root").alias("root"))


def manifest(rows: DataFrame, leaf: Column, *, group: str = "lang", id_col: str = "doc_id", carry: dict[str, Column] | None = None,
             block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row for each row: ``id, leaf, position, size, subroot, group_position, groups, root,
    siblings`` and the ``carry`` columns. ``siblings`` holds the digests up to the subroot, then
    those up to the root. ``leaf`` is the hex digest of a row, see ``leaf_hash``."""
    ship_package(rows.sparkSession)
    carry = carry or {}
    # "" for null sorts before every name, which starts with "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"), *(c.alias(n) for n, c in carry.items()))
    placed = with_positions(leaves, "tree", "id", "leaf")
    trees = build_trees(placed.withColumn("digest", F.unhex("leaf")), "tree", block_bits=block_bits)
    subroots = trees.where("position = 0").select(F.lit("all").alias("top"), "tree", F.col("root").alias("digest"))
    subroots = with_positions(subroots, "top", "tree")
    top = build_trees(subroots, "top", block_bits=block_bits).select("position", "siblings", "root")
    groups = subroots.join(top, "position").select(
        "tree", F.col("digest").alias("subroot"), F.col("position").alias("group_position"), F.col("size").alias("groups"),
        F.col("siblings").alias("above"), F.col("root"))
    return placed.drop("size").join(trees.drop("root"), ["tree", "position"]).join(groups, "tree").select(
        F.col("id").alias(id_col), "leaf", "position", "size", F.lower(F.hex("subroot")).alias("subroot"), "group_position", "groups",
        F.lower(F.hex("root")).alias("root"), F.concat("siblings", "above").alias("siblings"), *carry)


def check_proofs(proofs: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Add ``proof_sha256``, the digest of a row's siblings as hex text, ``folded_root``, the root
    that column ``leaf`` leads to with them, and ``verified``, whether that is ``root``."""
    ship_package(proofs.sparkSession)

    def kernel(batches):
        for batch in batches:
            given = [batch.column(n).to_pylist() for n in (leaf, "position", "size", "group_position", "groups", "siblings")]
            digests, folded = [], []
            for start, position, size, group_position, groups, siblings in zip(*given):
                subroot, used = fold(bytes.fromhex(start), position, size, siblings)
                folded.append(fold(subroot, group_position, groups, siblings, used)[0].hex())
                digests.append(hashlib.sha256(siblings.hex().encode()).hexdigest())
            added = pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), pa.array(folded, pa.string())], ["proof_sha256", "folded_root"])
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.columns], [*batch.schema.names, *added.schema.names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in proofs.schema.fields]
    found = proofs.mapInArrow(kernel, ", ".join([*fields, "proof_sha256 STRING", "folded_root STRING"]))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
