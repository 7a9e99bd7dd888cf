"""Count the tokens of every text without encoding all of it.

A vocabulary string that encodes alone as one token counts as one wherever it stands as a
whole word; the set of such strings is proved once, by encoding the whole vocabulary. Only
other words are merged, once for each distinct word of a batch.

A null text has 0 bytes and 0 tokens. Rows are independent of each other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from vecsearch.llm.bpe import ByteBPE
from vecsearch.session import ship_package


def single_token_words(bpe: ByteBPE) -> set[str]:
    """Words (without their leading space) that encode as exactly one token after a space."""
    words = []
    for raw in bpe.token_bytes:
        try:
            token = raw.decode()
        except UnicodeDecodeError:
            continue
        if token[:1] == " " and token[1:].strip() == token[1:] != "":
            words.append(token[1:])
    return {w for w, ids in zip(words, bpe.merge_units(words)) if len(ids) == 4}


def count_tokens(docs: DataFrame, bpe: ByteBPE, *, limit: int = 1024, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row; ``over_limit``: more than ``limit`` tokens."""
    spark = docs.sparkSession
    ship_package(spark)
    payload = spark.sparkContext.broadcast((bpe, single_token_words(bpe)))
    kind = docs.schema[id_col].dataType.simpleString()

    def kernel(batches):
        codec, single = payload.value
        known: dict[str, int] = {}

        def learn(units: list[str]) -> list[int]:
            counts = [1 if u in single else 0 for u in units]
            rest = [i for i, n in enumerate(counts) if not n]
            for i, ids in zip(rest, codec.merge_units([units[i] for i in rest])):
                counts[i] = len(ids) // 4
            return counts

        def whole(part: str) -> int:
            return len(codec.merge_text(part)) // 4

        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = list(map(sum, codec.unit_values(texts, known, learn, whole)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ], [id_col, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_col, text).mapInArrow(
        kernel, f"`{id_col}` {kind}, n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN")
