"""Files with quoted line breaks, read by many tasks, give what one task reads."""

from __future__ import annotations

import os
import random

import pytest
from vecsearch.sources.quoted_lines import read_quoted_tsv, read_records
from vecsearch.sources.tables import  QUERY_SCHEMA
from vecsearch.sources.tsv import read_tsv


def write(path, rows, end="\n"):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if any(c in v for c in '\t\n\r"') else v
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join("\t".join(map(quoted, r)) for r in rows) + end)
    return os.path.dirname(path)


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of about 300 bytes, so that fields span several of them."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_what_one_task_reads(spark, tmp_dir, small_ranges, end):
    rng = random.Random(8)
    pieces = ["a chair", '"', "\n", "\t", " ", "\n\n", "é", "line\n" * 200, 'say "so"\n', ""]
    rows = [("id", "query", "class")] + [(str(i), "".join(rng.choices(pieces, weights=[9, 3, 3, 2, 2, 1, 2, 0.3, 2, 5], k=4)) or None,
                                          rng.choice([None, "x", " "])) for i in range(300)]
    folder = write(f"{tmp_dir}/a/one.tsv", rows, end)
    write(f"{tmp_dir}/a/two.tsv", rows[:1] + [("900", "other", None)], end)
    expected = {(int(i), q, c) for i, q, c in rows[1:]} | {(900, "other", None)}
    found = read_quoted_tsv(spark, folder, QUERY_SCHEMA)
    assert found.columns == QUERY_SCHEMA.fieldNames()
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert read_records(spark, folder).select("block").distinct().count() > 10
    if end == "\n":
        assert {tuple(r) for r in read_tsv(spark, folder, QUERY_SCHEMA).collect()} == expected


def test_empty_and_headless_files(spark, tmp_dir):
    folder = write(f"{tmp_dir}/b/one.tsv", [("id", "query", "class")])
    open(f"{folder}/two.tsv", "w").close()
    assert read_quoted_tsv(spark, folder, QUERY_SCHEMA).count() == 0
