"""Every stage of the corpus pipeline on awkward rows, and the whole pipeline."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

NUMBERED = " ".join(f"step{i} leads on," for i in range(200))
PROSE = "The quiet harbour waited for the tide, and small boats turned with it before the evening came. "
COLUMNS = "doc_id BIGINT, text STRING, lang STRING, kept BOOLEAN, copy STRING, was_null INT, nth BIGINT"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and ratings: nulls, repeated rows, copies, near copies, an email, poor
    and toxic texts, and columns that stages use themselves."""
    poor = "click click click here now !!! "
    rows = [(1, PROSE * 4), (2, PROSE * 4), (3, NUMBERED), (4, NUMBERED.title()), (5, None), (6, ""),
            (7, "Write to ann.lee@example.org today. " + PROSE * 3), (8, PROSE * 2 + "Boats."), (8, PROSE * 2 + "Boats."), (None, PROSE * 5)]
    rows += [(i, (poor if i % 2 else PROSE * 2) + f"number {i}") for i in range(100, 160)]
    table = spark.createDataFrame([(*r, "en", False, "c", 7, 0) for r in rows], COLUMNS).repartition(3)
    path = str(tmp_path_factory.mktemp("corpus"))
    table.write.parquet(f"{path}/documents.parquet")
    ratings = [(i, int(i % 2 == 0), 0) for i in range(100, 160)]
    spark.createDataFrame(ratings, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_decide_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(name):
        out = stages[name](spark, docs, folder)
        assert out.columns == docs.columns
        assert {(r.kept, r.copy, r.was_null, r.nth) for r in out.select("kept", "copy", "was_null", "nth").collect()} <= {(False, "c", 7, 0)}
        return [r.doc_id for r in out.select("doc_id").collect()]

    good = ids("quality")
    assert {100, 102, 1, 2} <= set(good) and not {101, 103} & set(good)
    exact = ids("exact copies")
    assert 2 in exact and 1 not in exact and exact.count(8) == 1 and None in exact and 6 in exact and 5 not in exact
    near = ids("near copies")
    assert 3 in near and 4 not in near
    masked = {r.doc_id: r.text for r in stages["personal data"](spark, docs, folder).collect()}
    assert masked[5] is None and "<email>" in masked[7] and "ann.lee" not in masked[7] and masked[1] == PROSE * 4


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_pipeline_packs_every_kept_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {2, 7} <= {r.doc_id for r in packed}
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 1024
        ends[r.sequence_id] = r.offset + r.length
