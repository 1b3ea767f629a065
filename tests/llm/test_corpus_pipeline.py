"""The corpus pipeline and its stages on documents with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payscope.sources.tables import read_table

DROPPING = [name for name, _ in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Stored documents with a made-up null, empty, repeated and very long text, and columns whose names operators use."""
    stored = read_table(spark, f"{data_root}/sf0.001", "documents")
    odd = spark.createDataFrame(
        [(10**6 + i, t, None, None, None) for i, t in enumerate([None, "", "", "word " * 60_000, "İstanbul 漢字"])],
        "doc_id long, text string, lang string, source string, n_chars int",
    )
    rows = stored.select(odd.columns).unionByName(odd)
    return rows.withColumns({"label": F.lit("x"), "ids": F.lit(1), "key": F.lit(None).cast("string"), "score": F.lit(0.5)}).checkpoint()


@pytest.mark.parametrize("name", DROPPING)
def test_stage_keeps_columns_and_most_documents(spark, data_root, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, f"{data_root}/sf0.001")
    assert out.columns == docs.columns
    rows = out.collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(ids) > 0.5 * docs.count()
    assert {r.label for r in rows} == {"x"}
    assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    pieces = out.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    tokens: dict = {}
    for p in pieces:
        tokens.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
    for (_, total), parts in tokens.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total
    stored = read_table(spark, folder, "documents")
    assert {d for d, _ in tokens} < {r.doc_id for r in stored.select("doc_id").collect()}
    assert len(tokens) > 0.4 * stored.count()
