"""The stages from documents to training sequences, on tables with further columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = ["good", "text_quality", "site_quality", "quality_score", "corpus", "label", "kept", "n_bytes", "n_removed",
            "n_spans", "_doc", "_version", "_bytes", "n_links", "group_id", "contaminated", "n_hit", "site", "a.b"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_carry_clashing_columns(spark, sf001, stage):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    more = docs.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in CLASHING))
    want, got = stage(spark, docs, sf001), stage(spark, more, sf001)
    if stage is corpus_pipeline.pack:
        assert got.count() == want.count() > 0
        return
    assert got.columns == more.columns
    rows = got.collect()
    assert sorted(tuple(r)[:len(docs.columns)] for r in rows) == sorted(map(tuple, want.collect()))
    assert all(tuple(r)[len(docs.columns):] == tuple(f"{name} {r.doc_id}" for name in CLASHING) for r in rows)


def test_decisions_reach_rows_with_null_or_repeated_ids(spark, tmp_path):
    """All texts are made up for the test."""
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    schema = "doc_id long, text string, lang string, source string, n_chars long"

    def after(stage, rows):
        docs = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in rows], schema)
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    rows = [(None, long), (7, long + " more"), (7, long + " more"), (9, long), (None, other), (None, other), (3, None), (3, None)]
    assert after(corpus_pipeline.keep_one_of_similar, rows) == sorted(
        [(7, long + " more"), (None, other), (3, None), (3, None)], key=str)
    rows = [(None, passage), (1, passage), (1, long), (None, long), (None, None)]
    assert after(corpus_pipeline.drop_contaminated, rows) == sorted([(1, long), (None, long), (None, None)], key=str)
