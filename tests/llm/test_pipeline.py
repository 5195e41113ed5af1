"""The corpus pipeline: every stage keeps the table's columns, and clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from crashgrid.llm.queries import read_table


def test_stages_and_run(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    total = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == corpus_pipeline.COLUMNS
    left = docs.count()
    assert 0.7 * total < left <= total
    rows = corpus_pipeline.run(spark, small_dir)
    assert rows.select("doc_id").distinct().count() == left


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    copied, own = (" ".join(f"{word}{k}" for k in range(80)) for word in "ab")
    rows = [(1, copied), (2, copied + " end"), (2, own), (3, "c d e"), (3, "c d e")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, copied), (2, own), (3, "c d e")]
