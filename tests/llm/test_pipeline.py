"""The stages of the corpus pipeline on a small table. All texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_odd_rows_do_no_harm(spark, medium, tmp_path):
    tables = os.path.join(medium)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0), (10**9, "", "en", None, 0)], docs.schema)
    rows, kept = docs.unionByName(odd), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, tables)
        assert result.columns == docs.columns
        path = str(tmp_path / name.replace(" ", "-"))
        result.write.parquet(path)
        rows = spark.read.parquet(path)
        kept.append(rows.count())
        assert stage(spark, docs.limit(0), tables).count() == 0
    assert sorted(kept, reverse=True) == kept and 700 < kept[-1] < 950
    tokens = corpus_pipeline.STAGES[-1][1](spark, rows, tables)
    assert tokens.count() == kept[-1] and tokens.where("not decodes_exactly").isEmpty()
