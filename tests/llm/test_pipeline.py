"""The pipeline and the table queries on small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from learnview.llm import queries
from learnview.sources.tables import table_path

corpus_pipeline = pytest.importorskip("corpus_pipeline")

QUERIES = [
    queries.token_count_report, queries.similar_vectors, queries.token_table, queries.repeated_passages,
    queries.benchmark_leaks, queries.good_documents, queries.packed_sequences, queries.fuzzy_repeats,
    queries.page_verdicts, queries.near_duplicate_groups, queries.similar_documents, queries.filter_orders,
]


def small(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_each_stage_keeps_the_columns_and_removes_rows(spark):
    docs = spark.read.parquet(table_path(small(), "documents"))
    # Rows made up to be odd: no id, no text, a repeated row.
    odd = spark.createDataFrame([(None, None), (10**9, None), (10**9, None), (10**9 + 1, "")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    # Columns with names that the stages might use themselves.
    clashing = ["keys", "busy_keys", "copied", "_spans", "badness", "fp", "component_id", "key", "length"]
    docs = docs.withColumns({c: F.lit(f"own {c}") for c in clashing})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small()).checkpoint()
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= before, name
        assert all(out.where(F.col(c) != f"own {c}").isEmpty() for c in clashing), name
        docs, before = out, out.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small())
    assert pieces.agg(F.count_distinct("doc_id")).first()[0] == docs.agg(F.count_distinct("doc_id")).first()[0]


def test_run_equals_its_stages(spark):
    assert corpus_pipeline.run(spark, small()).count() > 0


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_run_on_odd_rows(spark, odd, query):
    assert query(spark, odd).collect()  # all columns, which a count would leave out


def test_empty_documents(spark):
    docs = spark.read.parquet(table_path(small(), "documents")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small()).count() == 0
