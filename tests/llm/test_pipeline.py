"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from newsflow.llm.corpus import CORPUS_TABLES, stage
from tests.llm.support import (
    make_documents_df,
    replace_words,
    make_edge_case_documents_df,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, "benchmark")


@pytest.fixture
def folder(spark, tmp_path, tokenizers) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], CORPUS_TABLES["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder, set_conf):
    texts = {id: generate_text(200, id) for id in range(100)}
    texts |= {
        200: "too short",
        201: generate_text(200, "junk").replace(" ", "### "),
        202: texts[1],
        203: replace_words(texts[2], [9]),
    }
    texts |= {
        204: f"{generate_text(99, 'before')} {BENCHMARK_ITEM} {generate_text(99, 'after')}"
    }
    small_source_df = make_documents_df(
        spark, {id: text for id, text in texts.items() if id >= 80}, source="small"
    )
    large_source_df = make_documents_df(
        spark, {id: text for id, text in texts.items() if id < 80}, source="large"
    )
    large_source_df.union(small_source_df).write.parquet(f"{folder}/documents.parquet")
    set_conf(corpus_pipeline.SHARD_FOLDER_SETTING, f"{folder}/shards")

    sample_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert {id for id in sample_counts if id >= 80} == set(range(80, 100))
    assert (
        sample_counts.total() == 100
        and sum(sample_counts[id] for id in range(80, 100)) == 37
    )
    assert (
        spark.read.parquet(f"{folder}/shards/manifest")
        .groupBy()
        .sum("n_documents")
        .first()[0]
        == 100
    )


@pytest.mark.parametrize(
    ("rows", "survivors"), [("true", [-(2**63), 6]), ("false", [])]
)
def test_stages_preserve_columns_on_edge_case_and_empty_input(
    spark, folder, rows, survivors
):
    documents_df = make_edge_case_documents_df(spark).filter(rows)
    for _, transform in corpus_pipeline.STAGES:
        assert documents_df.columns == make_edge_case_documents_df(spark).columns
        documents_df = stage(transform(spark, documents_df, folder))
    assert sorted(row.doc_id for row in documents_df.collect()) == survivors
