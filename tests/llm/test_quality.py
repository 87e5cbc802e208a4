"""Tests for the quality filters. Noise is deliberately injected into the test documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import quantile_sketch, queries, queries_sql
from newsflow.llm.corpus import read_corpus
from newsflow.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import (
    run_corpus_sql,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows


def test_counts_match_sql(spark, corpus_dir):
    counts_df = queries.quality_verdicts(spark, corpus_dir).drop("kept", "outliers")
    assert_same_rows(
        counts_df, run_corpus_sql(corpus_dir, queries_sql.QUALITY_COUNTS_SQL)
    )


def test_filter_decisions_match_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    evaluated_df = queries.quality_verdicts(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=2001)
    values_df = spark.createDataFrame(
        [("all", i % 7, float(x)) for i, x in enumerate(values)], ["key", "part", "x"]
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["key", "part"], "x"), ["key"]
    )
    assert_same_rows(merged_df, quantile_sketch.sketch(values_df, ["key"], "x"))
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], {"low": 0.1, "median": 0.5}
    ).first()
    assert estimates[2:] == pytest.approx(
        np.quantile(values, [0.1, 0.5]), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark, as_if_large):
    def make_group_df(
        first_id: int, n_plain: int, n_markup: int, lang: str | None, source: str | None
    ):
        texts = {
            first_id + i: generate_text(80, first_id + i)
            for i in range(n_plain + n_markup)
        }
        texts |= {id: texts[id].replace(" ", "* ") for id in list(texts)[n_plain:]}
        return make_documents_df(spark, texts, lang, source)

    baseline_df = make_group_df(0, 600, 1, "en", "web")
    markup_df = make_group_df(1000, 0, 60, "en", None)
    small_source_df = make_group_df(2000, 0, 3, "en", "rare")
    small_language_df = make_group_df(3000, 2, 1, "xx", "web")
    code_df = make_group_df(4000, 0, 60, None, "web")
    small_code_df = make_group_df(5000, 0, 2, None, "rare")
    corpus_df = (
        baseline_df.union(markup_df)
        .union(small_source_df)
        .union(small_language_df)
        .union(code_df)
        .union(small_code_df)
    )
    rejected_df = (
        evaluate_quality(corpus_df).filter("NOT kept").select("doc_id", "outliers")
    )
    assert_same_rows(
        rejected_df, [(id, ["symbols"]) for id in (600, 2000, 2001, 2002, 3002)]
    )


def test_all_edge_case_rows_are_evaluated_and_filter_preserves_columns(spark):
    documents_df = make_edge_case_documents_df(spark)
    evaluated_df = evaluate_quality(documents_df)
    filtered_df = drop_low_quality(documents_df)
    assert_same_rows(evaluated_df.select("doc_id"), documents_df.select("doc_id"))
    assert evaluated_df.filter("kept = base_failed").isEmpty()
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(-(2**63),), (6,), (7,), (2**63 - 1,)]
    )
