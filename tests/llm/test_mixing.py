"""Tests for temperature-based source mixing."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.llm import queries
from newsflow.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents_df
from tests.support import plain
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 2400 THEN 'hot' WHEN id < 2900 THEN 'warm' END AS source"
    )
    return spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr, "5 + id % 11 AS size"
    )


def sum_sizes_by_source(corpus_df) -> dict:
    return dict(corpus_df.groupBy("source").sum("size").collect())


def test_weights_match_target_entropy_and_samples_match_weights(
    corpus, request, capsys
):
    config = MixConfig(evenness=0.8, max_epochs=10, tokens="size", block_documents=8)
    sizes = sum_sizes_by_source(corpus)
    sampled_rows = plan_mix(corpus, config).collect()
    weights = {row.source: row.weight for row in sampled_rows}
    exponent = sampled_rows[0].exponent
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(
        0.8 * math.log(3), abs=1e-5
    )
    for source, source_rows in plain.group_by(
        sampled_rows, lambda row: row.source
    ).items():
        assert weights[source] == pytest.approx(
            sizes[source] ** exponent / sum(n**exponent for n in sizes.values())
        )
        quota = weights[source] * sum(sizes.values())
        assert abs(sum(row.n_tokens for row in source_rows) - quota) <= 15 / 2 + 1
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.progress <= 0.5)
                - quota / 2
            )
            <= 15 / 2 + 1
        )
        epochs = quota / sizes[source]
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            math.floor(epochs),
            math.ceil(epochs),
        }

    request.getfixturevalue("as_if_large")
    repartitioned_plan_df = plan_mix(corpus.repartition(5), config)
    assert_same_rows(repartitioned_plan_df, sampled_rows)
    repartitioned_plan_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_max_epochs_overrides_evenness_and_each_epoch_permutes_whole_blocks(corpus):
    sizes = sum_sizes_by_source(corpus)
    config = MixConfig(evenness=1, max_epochs=2, tokens="size", block_documents=8)
    smallest_source_rows = (
        plan_mix(corpus, config).filter("source IS NULL").orderBy("progress").collect()
    )
    assert (
        2 - 1e-4
        < smallest_source_rows[0].weight * sum(sizes.values()) / sizes[None]
        <= 2
    )
    first_epoch, second_epoch = (
        [row.block for row in smallest_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        len(smallest_source_rows) == 200
        and sorted(first_epoch) == sorted(second_epoch)
        and first_epoch != second_epoch
    )
    assert (
        sum(a != b for a, b in zip(first_epoch, first_epoch[1:]))
        == len(set(first_epoch)) - 1
    )


def test_token_budget_is_capped_by_max_epochs(corpus):
    mixed_df = mix_sources(corpus, MixConfig(max_epochs=2, budget=10**9, tokens="size"))
    assert_same_rows(mixed_df, corpus.union(corpus))


def test_balanced_corpus_is_sampled_exactly_once(spark, samples):
    sampled_df = queries.temperature_mix(spark, str(samples / "sf0.01"))
    assert tuple(
        sampled_df.agg(
            F.count("*"), F.count_distinct("doc_id"), F.min("exponent")
        ).first()
    ) == (1000, 1000, 1.0)


def test_mix_preserves_columns_and_excludes_blank_documents(spark):
    mixed_df = mix_sources(make_edge_case_documents_df(spark))
    assert mixed_df.columns == make_edge_case_documents_df(spark).columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(id,) for id, text in EDGE_CASE_TEXTS.items() if text and text.split()],
    )


def test_config_rejects_out_of_range_evenness():
    with pytest.raises(ValueError):
        MixConfig(evenness=1.5)
