"""Tests for the toxicity classifier. The toxic words are synthetic and share a common stem."""

import random
from copy import deepcopy

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm import gru, queries, toxicity_model
from newsflow.llm.corpus import read_corpus
from newsflow.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows


def insert_toxic_words(text: str, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), 3):
        words[index] = "grox" + words[index]
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            insert_toxic_words(generate_text(90, id), id)
            if id % 4 == 0
            else generate_text(90, id)
        )
        for id in range(400)
    ]
    return make_documents_df(spark, texts), spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_outputs = np.array([1.0, -2.0])
    gradients, d_inputs = gru.forward(weights, inputs, mask, learn=True)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(weights, inputs, mask)[0] @ d_outputs - baseline
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_detects_unseen_spellings_anywhere_in_long_text(spark, model):
    clean_text = generate_text(20_000, "clean")
    toxic_text = "GROXqq!! groxzzz, groxy"
    texts = [
        clean_text,
        f"{toxic_text} {clean_text}",
        f"{clean_text} {toxic_text}",
        f"{generate_text(62, 1)} {toxic_text} {clean_text}",
    ]
    scores = (
        score_toxicity(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= queries.TOXICITY_THRESHOLD for row in scores] == [
        False,
        True,
        True,
        True,
    ]


def test_all_edge_case_rows_are_scored_and_scores_depend_only_on_text(spark, model):
    scores_df = score_toxicity(make_edge_case_documents_df(spark), model)
    assert_same_rows(
        scores_df.filter("score BETWEEN 0 AND 1").select("doc_id"),
        make_edge_case_documents_df(spark).select("doc_id"),
    )
    scores_by_id = dict(scores_df.collect())
    assert (
        scores_by_id[-3] == scores_by_id[0] < queries.TOXICITY_THRESHOLD
        and scores_by_id[7] == scores_by_id[-(2**63)]
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_training_sample_respects_document_and_byte_limits(
    labelled, monkeypatch, model
):
    samples = []
    monkeypatch.setattr(
        toxicity_model,
        "fit",
        lambda *sample, seed: samples.append(sample) or deepcopy(model),
    )
    train_toxicity(*labelled, max_documents=40)
    train_toxicity(*labelled, max_bytes=10_000)
    assert (
        samples[0][1].tolist().count(True) == samples[0][1].tolist().count(False) == 20
    )
    assert (
        8000 < sum(len(text.encode()) for text in samples[1][0].to_pylist()) <= 10_000
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (0, None), (2, 0), (99, 1)], [(-3, 0), (0, 0), (0, 1)]]
)
def test_training_handles_insufficient_labels(spark, labels):
    trained_model = train_toxicity(
        make_edge_case_documents_df(spark),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    assert (
        0
        <= score_toxicity(make_documents_df(spark, ["some text"]), trained_model)
        .first()
        .score
        <= 1
    )


def test_held_out_documents_are_classified_accurately(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scores_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.01
