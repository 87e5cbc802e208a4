"""Tests for the Chosen Path similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsflow.llm import chosen_path, exact_links, queries
from newsflow.llm.chosen_path import SimilaritySearchConfig
from newsflow.llm.corpus import read_corpus
from newsflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    make_documents_df,
    replace_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import plain
from tests.support.compare import assert_same_rows


def reference_clusters(texts: dict) -> list[tuple]:
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    shingles = {
        id: {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))}
        for id, words in words_by_id.items()
    }
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.8 <= len(shingles[a]) / len(shingles[b]) <= 1.25
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, root, degrees[doc_id])
        for doc_id, root in plain.connected_components(shingles, edges).items()
    ]


def test_query_matches_brute_force_reference(spark, corpus_dir):
    texts = dict(read_corpus(spark, corpus_dir).select("doc_id", "text").collect())
    assert_same_rows(
        queries.near_duplicate_classes(spark, corpus_dir), reference_clusters(texts)
    )


@pytest.mark.parametrize("task_size", [40, 1000])
def test_near_duplicates_templates_and_chains_with_small_buckets_and_blocks(
    spark, set_conf, task_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(0)
    story = generate_text(120, "story")
    boilerplate = generate_text(40, "boilerplate")
    near_duplicates = [
        replace_words(story, rng.sample(range(120), rng.randint(0, 2)), seed)
        for seed in range(90)
    ]
    templated = [f"{boilerplate} {generate_text(30, seed)}" for seed in range(60)]
    chain = [
        " ".join(generate_text(300, "chain").split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts = dict(zip(rng.sample(range(1000), 175), near_duplicates + templated + chain))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts),
        SimilaritySearchConfig(bucket_size=8, task_size=task_size),
        block_size=16,
    )
    assert_same_rows(clusters_df, reference_clusters(texts))


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    story = generate_text(300, "story")
    original_tiles = exact_links._tiles
    tile_counts = []
    monkeypatch.setattr(
        exact_links,
        "_tiles",
        lambda df: tile_counts.append(original_tiles(df).count()) or original_tiles(df),
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [replace_words(story, [seed % 300], seed) for seed in range(5000)]
        )
    )
    assert_same_rows(clusters_df, [(id, 0, 4999) for id in range(5000)])
    assert tile_counts == [0]


def test_skewed_duplicate_groups_are_spread_across_partitions_without_broadcast(
    spark, as_if_large
):
    story = generate_text(200, "story")
    texts = [
        *(replace_words(story, [seed], seed) for seed in range(40)),
        *(generate_text(30, seed) for seed in range(20)),
    ]
    texts += [generate_text(30, "copied")] * 600
    config = SimilaritySearchConfig(target_recall=0.99, bucket_size=8, task_size=20)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), config, block_size=16
    )
    rows = clusters_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        reference_clusters(dict(enumerate(texts)))
    )
    assert max(Counter(row.task for row in rows).values()) < 400


def test_meets_target_recall_at_threshold_and_excludes_pairs_below_it(spark):
    def make_pair(seed: int, prefix_length: int) -> list[str]:
        return [
            generate_text(104, seed),
            " ".join(generate_text(104, seed).split()[:prefix_length]),
        ]

    texts = [
        text
        for seed in range(800)
        for text in make_pair(seed, 84 if seed < 600 else 83)
    ]
    linked_rows = (
        cluster_near_duplicates(
            make_documents_df(spark, texts), SimilaritySearchConfig(target_recall=0.99)
        )
        .filter("n_links > 0")
        .collect()
    )
    assert (
        len(linked_rows) >= 0.99 * 1200
        and max(row.doc_id for row in linked_rows) < 1200
    )


def test_expected_recall_decreases_with_depth_and_increases_with_repetitions():
    min_matches = chosen_path.min_matching_tokens(0.8, 1e-4)
    recalls = [
        chosen_path.expected_recall(0.8, min_matches, depths)
        for depths in ([], [9], [1], [1, 1])
    ]
    assert recalls == sorted(set(recalls)) and recalls[2] == pytest.approx(
        0.84, abs=0.001
    )


def test_drop_near_duplicates_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        make_edge_case_documents_df(spark), search=SimilaritySearchConfig(threshold=1)
    )
    assert deduplicated_df.columns == make_edge_case_documents_df(spark).columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(id,) for id in (-(2**63), -3, 2, 3, 4, 5, 6)],
    )
