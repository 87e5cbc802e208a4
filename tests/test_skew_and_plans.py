"""Tests for skew handling and other large-data code paths, forced on small inputs, and for query plan structure."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.models.byte_pairs import truncate_to_tokens
from newsflow.models.lexicon import Lexicon
from newsflow.models.offline import OfflineModels
from newsflow.operators import graph, keywords, similarity, sketches
from newsflow.operators.nearest import approximate_neighbours
from newsflow.operators.store import with_new_ids
from newsflow.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    anti_join_batch,
    lookup_join,
    prefilter_by_batch_keys,
)
from newsflow.plans.ordering import range_partition, with_row_number, with_running_total
from newsflow.plans.staging import shared_folder, staged, task_count
from newsflow.plans.tiles import tile_by_time
from newsflow.queries import (
    analytics,
    analytics_sql,
    enrichment,
    extract,
    ingest,
    reports,
)
from newsflow.sources.dataset import read_table
from tests.support import plain
from tests.support.builders import NOON, article, vector, write_dataset
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_lookup_join_distributes_hot_key_with_large_dimension(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(4000).select(
        "id", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    dimension_df = spark.range(2000).selectExpr("id AS key", "1 AS found")
    joined_df = lookup_join(fact_df, dimension_df, "key", spread_by="id", how="left")
    assert tuple(joined_df.agg(F.count("*"), F.sum("found")).first()) == (4000, 3800)
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize(("limit", "rows"), [(10**6, 2), (1000, 2), (10, 50)])
def test_prefilter_by_batch_keys_handles_hot_key(spark, set_conf, limit, rows):
    set_conf(BROADCAST_LIMIT_SETTING, str(limit))
    assert (
        prefilter_by_batch_keys(
            spark.range(50), spark.range(900).selectExpr("least(id, 1) AS id"), "id"
        ).count()
        == rows
    )


@pytest.mark.parametrize(
    ("limit", "shuffled"), [(10_000, False), (200, False), (-1, True)]
)
def test_anti_join_batch_scans_table_once_and_avoids_shuffle_when_broadcastable(
    spark, tmp_path, set_conf, capsys, limit, shuffled
):
    set_conf(BROADCAST_LIMIT_SETTING, str(limit))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    batch_df = spark.range(20).selectExpr("nullif(id, 0) AS key", "id")
    spark.createDataFrame(
        [(1,), (1,), (2,), (None,), (99,)], "key bigint"
    ).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    assert_same_rows(anti_join_batch(batch_df, table_df.limit(0), "key"), batch_df)
    assert anti_join_batch(batch_df.limit(0), table_df, "key").isEmpty()

    unmatched_df = anti_join_batch(batch_df, table_df, "key")
    # Deliberately corrupt the test's Parquet files so that a second scan of the table would fail.
    for file in tmp_path.glob("table/*.parquet"):
        file.write_bytes(b"damaged")
    assert ("hashpartitioning" in get_query_plan(unmatched_df, capsys)) == shuffled
    assert_same_rows(unmatched_df, batch_df.filter("id NOT IN (1, 2)"))


def test_row_numbers_and_running_totals_with_skewed_leading_sort_key(
    spark, as_if_large
):
    df = spark.range(1000).select(
        F.least("id", F.lit(300)).alias("hot"), "id", (F.col("id") % 7).alias("value")
    )
    order_by = ["hot", "id"]
    assert (
        range_partition(df, order_by)
        .groupBy("slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    assert_same_rows(
        with_row_number(df, order_by, "n", start=5).select("id", "n"),
        [(id, id + 5) for id in range(1000)],
    )
    totals_df = with_running_total(df, order_by, "value", "total").select("id", "total")
    assert_same_rows(totals_df, enumerate(accumulate(id % 7 for id in range(1000))))


@pytest.mark.parametrize("seqs", [(2**63 - 1, -(2**63), 0), (0, 600_000 * 4096 + 1, 7)])
def test_assigns_consecutive_ids_to_sparse_sequence_numbers(spark, seqs):
    batch_df = spark.createDataFrame([(seq,) for seq in seqs], "seq bigint")
    result_df, last_id = with_new_ids(batch_df, after=10)
    assert_same_rows(result_df, zip(sorted(seqs), (11, 12, 13)))
    assert last_id == 13


def test_connected_components_handles_long_chain_and_hub_across_partitions(spark):
    nodes = random.Random(1).sample(range(-50, 550), 600)
    chain_edges = zip(nodes[:300], nodes[1:300])
    hub_edges = ((nodes[300], node) for node in nodes[301:590])
    edges = [*chain_edges, *hub_edges, (nodes[598], nodes[599])]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        plain.connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_connected_components_distributes_giant_component_without_broadcast(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    edges = [*((leaf, 3000) for leaf in range(3000)), (4000, 4001)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [*((node, 0) for node in range(3001)), (4000, 4000), (4001, 4000)],
    )
    assert (
        components_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1600
    )


def test_pagerank_converges_with_chunked_hub_and_slow_mixing_chain(spark):
    hub_edges = {(0, leaf): leaf for leaf in range(1, 60)}
    chain_edges = {(node, node + 1): 1 for node in range(100, 130)}
    edges = hub_edges | chain_edges | {(200, 201): 9999}
    symmetric_edges = edges | {(b, a): weight for (a, b), weight in edges.items()}
    nodes = {node for node, _ in symmetric_edges}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()]
    )
    ranks_df = graph.pagerank(edges_df, edges_per_chunk=2)
    expected = plain.compute_pagerank(nodes, symmetric_edges, base=0.15 / len(nodes))
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_counts_all_keyword_pairs_when_list_exceeds_segment_size(spark):
    keyword_lists = [[f"k{i:02}" for i in range(size)] for size in (23, 5, 4)]
    df = spark.createDataFrame(
        [(items,) for items in keyword_lists], "keywords array<string>"
    )
    counts_df = keywords.count_keyword_pairs(df, segment_size=4)
    expected = Counter(
        pair for items in keyword_lists for pair in combinations(items, 2)
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_tile_by_time_only_pairs_blocks_within_time_window(spark):
    df = spark.range(400).select(
        "id", F.lit("one").alias("group"), (F.col("id") * 10**6).alias("at")
    )
    assert (
        tile_by_time(df, timedelta(seconds=10), max_block_size=10).tiles.count()
        == 40 + 39
    )


def test_prunes_tiles_by_angular_distance(spark):
    rotating_embedding_expr = (
        "array(float(cos(id / 50)), float(sin(id / 50))) AS embedding"
    )
    df = spark.range(100).selectExpr(
        "id", "'one' AS group", "id AS at", rotating_embedding_expr
    )
    tiling = tile_by_time(df, timedelta(seconds=1), max_block_size=10)
    assert tiling.tiles.count() == 55
    assert_same_rows(
        tiling.within_angle(0.99, 2).tiles,
        tiling.tiles.filter("query_block - candidate_block <= 1"),
    )


@pytest.fixture(scope="module")
def many_copies(tmp_path_factory) -> str:
    rng = random.Random(3)
    distinct_articles = [
        article(
            id,
            embedding=vector(1, rng.gauss(0, 1)),
            write_date=NOON + timedelta(hours=9 * id),
        )
        for id in range(30)
    ]
    duplicates = [
        article(id, write_date=NOON + timedelta(hours=rng.choice([0, 0, 0, 30, 100])))
        for id in range(30, 90)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("copies"), article_store=distinct_articles + duplicates
    )


@pytest.mark.parametrize("dataset", ["awkward", "many_copies"])
def test_neighbours_and_stories_are_independent_of_block_size(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    store_df = read_table(spark, data_dir, "article_store")
    related_df = similarity.find_recent_neighbours(
        store_df, 64, max_block_size=3
    ).select("id", "rank", "related_id", "similarity")
    assert_matches_sql(related_df, data_dir, analytics_sql.RECENT_NEIGHBOURS)
    assert_same_rows(
        similarity.cluster_stories(store_df, 64, max_block_size=3),
        plain.stories(data_dir),
    )
    assert_same_rows(
        approximate_neighbours(store_df, 64, max_block_size=3),
        approximate_neighbours(store_df, 64),
    )


def test_approximate_search_recall_for_sparse_neighbours_near_threshold(
    spark, tmp_path
):
    vectors = np.linalg.qr(np.random.default_rng(5).standard_normal((3000, 64, 2)))[0]
    neighbours = 0.76 * vectors[:60, :, 0] + 0.65 * vectors[:60, :, 1]
    articles = [
        article(id, embedding=values.tolist())
        for id, values in enumerate([*vectors[:, :, 0], *neighbours])
    ]
    assert (
        analytics.approx_related_articles(
            spark, write_dataset(tmp_path, article_store=articles)
        ).count()
        >= 0.9 * 120
    )


def test_truncate_to_tokens_matches_with_and_without_vocabulary_broadcast(
    spark, awkward, request
):
    texts_df = read_table(spark, awkward, "article_store")
    vocabulary_df = read_table(spark, awkward, "token_ranks")
    broadcast_result = collect_rows(
        truncate_to_tokens(texts_df, vocabulary_df, limit=20)
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        truncate_to_tokens(texts_df, vocabulary_df, limit=20), broadcast_result
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    keyword = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id) END"
    )
    records_df = spark.range(300_000).select(
        F.to_json(F.array(keyword)).alias("keywords")
    )
    estimates = {
        row.keyword: row.estimate
        for row in sketches.find_heavy_hitter_keywords(records_df).collect()
    }
    assert estimates == pytest.approx({"hot": 100_000, "warm": 1000}, abs=300)


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (extract.feed_entries, "from_xml"),
        (ingest.landing_name_collisions, "parseJson"),
        (reports.report_missed_articles, "try_cast"),
    ],
)
def test_filters_do_not_duplicate_parse_expressions(
    spark, awkward, capsys, query, parser
):
    assert get_query_plan(query(spark, awkward), capsys).count(parser) == 1


def test_top_keywords_apply_window_group_limit_before_shuffle(spark, awkward, capsys):
    plan = get_query_plan(analytics.weekly_category_keywords(spark, awkward), capsys)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "content" not in plan


def test_frequent_keywords_plan_has_no_python_udf_or_hash_shuffle(
    spark, awkward, capsys
):
    plan = get_query_plan(enrichment.extract_keywords_frequent(spark, awkward), capsys)
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_offline_models_tokenise_each_text_once(spark, awkward, capsys):
    articles_df = read_table(spark, awkward, "article_store").selectExpr(
        "id AS seq", "content"
    )
    assert (
        get_query_plan(OfflineModels()(articles_df), capsys).count("regexp_extract_all")
        == 1
    )
    lexicon_models = OfflineModels(
        Lexicon(read_table(spark, awkward, "category_terms"))
    )
    assert "regexp_extract_all" not in get_query_plan(
        lexicon_models(articles_df), capsys
    )


def test_staging_directory_is_removed_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staged_df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists()


def test_task_count_uses_shuffle_partitions_while_cluster_scales_up():
    spark_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        task_count(
            SimpleNamespace(
                sparkContext=spark_context,
                conf={"spark.sql.shuffle.partitions": "4000"},
            )
        )
        == 4000
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
