"""Tests for panel-partitioned nearest-neighbour search on synthetic vectors."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from newsflow.operators import nearest
from newsflow.plans.panels import partition_into_panels, panel_order
from tests.support.compare import assert_same_rows, collect_rows


def test_every_row_pair_shares_a_partition(spark):
    partitioned = partition_into_panels(spark.range(200), 7).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_row = [
        set(row[1])
        for row in partitioned.groupBy("id").agg(F.collect_list("task")).collect()
    ]
    assert list(map(len, partitions_per_row)) == [8] * 200
    assert all(left & right for left, right in combinations(partitions_per_row, 2))


def test_panel_order_uses_larger_prime_only_for_memory_or_parallelism():
    assert [
        panel_order(row_count, 100, cores=4) for row_count in (0, 700, 701, 2400)
    ] == [7, 7, 11, 29]
    assert panel_order(10, 100, cores=150) == 13


def test_panel_search_matches_cell_tiling_without_per_table_replication(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((100, 16))
    noisy = centres.repeat(5, axis=0) + 0.5 * rng.standard_normal((500, 16))
    dense_cluster = centres[0] + 0.001 * rng.standard_normal((400, 16))
    vectors = np.concatenate(
        [
            noisy,
            dense_cluster,
            noisy[:3].repeat(9, axis=0),
            1e30 * centres[:5],
            1e-30 * centres[5:9],
        ]
    )
    store = spark.createDataFrame(
        list(enumerate(vectors.tolist(), -50)), "id bigint, embedding array<float>"
    )
    with monkeypatch.context() as cell_tiling_patch:
        cell_tiling_patch.setattr(nearest, "panel_order", lambda *args: 101)
        expected = collect_rows(nearest.approximate_neighbours(store, 16, cell_size=16))
    monkeypatch.delattr(nearest, "tile_by_cell")
    assert len(expected) > 3000
    assert_same_rows(
        nearest.approximate_neighbours(store, 16, cell_size=16, max_block_size=40),
        expected,
    )
