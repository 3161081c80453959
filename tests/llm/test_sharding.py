"""Tests that shards have exact sizes and that the shuffle is uniform and reproducible."""

import re
from math import comb
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.llm import queries, sharding
from skylag.llm.sharding import communication_matrix, shuffle_into_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_are_intact,
    make_documents_df,
    stored,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def assert_balanced_contiguous_shards(sharded_df, num_shards, num_rows):
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot")
    sizes = np.bincount([shard for shard, _ in assignments], minlength=num_shards)
    assert (len(sizes), sizes.sum()) == (num_shards, num_rows)
    assert np.ptp(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([0, 7, 10**12 - 7])
    target_sizes = np.array([1, 0, 10**11, 9 * 10**11 - 1])
    matrix = communication_matrix(source_sizes, target_sizes, np.random.default_rng(1))
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all()
    assert (matrix.sum(axis=0) == target_sizes).all()


def test_communication_matrix_cell_is_hypergeometric():
    rng = np.random.default_rng(2)
    source_sizes = np.array([3, 5, 4])
    target_sizes = np.array([4, 6, 2])
    samples = [
        communication_matrix(source_sizes, target_sizes, rng)[1, 0]
        for _ in range(5_000)
    ]
    expected = [comb(4, k) * comb(8, 5 - k) / comb(12, 5) for k in range(5)]
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    ("rows", "shards", "partitions"),
    [(1_003, 7, 30), (5, 16, 64), (100, 9, 2), (40, 1, 1)],
)
def test_assigns_each_row_one_slot_in_balanced_shards(spark, rows, shards, partitions):
    sharded_df = shuffle_into_shards(
        spark.range(rows), shards, ["id"], partitions=partitions
    )
    assert_balanced_contiguous_shards(sharded_df, shards, rows)
    assert collect_sorted_tuples(sharded_df, "id") == [(n,) for n in range(rows)]


def test_shuffle_is_random_and_depends_on_seed_not_partitioning(spark):
    def collect_assignments(df, seed):
        return np.array(
            collect_sorted_tuples(
                shuffle_into_shards(df, 4, ["id"], seed, partitions=8)
            )
        )

    baseline = collect_assignments(spark.range(4_000), seed=1)
    assert (
        baseline == collect_assignments(spark.range(3_999, -1, -1, 7), seed=1)
    ).all()
    correlations = np.corrcoef(
        np.hstack([baseline, collect_assignments(spark.range(4_000), seed=2)[:, 1:]]).T
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.06


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 3, ids=[None, 1, 1] * len(EDGE_CASE_TEXTS)
    )
    sharded_df = shuffle_into_shards(
        docs_df.withColumn("Shard", F.lit("old")), 5, partitions=10
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert_balanced_contiguous_shards(sharded_df, 5, docs_df.count())
    assert_extra_columns_are_intact(sharded_df)


def test_hot_key_does_not_skew_source_partitions(spark):
    skewed_df = spark.range(6_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    with patch.object(
        sharding, "communication_matrix", wraps=communication_matrix
    ) as matrix_spy:
        assert_balanced_contiguous_shards(
            shuffle_into_shards(skewed_df, 4, ["id"], partitions=20), 4, 6_000
        )
    source_sizes, *_ = matrix_spy.call_args.args
    assert source_sizes.max() < 400


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="matrix cells"):
        shuffle_into_shards(spark.range(1), 100_000, ["id"])


def test_query_shards_all_documents_without_python_udfs_or_single_partition(
    spark, small_dir
):
    sharded_df = queries.document_shards(spark, small_dir)
    docs = stored(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(sharded_df, "doc_id", "size") == [
        (n, len(text.encode()) + 1) for n, text in docs
    ]
    assert_balanced_contiguous_shards(sharded_df, 16, len(docs))
    assert not re.findall(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(sharded_df)
    )
