"""Test that the scaling utilities return exact results and distribute rows across partitions."""

import random
import time
from collections import Counter
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.operators import audits
from shelfcast.scaling import joins, scratch
from shelfcast.scaling.frames import create_small_df
from shelfcast.scaling.ordered_groups import (
    MIN_SEGMENT_ROWS_KEY,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from shelfcast.scaling.tasks import GROUPED_ROWS_PER_TASK_KEY
from tests.support import assert_same_rows, make_input_df, make_sale, settings, values

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(params=[1, 7, 60, 10**6])
def any_segment_size(spark, request):
    with settings(
        spark,
        {MIN_SEGMENT_ROWS_KEY: request.param, "spark.sql.shuffle.partitions": 200},
    ):
        yield


def make_skewed_rows():
    rng = random.Random(3)
    groups = rng.choices("abcdefgh", weights=[50, 20, 5, 2, 1, 1, 1, 0.2], k=900)
    return [
        (group, position, rng.randrange(-9, 10))
        for position, group in enumerate(groups)
    ]


def with_preceding_values(rows):
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        preceding = []
        for row in group_rows:
            yield row, list(preceding)
            preceding.append(row[2])


def make_ordered_groups(spark, rows):
    df = create_small_df(
        spark, reversed(rows), "name string, place bigint, amount bigint"
    )
    return OrderedGroups(df, ["name"], ["place"])


def get_max_partition_share(df):
    partition_sizes = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_are_independent_of_segment_boundaries(
    spark, any_segment_size
):
    rows, amount = make_skewed_rows(), F.col("amount")
    result_df = make_ordered_groups(spark, rows).with_earlier(
        total=running_sum(amount),
        lowest=running_min(amount),
        highest=running_max(amount),
    )
    assert sorted(values(result_df)) == [
        (
            *row,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )
        for row, preceding in with_preceding_values(rows)
    ]


@pytest.mark.parametrize("reach", [1, 14])
def test_lags_are_independent_of_segment_boundaries(spark, any_segment_size, reach):
    rows = make_skewed_rows()
    result_df, _ = make_ordered_groups(spark, rows).with_lags("amount", reach)
    assert sorted(values(result_df)) == [
        (*row, *(preceding[::-1] + [None] * reach)[:reach])
        for row, preceding in with_preceding_values(rows)
    ]


def test_global_row_numbers_follow_sort_order(spark, any_segment_size):
    df = make_ordered_groups(spark, make_skewed_rows()).rows
    numbered_df = OrderedGroups(
        df, [], [-F.col("amount"), "name", "place"]
    ).with_row_number("n")
    sorted_rows = sorted(values(numbered_df), key=lambda row: (-row[2], row[0], row[1]))
    assert [row[-1] for row in sorted_rows] == list(range(1, 901))


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.expr("if(id < 30000, 0, id div 20)"))
    with settings(spark, {MIN_SEGMENT_ROWS_KEY: 1, **NO_COALESCE_CONF}):
        groups = OrderedGroups(df, ["key"], ["id"])
        assert get_max_partition_share(groups.with_lags("id", 14)[0]) < 0.1
        assert get_max_partition_share(groups.with_row_number("n")) < 0.1


def test_query_planning_stays_fast_with_many_segment_boundaries(spark):
    df = spark.range(40_000).withColumn("key", F.col("id") % 2)
    start_time = time.monotonic()
    with settings(
        spark, {MIN_SEGMENT_ROWS_KEY: 1, "spark.sql.shuffle.partitions": 10_000}
    ):
        numbered_df = OrderedGroups(df, ["key"], ["id"]).with_row_number("n")
        assert numbered_df.filter("n = id div 2 + 1").count() == 40_000
    assert time.monotonic() - start_time < 120


def test_skewed_join_key_is_distributed_when_lookup_exceeds_broadcast_limit(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 3 = 1 THEN id END"
    df = spark.range(30_000, numPartitions=16).withColumn("key", F.expr(key_expr))
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("price")
    )
    no_broadcast_conf = {
        joins.BROADCAST_LIMIT: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {**no_broadcast_conf, **NO_COALESCE_CONF}):
        joined_df = joins.look_up(df, lookup_df, "key")
        assert get_max_partition_share(joined_df) < 0.1
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_broadcast_size_estimate_includes_string_length(spark):
    with settings(spark, {joins.BROADCAST_LIMIT: 1000}):
        assert joins.fits_broadcast(
            create_small_df(spark, [("x",), (None,)], "label string")
        )
        assert not joins.fits_broadcast(
            create_small_df(spark, [("x" * 2000,)], "label string")
        )


def test_duplicate_detection_uses_bounded_partitions(spark):
    pairs = [make_sale(n, units=n // 2) for n in range(4000)]
    copies = [make_sale(n, units=-1) for n in range(4000, 6000)]
    sales_df = make_input_df(
        spark, "branch_sales", [*pairs, *copies, make_sale(6000, units=-2)]
    ).coalesce(1)
    with settings(spark, {GROUPED_ROWS_PER_TASK_KEY: 200}):
        duplicates_df = audits.double_loaded_sales(sales_df)
        assert get_max_partition_share(duplicates_df) < 0.1
        assert sorted(values(duplicates_df, "first_id", "last_id", "copies")) == [
            *((n, n + 1, 2) for n in range(0, 4000, 2)),
            (4000, 5999, 2000),
        ]


def mock_cluster_session(conf):
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(spark).startswith("hdfs:///shared/shelfcast-")
    assert scratch.new_scratch_path(spark) != scratch.new_scratch_path(spark)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session({}))
