"""Helpers for sizing tasks and shipping Python code to executors."""

import sys
from collections.abc import Sequence
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPED_ROWS_PER_TASK_KEY = "spark.shelfcast.groupedRowsPerTask"
_DEFAULT_GROUPED_ROWS_PER_TASK = 500_000

# A key is hot if it would fill a fifth of a task, so there are at most five hot keys per task.
_SAMPLED_ROWS_PER_TASK = 100
_HOT_KEY_SAMPLE_THRESHOLD = 20


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within `rows_per_task`, as a multiple of the cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(row_count / rows_per_task / cores), 1)


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(aggregates)` for high-cardinality, mostly unique keys.

    Map-side aggregation would hold a task's whole input in memory without shrinking the shuffle.
    Rows are instead repartitioned by key into bounded tasks, and only hot keys are pre-aggregated.
    Hot keys are found by sampling, which does not affect results. `df` is scanned more than once.
    """
    spark, total = df.sparkSession, df.count()
    per_task = int(
        spark.conf.get(GROUPED_ROWS_PER_TASK_KEY, str(_DEFAULT_GROUPED_ROWS_PER_TASK))
    )

    def aggregate_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if total <= per_task:
        return aggregate_by_keys(df)
    key_hash = F.xxhash64(*keys)
    sample = df.sample(min(_SAMPLED_ROWS_PER_TASK / per_task, 1.0), seed=0)
    hot_counts = (
        sample.groupBy(key_hash)
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    is_hot_key = key_hash.isin([row[0] for row in hot_counts.collect()])
    cold_df = df.filter(~is_hot_key).repartition(
        compute_task_count(spark, total, per_task), *keys
    )
    return aggregate_by_keys(cold_df).union(aggregate_by_keys(df.filter(is_hot_key)))


def ship_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
