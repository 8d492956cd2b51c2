"""Window functions over groups that may be too large for one task.

A standard window sends each group to a single task. Here a large group is split into contiguous
segments, the window runs per segment, and each segment receives the state it needs from preceding
segments: a partial aggregate or a few overlap rows. The data is still shuffled only once.

Segment boundaries come from a sample, which affects only how the work is distributed. Results are
exact and independent of the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.scaling.frames import create_small_df

MIN_SEGMENT_ROWS_KEY = "spark.shelfcast.minSegmentRows"
_DEFAULT_MIN_SEGMENT_ROWS = 50_000

# Segments are hash-partitioned, so having several per task balances the load. The shuffle partition
# count also bounds the number of boundaries, and therefore all data collected or broadcast here.
_SEGMENTS_PER_TASK = 4
_SAMPLED_ROWS_PER_SEGMENT = 400

_SEGMENT_COLUMN = "_segment"


class Running(NamedTuple):
    """A running aggregate of `value`, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    """Define a running sum of `value`, which is 0 for an empty window."""
    return Running(value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def running_min(value: Column) -> Running:
    """Define a running minimum of `value`, which is null for an empty window."""
    return Running(value, F.min, F.least)


def running_max(value: Column) -> Running:
    """Define a running maximum of `value`, which is null for an empty window."""
    return Running(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """`rows` grouped by non-null `keys` and sorted ascending by `order`, which must have no ties.

    Without keys, the whole table is one group. `rows` is scanned more than once, so it should come
    directly from storage, a cache or a checkpoint.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    def with_earlier(self, **columns: Running) -> DataFrame:
        """Add aggregates over all preceding rows in the group, excluding the current row."""
        if boundaries := self._marks():
            df = self._located(boundaries).withColumnRenamed(
                "_marks_passed", _SEGMENT_COLUMN
            )
            prefix_aggs_df = F.broadcast(self._from_earlier_segments(df, columns))
            df = df.join(prefix_aggs_df, [*self.keys, _SEGMENT_COLUMN], "left")
        else:
            df = self.rows.withColumns(dict.fromkeys(columns, F.lit(None)))
        preceding = self._window(df).rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = [
            spec.combine(F.col(name), spec.aggregate(spec.value).over(preceding)).alias(
                name
            )
            for name, spec in columns.items()
        ]
        return df.select(*self.rows.columns, *running_aggs)

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        counted_df = self.with_earlier(**{name: running_sum(F.lit(1))})
        return counted_df.withColumn(name, F.col(name) + 1)

    def with_lags(self, name: str, max_lag: int) -> tuple[DataFrame, list[Column]]:
        """Add lags 1 to `max_lag` of column `name`. Return the DataFrame and the lag columns."""
        df = self.rows.withColumn("_lent", F.lit(0))
        if boundaries := self._marks(overlap=max_lag):
            bucket = F.col("_marks_passed")
            df = (
                self._located(boundaries)
                .withColumn("_lent", F.explode(F.sequence(F.lit(0), bucket % 2)))
                .withColumn(_SEGMENT_COLUMN, F.shiftright(bucket, 1) + F.col("_lent"))
            )
        window = self._window(df)
        lags = {
            f"{name}_back_{n}": F.lag(name, n).over(window)
            for n in range(1, max_lag + 1)
        }
        lagged_df = df.withColumns(lags).filter(F.col("_lent") == 0)
        return lagged_df.select(*self.rows.columns, *lags), [F.col(lag) for lag in lags]

    def _window(self, df: DataFrame) -> WindowSpec:
        segment_cols = [_SEGMENT_COLUMN] if _SEGMENT_COLUMN in df.columns else []
        # Spark compares the first sort column without fetching rows, so lead with a hash that
        # distinguishes most groups.
        hash_cols = [F.hash(*self.keys, *segment_cols)] if self.keys else []
        return Window.partitionBy(*hash_cols, *self.keys, *segment_cols).orderBy(
            *self.order
        )

    def _marks(self, overlap: int = 0) -> list[Row]:
        """Return the keys and sorted segment upper boundaries of each large group.

        With `overlap`, an extra boundary is placed that many sampled rows (so at least as many
        actual rows) before each segment end. Rows between the two are copied to the next segment.
        """
        conf = self.rows.sparkSession.conf
        row_count = self.rows.count()
        num_segments = (
            int(conf.get("spark.sql.shuffle.partitions")) * _SEGMENTS_PER_TASK
        )
        min_segment_rows = int(
            conf.get(MIN_SEGMENT_ROWS_KEY, str(_DEFAULT_MIN_SEGMENT_ROWS))
        )
        segment_rows = max(min_segment_rows, row_count // num_segments, overlap + 1)
        if row_count <= segment_rows:
            return []
        step = max(min(_SAMPLED_ROWS_PER_SEGMENT, segment_rows), overlap + 1)
        return (
            self.rows.sample(fraction=step / segment_rows, seed=0)
            .withColumn("_place", F.row_number().over(self._window(self.rows)) % step)
            .filter(F.col("_place").isin(0, step - overlap))
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(F.struct(*self.order))).alias("marks"))
            .filter(F.size("marks") > 0)
            .collect()
        )

    def _located(self, groups: list[Row]) -> DataFrame:
        """Add `_marks_passed`, the count of its group's boundaries below a row (binary search)."""
        spark = self.rows.sparkSession
        counts = [len(group.marks) for group in groups]
        df = self.rows.withColumns(
            {"_first_mark": F.lit(0), "_mark_count": F.lit(counts[0])}
        )
        if self.keys:
            schema = df.select(*self.keys, "_first_mark", "_mark_count").schema
            offsets = accumulate(counts, initial=0)
            spans = [
                (*group[:-1], *span) for group, *span in zip(groups, offsets, counts)
            ]
            large_groups_df = F.broadcast(create_small_df(spark, spans, schema))
            df = self.rows.join(large_groups_df, list(self.keys), "left")

        # A scalar subquery is sent to each task once; a joined array could be copied for every row.
        sort_key = F.struct(*self.order)
        values = [bound for row in groups for bound in row.marks]
        bounds = create_small_df(
            spark, [(values,)], df.select(F.array(sort_key)).schema
        ).scalar()

        df = df.withColumn("_marks_passed", F.lit(0))
        bucket = F.col("_marks_passed")
        for power in reversed(range(max(counts).bit_length())):
            probe = bucket + 2**power
            bound = F.get(bounds, F.col("_first_mark") + probe - 1)
            exceeds_bound = (probe <= F.col("_mark_count")) & (sort_key > bound)
            df = df.withColumn(
                "_marks_passed", F.when(exceeds_bound, probe).otherwise(bucket)
            )
        # Spark traces a join key back through projections, at a cost that would triple with each
        # iteration above. A generator column (explode) stops the tracing.
        return df.withColumn("_marks_passed", F.explode(F.array(bucket)))

    def _from_earlier_segments(
        self, df: DataFrame, columns: Mapping[str, Running]
    ) -> DataFrame:
        aggs = [
            spec.aggregate(spec.value).alias(name) for name, spec in columns.items()
        ]
        window = Window.partitionBy(*self.keys).orderBy(_SEGMENT_COLUMN)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = {
            name: spec.aggregate(name).over(preceding) for name, spec in columns.items()
        }
        segmented_df = df.filter(F.col("_mark_count").isNotNull())
        return (
            segmented_df.groupBy(*self.keys, _SEGMENT_COLUMN)
            .agg(*aggs)
            .withColumns(prefix_aggs)
        )
