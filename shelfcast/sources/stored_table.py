"""Parquet tables with atomic commits and merge-on-read updates.

Overwriting a folder deletes it before the new rows exist. Instead, each write goes to a new folder
and a small commit log entry then lists the active folders, so readers never see a partial
write.

Data files are immutable. An update writes a new version of the row, and reads resolve the latest
version of each key. Write cost therefore scales with the size of the change, not of the table.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import ConflictingWriteError, MissingInputError
from shelfcast.scaling.frames import create_small_df, union_by_name
from shelfcast.scaling.joins import broadcast_if_small, listed, unlisted
from shelfcast.sources import files

# Partition column used to name the write folders. Its values increase monotonically.
WRITE_COLUMN = "write"
# True on tombstone rows, which only mark their key as deleted.
TOMBSTONE_COLUMN = "removed"

# Integer key lookups push about 2**5 range predicates down to the scan.
_RANGE_BITS = 5


@dataclass(frozen=True)
class TableState:
    """Snapshot metadata: `writes` append rows, and `corrections` upsert or delete rows by key."""

    version: int = 0
    writes: list[str] = field(default_factory=list)
    corrections: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_batch: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path` that supports a single writer and concurrent readers.

    If `schema` is set, written rows are cast to it and missing columns are null. Otherwise the
    schema comes from the DataFrame passed to `replace`. Corrections match on `keys`, which must be
    non-null, and `compact` runs automatically after `compact_after` corrections. Files are
    partitioned by the derived columns in `partition_by` and sorted by `sort_by`.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: Sequence[str] = ()
    compact_after: int | None = None
    partition_by: Mapping[str, Column] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The table name, taken from the last segment of `path`."""
        return self.path.rpartition("/")[2]

    @property
    def data_path(self) -> str:
        """The data folder, which contains one subfolder per write."""
        return f"{self.path}/data"

    def state(self) -> TableState:
        """Return the latest committed table state."""
        return TableState(**self._journal().latest()[1])

    def version(self) -> int:
        """Return the version, which increments on each commit, or 0 if the table does not exist."""
        return self.state().version

    def folders(self, state: TableState | None = None) -> list[str]:
        """Return the folders referenced by `state`, which defaults to the current state."""
        state = state or self.state()
        return [
            self._folder(write_id) for write_id in (*state.writes, *state.corrections)
        ]

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return self._conform(create_small_df(self.spark, [], self.schema))

    def create(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._commit(TableState(1, schema=self.empty().schema.jsonValue()))
        return self

    def require(self) -> StoredTable:
        """Raise `MissingInputError` unless the table exists."""
        if not self.version():
            raise MissingInputError(
                f"There is no table at {self.path}. Run its job first."
            )
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._rows(self.require().state())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and is being replayed."""
        last_batch = self.state().last_batch
        if last_batch is not None and last_batch > batch_id:
            raise ConflictingWriteError(
                f"{self.path} is ahead of its stream's checkpoint."
            )
        return last_batch == batch_id

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of `keys_df` on all of its columns."""
        state = self.state()
        if not state.writes:
            return self.empty()
        stored_df = self._rows(state).filter(_build_key_range_filter(keys_df))
        return listed(stored_df, keys_df)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not yet in the table."""
        state = self.state()
        if not state.writes:
            return df
        stored_df = self._rows(state).filter(_build_key_range_filter(df.select(key)))
        return df.join(
            broadcast_if_small(stored_df.select(key).distinct()), key, "left_anti"
        )

    def highest(self, key: str, *, at_least: int = 0) -> int:
        """Return the high-water mark of the integer column `key`, or `at_least` if that is greater.

        The latest write is scanned first so that Parquet statistics can skip older files.
        """
        state, max_value = self.state(), at_least
        for write_ids in (state.writes[-1:], state.writes[:-1]):
            if write_ids:
                candidates_df = self._scan(state.schema, write_ids).filter(
                    F.col(key) > max_value
                )
                max_value = candidates_df.select(
                    F.coalesce(F.max(key), F.lit(max_value))
                ).first()[0]
        return max_value

    def replace(self, df: DataFrame, *rebalance_by: Column) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Rows in the same partition that differ in `rebalance_by` can be written by different tasks.
        """
        self._rewrite(self.version(), df, None, *rebalance_by)

    def compact(self) -> None:
        """Rewrite the table into one folder so that readers no longer need to merge corrections."""
        state = self.require().state()
        if len(self.folders(state)) > 1:
            self._rewrite(state.version, self._rows(state), state.last_batch)

    def append(self, df: DataFrame, *, batch_id: int | None = None) -> None:
        """Append `df`. Its `keys` must never have existed in the table."""
        self.change(added=df, batch_id=batch_id)

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Idempotently append the rows of `df` whose `key` is not yet in the table."""
        version = self.version()
        self.change(added=self.unseen(df, key), based_on=version)

    def change(
        self,
        *,
        added: DataFrame | None = None,
        upserted: DataFrame | None = None,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
        based_on: int | None = None,
    ) -> None:
        """Apply appends, upserts and deletes in one atomic commit that also records `batch_id`.

        `added` rows are appended. Stored rows whose key is in `upserted` or `removed` are replaced
        by the `upserted` rows, if any. Raises `ConflictingWriteError` if `based_on` is given and
        does not match the current table version.
        """
        state = self.state()
        schema = self.empty().schema.jsonValue()
        if based_on not in (None, state.version):
            raise ConflictingWriteError(f"Another job changed {self.path}. Run again.")
        append_dfs = [self._conform(added)] if added is not None else []
        correction_dfs = [self._conform(upserted)] if upserted is not None else []
        if not state.writes:
            append_dfs = append_dfs + correction_dfs
            correction_dfs = []
        elif removed is not None:
            correction_dfs.append(
                removed.select(
                    *self.keys, F.lit(True).alias(TOMBSTONE_COLUMN)
                ).distinct()
            )

        write_ids = state.writes + self._write_increment(schema, append_dfs)
        correction_ids = state.corrections + self._write_increment(
            schema, correction_dfs
        )
        last_batch = state.last_batch if batch_id is None else batch_id
        self._commit(
            TableState(state.version + 1, write_ids, correction_ids, schema, last_batch)
        )
        if self.compact_after and len(correction_ids) >= self.compact_after:
            self.compact()

    def _rows(self, state: TableState) -> DataFrame:
        df = self._scan(state.schema, state.writes)
        if state.corrections:
            corrections_df = self._scan(state.schema, state.corrections)
            is_latest = F.col(WRITE_COLUMN) == F.max(WRITE_COLUMN).over(
                Window.partitionBy(*self.keys)
            )
            flagged_df = corrections_df.withColumn(
                TOMBSTONE_COLUMN, F.coalesce(TOMBSTONE_COLUMN, ~is_latest)
            )
            unchanged_df = unlisted(df, corrections_df.select(*self.keys))
            df = unchanged_df.unionByName(flagged_df.filter(~F.col(TOMBSTONE_COLUMN)))
        return df.to(StructType.fromJson(state.schema))

    def _scan(self, schema: dict, write_ids: list[str]) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        if self.keys:
            read_schema = read_schema.add(TOMBSTONE_COLUMN, "boolean").add(
                WRITE_COLUMN, "string"
            )
        if not write_ids:
            return create_small_df(self.spark, [], read_schema)
        options = {"basePath": self.data_path} if self.keys or self.partition_by else {}
        return (
            self.spark.read.schema(read_schema)
            .options(**options)
            .parquet(*map(self._folder, write_ids))
        )

    def _rewrite(
        self, version: int, df: DataFrame, last_batch: int | None, *rebalance_by: Column
    ) -> None:
        df = self._conform(df)
        write_ids = [self._write(df, *rebalance_by)]
        schema = df.schema.toNullable().jsonValue()
        self._commit(TableState(version + 1, write_ids, [], schema, last_batch))

    def _write_increment(self, schema: dict, dfs: list[DataFrame]) -> list[str]:
        """Write `dfs`, rebalanced to avoid one file per task. Return the write ids, or [] if empty."""
        if not dfs:
            return []
        # Start from the table's own session: a stateful stream's session does not coalesce partitions.
        df = union_by_name([self.empty(), *dfs])
        write_ids = [self._write(df if self.partition_by else df.hint("rebalance"))]
        return [] if self._scan(schema, write_ids).isEmpty() else write_ids

    def _write(self, df: DataFrame, *rebalance_by: Column) -> str:
        write_id = f"v{self.version() + 1:08d}-{uuid4().hex[:12]}"
        if self.partition_by:
            rebalance_cols = {
                f"_piece_{index}": column for index, column in enumerate(rebalance_by)
            }
            rebalanced_df = df.withColumns(rebalance_cols).hint(
                "rebalance", *self.partition_by, *rebalance_cols
            )
            df = rebalanced_df.drop(*rebalance_cols).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        df.write.parquet(self._folder(write_id), partitionBy=list(self.partition_by))
        return write_id

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is not None:
            df = df.to(StructType.fromDDL(self.schema))
        return df.withColumns(dict(self.partition_by))

    def _commit(self, state: TableState) -> None:
        self._journal().add(asdict(state), after=state.version - 1)

    def _journal(self) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.path}/journal")

    def _folder(self, write_id: str) -> str:
        return f"{self.data_path}/{WRITE_COLUMN}={write_id}"


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate covering the single integer column of `keys_df` for Parquet pushdown.

    When keys increase over time, this skips most of the table's historical data.
    """
    if [dtype for _, dtype in keys_df.dtypes] != ["bigint"]:
        return F.lit(True)
    key = F.col(keys_df.columns[0])
    min_key, max_key = keys_df.select(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0))
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(operator.or_, (key.between(low, high) for _, low, high in ranges))
