"""Batch and streaming readers that load the input tables with their declared schemas.

A data directory stores each table as `<name>.parquet`, either one file or a directory of files.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.schemas import INPUT_TABLES
from shelfcast.sources import files

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class WithSales:
    """An input source that uses `sales` as the fact table and `data_dir` for all other tables."""

    sales: DataFrame
    data_dir: str | None = None


def read_table(spark: SparkSession, data_dir: str | WithSales, name: str) -> DataFrame:
    """Read the input table `name`. Raises `MissingInputError` if it does not exist."""
    if isinstance(data_dir, WithSales) and name == "branch_sales":
        return data_dir.sales
    path = _table_path(spark, data_dir, name)
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table from `data_dir`."""
    return read_table(spark, data_dir, "branch_sales")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the input table `name` as a stream, processing files oldest first as they arrive.

    A backlog is processed in micro-batches of at most `files_per_batch` files.
    """
    path = _table_path(spark, data_dir, name)
    reader = spark.readStream.schema(INPUT_TABLES[name])
    # The streaming file source rejects a single-file path, but accepts a glob that matches one.
    parent, _, basename = path.rpartition("/")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{parent}/{{{basename}}}"
    )


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.csv` files under `folder` into the `branch_files` schema.

    Files on disk have no upload ID, so `file_id` is a 64-bit hash of the relative path, which is
    stable when files are added or the folder moves. An extra `arrival` column orders the files by
    modification time and then by name.
    """
    files.require(spark, folder, "the folder of uploads")
    df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    rel_path = F.regexp_replace(
        "path", f"^{re.escape(files.qualify_path(spark, folder))}/", ""
    )
    return df.select(
        F.xxhash64(rel_path).alias("file_id"),
        rel_path.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        F.struct(F.unix_micros("modificationTime"), rel_path).alias("arrival"),
    )


def count_files(spark: SparkSession, data_dir: str, name: str) -> int:
    """Count the table's files without reading any rows."""
    return files.scan_data_files(spark, _table_path(spark, data_dir, name)).count()


def compute_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the table's file metadata to detect added or replaced files without reading any rows."""
    files_df = files.scan_data_files(spark, _table_path(spark, data_dir, name))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.select(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def _table_path(spark: SparkSession, data_dir: str | WithSales, name: str) -> str:
    if isinstance(data_dir, WithSales):
        if name == "branch_sales" or data_dir.data_dir is None:
            raise MissingInputError(
                f"This job needs the files of {name}, from a data folder."
            )
        data_dir = data_dir.data_dir
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    files.require(spark, path, f"the table {name}")
    return path
